"""Column expressions shared by the operators. Like Spark's own functions, they take columns or column names."""

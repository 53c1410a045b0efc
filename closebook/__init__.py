"""Closebook: Spark jobs over daily closing prices, from raw vendor responses to portfolio reports."""

"""Allocation, valuation and backtesting of equal-weight, whole-share portfolios."""

"""Structured Streaming jobs that incrementally update tables from price updates and vendor responses."""

"""Batch jobs that write their results to storage.

Every job takes an output directory and writes named subdirectories under it. A rerun overwrites those
and leaves the rest of the output directory untouched.
"""

"""Skew-tolerant DataFrame operators that take column names as arguments."""

"""Generic operators that take and return DataFrames and contain no study-specific logic.

Each is designed for skewed data, where a single key may account for a third of all rows.
"""

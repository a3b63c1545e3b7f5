"""Distributed operators that take and return DataFrames or collections."""

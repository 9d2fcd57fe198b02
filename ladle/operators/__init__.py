"""Reusable table operators: pure functions from DataFrames to DataFrames."""

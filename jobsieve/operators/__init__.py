"""Transformations from DataFrames to DataFrames, and the jobs that change the store."""

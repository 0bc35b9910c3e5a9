"""Whole jobs over a dataset folder: each function takes (spark, root) and returns a DataFrame."""

"""Whole jobs over a dataset folder: each takes (spark, data_dir) and returns a DataFrame."""

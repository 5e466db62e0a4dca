"""Batch jobs that read from paths or DataFrames and write their results to paths."""

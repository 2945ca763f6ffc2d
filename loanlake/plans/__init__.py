"""Runnable jobs, each a function (spark, data_dir) -> DataFrame."""

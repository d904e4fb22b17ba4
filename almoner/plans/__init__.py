"""Runnable jobs: each query function takes (spark, data_dir) and returns a
DataFrame over the donor database tables found in ``data_dir``."""

"""Whole jobs: each takes ``(spark, data_dir)``, reads the stored tables it
needs from ``data_dir`` and returns the result as a DataFrame."""

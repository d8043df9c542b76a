"""Runnable jobs.  Each takes ``(spark, data_dir)``, where ``data_dir`` is a
folder of tables (``<table>.parquet``), and returns the result DataFrame.
Parameters beyond the folder are keyword arguments with documented defaults.
"""

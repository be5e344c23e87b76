"""Batch entry points. Every job is called as ``job(spark, data_dir, store_dir=None, **options)``.

``data_dir`` holds the input, either as ``<table>.parquet`` files or directories, or as a store. ``store_dir``
is the output store; tables that already exist there take precedence over the input. Without ``store_dir``,
a job publishes to a new store in the cluster's shared directory. Every job returns a DataFrame.
"""

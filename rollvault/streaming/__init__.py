"""Streaming entry points, called like the batch jobs and configured by a :class:`~.runner.StreamConfig`.

They process files as they arrive in ``<data_dir>/<table>.parquet``. Late data is never dropped, duplicate
deliveries count once, and restarting from the same checkpoint neither loses nor duplicates rows.
"""

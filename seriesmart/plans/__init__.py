"""Job entry points for schedulers, each taking a SparkSession and a data directory.

A job reads its input tables from ``data_dir`` and returns its result. Jobs that write output
also take an ``output_root``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

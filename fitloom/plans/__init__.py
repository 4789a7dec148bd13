"""Built-in jobs over named Parquet tables, grouped by input dataset.

A job takes a SparkSession and the directory containing the tables, and returns its main result. Jobs that write reports
or models also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

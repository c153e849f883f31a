"""Batch jobs for household segmentation.

Each job takes a SparkSession and `data_dir`, the directory containing the input tables as
`<name>.parquet`. Jobs that write tables also take an `output_dir`, which defaults to a new
directory under `spark.checkpoint.dir`. The `*_sql` modules define equivalent DuckDB queries.
"""

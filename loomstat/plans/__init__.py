"""Ready-made jobs. Each module holds jobs over DataFrames plus thin entry points that
read the job's table from a folder of Parquet tables (``fn(spark, base_dir)``)."""

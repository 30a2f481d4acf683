"""Jobs: each reads the stored tables from a folder and returns a result DataFrame.

A job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet file
per table, and composes operators into one lazy plan.
"""

"""Complete jobs over a folder of input tables.

Each job takes ``(spark, data_dir)`` -- ``data_dir`` holding one Parquet file
or folder per table -- and returns a DataFrame.  Jobs that store tables put
them below ``spark.checkpoint.dir`` (see ``tablewright.session``).  Where a
job's result can be stated in plain SQL, the SQL sits beside the job as a
module constant ending in ``_SQL``; it is written for DuckDB over views named
after the input tables and serves as an independent statement of the result.
"""

"""The study's named analyses. Each plan takes a SparkSession and a data directory and returns a DataFrame.

A plan applies operators and jobs to the study's tables and parameters. Where the result can be expressed
in plain SQL, a ``<PLAN_NAME>_SQL`` constant holds a DuckDB reference query, written for clarity rather
than scale. The tests compare each plan's output with its reference query.

Plans that write output use a new directory under ``spark.checkpoint.dir``. To choose the output
directory, call the underlying job directly.
"""

"""Prebuilt jobs that run on a directory of person data.

Every job takes `(spark, data_dir)` and returns a DataFrame; dates and thresholds are optional
parameters. Jobs that write output use a new directory under `spark.checkpoint.dir`, and most
return the data read back from it. A module's `*_sql` counterpart defines the expected results
in DuckDB SQL for the tests.
"""

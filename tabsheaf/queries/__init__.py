"""Predefined queries: functions of `(spark, data_dir)` that apply the library to a directory of tables.

Queries never modify the input directory. Outputs such as stores, exports and reports are written to new
directories under `spark.checkpoint.dir`, and their paths are logged.
"""

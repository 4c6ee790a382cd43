"""Predefined queries over a directory of raw tables. Each takes ``(spark, data_dir)``.

Queries run operators and jobs on the tables with default settings. Job output goes to a new directory under
``spark.checkpoint.dir``; call the job directly to choose the output directory.
"""

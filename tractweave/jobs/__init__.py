"""Runnable jobs. Each takes ``(spark, data_dir)``, reads the input tables and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""

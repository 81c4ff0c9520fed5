"""Built-in jobs. Each is a function ``(spark, data_dir)`` that reads its input tables and returns a DataFrame.

``data_dir`` contains the tables as ``NAME.parquet``; see :mod:`segue.sources.tables` for their schemas. Jobs that
write output also take ``output_dir``, which defaults to a new directory in the shared workspace.
"""

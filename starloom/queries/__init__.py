"""Built-in queries that expose every analysis and job as a function of ``(spark, data_dir)``.

``data_dir`` contains the input tables as ``<table>.parquet``. Jobs that persist output write it to a new scratch folder
and return the written data. A ``*_SQL`` constant next to a function is its DuckDB SQL equivalent; the tests compare
the two results.
"""

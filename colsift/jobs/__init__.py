"""Consumer lending data jobs, each a function taking ``(spark, data_dir)``.

``data_dir`` contains one ``<table>.parquet`` per table. Each job specifies its tables, columns and
settings, delegates processing to the library, and returns a report or the output rows.

Jobs that write output also take a ``folder``, which defaults to a new directory under
``spark.checkpoint.dir``. Rerunning with the same folder resumes streams and interrupted jobs,
appends quality gate results and overwrites other output.

The ``*_sql`` modules compute the same results in DuckDB SQL as an independent check.
"""

"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

See ``tillroll.sources.tables`` for the directory layout. A query that runs a job writes to ``output``, overwriting or
resuming from its previous results, or by default to a new directory under ``spark.checkpoint.dir``. The ``*_sql``
modules contain reference implementations in plain DuckDB SQL, which the tests compare the queries against.
"""

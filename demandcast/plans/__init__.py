"""Predefined queries and jobs over a data directory, each a function of ``(spark, data_dir)``.

Plans that write output also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Plans expressible in SQL have an equivalent DuckDB query in a ``*_SQL`` constant next to the function. These queries
are run only by the tests, as an independent reference implementation.
"""

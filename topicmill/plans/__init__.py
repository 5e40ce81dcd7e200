"""Batch jobs, composed from sources and operators.

A job over the collection's tables takes ``(spark, data_dir)`` and returns its result. If it also
writes tables, it takes an ``output_dir``, which defaults to a new folder under
``spark.checkpoint.dir``. The ``*_sql`` modules provide DuckDB SQL equivalents of the exact jobs.
"""

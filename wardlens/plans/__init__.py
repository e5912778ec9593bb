"""Batch jobs.

Each job is a function ``job(spark, source, *, options)`` that returns a DataFrame. ``source`` is
a folder of tables or a :class:`~wardlens.sources.warehouse.Warehouse`. Jobs that persist tables or
models take an ``output`` folder, which defaults to a new folder under ``spark.checkpoint.dir``.

Each package's ``sql`` module is a reference implementation in plain DuckDB SQL, written for
clarity rather than scale. The tests compare job output against it.
"""

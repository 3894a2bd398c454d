"""Predefined queries over a :class:`~tidelex.sources.dataset.Dataset` directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write tables or
models accept an ``output`` directory, which defaults to a scratch path scoped to the run.
"""

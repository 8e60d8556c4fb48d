"""Named queries: each takes ``(spark, data_dir)`` and applies operators or jobs to a directory of input tables.

Time-dependent queries also take a ``fiscal_year``, a ``period`` or an ``as_of`` cut-off date.

Each module has a ``*_sql`` counterpart with DuckDB reference SQL for the default arguments. The tests compare the two.
"""

"""Predefined queries over a directory of feeds (see :class:`salesmill.plans.feeds.Feeds`).

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. If the result can be expressed in
SQL, the same module defines a ``<QUERY>_SQL`` constant: an equivalent DuckDB query over the same feeds, which
documents the result and serves as the reference in tests.
"""

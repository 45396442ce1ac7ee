"""Job definitions, with one package per domain.

A query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. If its result can be
expressed in SQL, a ``.sql`` file of the same name is stored alongside it (see
:mod:`linemill.expected_sql`).
"""

"""Predefined queries: functions that take ``(spark, data)``, read the source tables and return a DataFrame.

Each subpackage defines its analyses in ``queries`` and, where useful for debugging, their intermediate steps
in ``steps``. A ``.sql`` file of the same name holds the equivalent query in plain DuckDB SQL.
"""

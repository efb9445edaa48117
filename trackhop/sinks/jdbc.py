"""Exporting a result table to a SQL database over JDBC.

The database must be reachable from every executor: each task writes its
rows over its own connection. Credentials come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_jdbc(df: DataFrame, url: str, table: str, mode: str = "create", properties: dict | None = None) -> None:
    """Write ``df`` to ``table`` once.

    ``mode='create'`` creates the table and fails, writing nothing, if it
    exists; ``mode='append'`` adds the rows to it.
    """
    spark_mode = {"create": "errorifexists", "append": "append"}[mode]
    df.write.jdbc(url, table, mode=spark_mode, properties=dict(properties or {}))

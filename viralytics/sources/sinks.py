"""Writers for reports and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import written


def write_report(df: DataFrame, path: str) -> None:
    """Write a small aggregate as one CSV file with a header, replacing ``path``.

    ``coalesce(1)`` keeps the upstream stages parallel and only merges the final,
    already reduced partitions; it is meant for report-sized results.
    """
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def published(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the report at ``path``, replacing an earlier one, and return its rows.

    The rows are computed once and kept as a table of their own, so they come back with
    exact strings and types, and stay readable when a later run replaces the report.
    """
    rows = written(df.coalesce(1), "report")
    write_report(rows, path)
    return rows


def write_partitioned(df: DataFrame, path: str, by=("yyyy", "mm"), mode: str = "overwrite") -> None:
    """Write ``df`` Hive-style partitioned; with overwrite only the partitions
    present in ``df`` are replaced (dynamic partition overwrite)."""
    (
        df.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )

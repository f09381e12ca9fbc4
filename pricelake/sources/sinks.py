"""Exports as plain Parquet tables; the layers are kept by `pricelake.sources.versions`."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace the table at ``path`` with ``df``.

    Partitions are written as they come; ``single_file`` funnels the table
    through one task and is meant only for small exports.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").parquet(path)

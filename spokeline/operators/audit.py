"""Audit records: one row per table load or per stream batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.functions.timeutil import instant_lit


def audit_count(df: DataFrame, table_name: str, load_time, status: str = "SUCCESS") -> DataFrame:
    """One row: table name, load time, row count (0 for an empty table) and status."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"),
        instant_lit(load_time).alias("load_time"),
        F.col("row_count").cast("bigint"),
        F.lit(status).alias("status"),
    )

"""Ordered data-quality rules: label rows, never drop them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def apply_dq_rules(df: DataFrame, rules: list[tuple[str, Column]], ok: str = "OK",
                   reason_col: str | None = "dq_reason",
                   status_col: str = "dq_status") -> DataFrame:
    """The first rule whose condition holds names `dq_reason`; none gives `ok`.

    `dq_status` is VALID when no rule holds, else INVALID. A NULL condition is not a hit.
    With `reason_col=None` only the status is added.
    """
    reason = None
    for name, cond in rules:
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    reason = reason.otherwise(F.lit(ok))
    status = F.when(reason == F.lit(ok), F.lit("VALID")).otherwise(F.lit("INVALID"))
    if reason_col is None:
        return df.withColumn(status_col, status)
    return df.withColumns({reason_col: reason}).withColumn(
        status_col, F.when(F.col(reason_col) == F.lit(ok), F.lit("VALID")).otherwise(F.lit("INVALID")))


def valid_only(df: DataFrame, status_col: str = "dq_status") -> DataFrame:
    return df.filter(F.col(status_col) == F.lit("VALID"))

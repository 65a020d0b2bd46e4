"""Anomaly rules on the curated fact: flags only ever turn on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.functions.parse import truthy
from spokeline.operators.merge import update_where

# Thresholds of the curated layer's anomaly pass.
ULTRA_SHORT_BELOW_SEC = 60
SPEED_ABOVE_KMH = 80
ZERO_MOVEMENT_ABOVE_SEC = 300


def rule_ultra_short(below: int = ULTRA_SHORT_BELOW_SEC) -> Column:
    return F.col("duration_sec") < below


def rule_speed(above: float = SPEED_ABOVE_KMH) -> Column:
    return F.col("speed_kmh") > above


def rule_zero_movement(above: int = ZERO_MOVEMENT_ABOVE_SEC) -> Column:
    return (F.col("distance_km") == 0) & (F.col("duration_sec") > above)


def default_rules() -> tuple[Column, ...]:
    return (rule_ultra_short(), rule_speed(), rule_zero_movement())


def apply_anomaly_rules(fact: DataFrame, rules: tuple[Column, ...] | None = None,
                        flag_col: str = "is_flagged") -> DataFrame:
    """Set the flag where any rule holds; never clear it. One projection for all rules."""
    rules = default_rules() if rules is None else rules
    hit = None
    for r in rules:
        hit = truthy(r) if hit is None else hit | truthy(r)
    fact = fact.withColumn(flag_col, F.coalesce(F.col(flag_col), F.lit(False)))
    return update_where(fact, hit, {flag_col: F.lit(True)})

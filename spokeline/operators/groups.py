"""Groups of keys that share values, directly or through other keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(held: DataFrame, key: str, value: str) -> DataFrame:
    """Each key that shares a value with another, and the least key of its group: key, group_id.

    held: pairs of a key and a value. Every key starts as its own label. In each round a value
    takes the least label of its keys, a key the least of its values, and then the label of the
    key that it points to, which halves long chains. Values are aggregated and joined, never
    spread into pairs, so that one shared by very many keys costs one row for each.

    All joins are sort-merge joins: a broadcast would send keys through Spark's driver, in every
    round again. Needs a checkpoint folder, which cuts the plan after every round.
    """
    held = held.filter(F.col(key).isNotNull() & F.col(value).isNotNull()).select(F.col(key).alias("k"), F.col(value).alias("v")).distinct()
    shared = held.groupBy("v").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("v")
    links = held.join(shared.hint("merge"), "v", "left_semi").checkpoint()
    labels = links.groupBy("k").agg(F.min("k").alias("label")).checkpoint()
    while True:
        of_value = links.join(labels.hint("merge"), "k").groupBy("v").agg(F.min("label").alias("label"))
        of_key = links.join(of_value.hint("merge"), "v").groupBy("k").agg(F.min("label").alias("near"))
        further = labels.select(F.col("k").alias("near"), F.col("label").alias("far"))
        now = (labels.join(of_key.hint("merge"), "k").join(further.hint("merge"), "near")
               .select("k", F.least("near", "far").alias("label"), (F.least("near", "far") < F.col("label")).alias("moved"))).checkpoint()
        labels = now.drop("moved")
        if not now.filter("moved").limit(1).count():
            return labels.select(F.col("k").alias(key), F.col("label").alias("group_id"))

"""Keep the latest record per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per `key` (NULL keys form one group): the first row by `order`.

    `order` lists sort expressions, most significant first (for example
    `F.col('d').desc_nulls_last()`). Spark plans this as a window with a group limit of
    one, which it also applies before the shuffle, so a key with very many records sends
    at most one row per input partition across the network.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return (df.withColumn("__rank", F.row_number().over(w))
            .filter(F.col("__rank") == 1)
            .drop("__rank"))


def lineage_order(date_col: Column | None = None) -> list[Column]:
    """The tie-break used by every feed: an optional date (latest first, NULLs last),
    then later load, greater file name, greater row number."""
    order = [] if date_col is None else [date_col.desc_nulls_last()]
    return order + [
        F.col("_load_timestamp").desc_nulls_last(),
        F.col("_metadata_filename").desc_nulls_last(),
        F.col("_metadata_file_row_number").desc_nulls_last(),
    ]

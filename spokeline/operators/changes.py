"""Change feed between two snapshots of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(old: DataFrame, new: DataFrame, key: str,
                  ignore: Sequence[str] = ()) -> DataFrame:
    """INSERT, UPDATE and DELETE rows that turn `old` into `new`.

    Rows pair on `key`, NULL pairing with NULL. A pair is an UPDATE when any column not in
    `ignore` differs, NULL equal to NULL. Output: `change_type`, then the new row's columns
    (the old row's for a DELETE). Both sides shuffle once on the key.
    """
    cols = new.columns
    compared = [c for c in cols if c != key and c not in ignore]
    o = old.select([F.col(c).alias(f"__o_{c}") for c in cols]).withColumn("__in_o", F.lit(True))
    n = new.withColumn("__in_n", F.lit(True))
    j = n.join(o, n[key].eqNullSafe(o[f"__o_{key}"]), "full_outer")
    in_n, in_o = F.col("__in_n").isNotNull(), F.col("__in_o").isNotNull()
    differs = F.lit(False)
    for c in compared:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"__o_{c}"))
    change = (F.when(in_n & ~in_o, F.lit("INSERT"))
              .when(in_o & ~in_n, F.lit("DELETE"))
              .when(differs, F.lit("UPDATE")))
    deleted = change == F.lit("DELETE")
    return (j.withColumn("change_type", change)
            .filter(F.col("change_type").isNotNull())
            .select("change_type", *[F.when(deleted, F.col(f"__o_{c}")).otherwise(F.col(c)).alias(c)
                                     for c in cols]))

"""Keyed upserts on immutable tables: compute the next state of a table from a batch.

Parquet files cannot be updated in place, so a merge is a join that yields the whole
next snapshot, which the caller writes as a new version.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _inserted_row(df: DataFrame, columns: Sequence[str], insert_values: Mapping[str, Column]) -> list[Column]:
    return [(insert_values[c] if c in insert_values
             else F.col(c) if c in df.columns else F.lit(None)).alias(c) for c in columns]


def upsert(target: DataFrame | None, source: DataFrame, key: str, columns: Sequence[str],
           update: Sequence[str], insert_values: Mapping[str, Column] | None = None) -> DataFrame:
    """MERGE of `source` into `target` on `key`, giving the target's next state.

    * matched: each column in `update` takes the source value (a source NULL overwrites);
      other columns keep the target value;
    * source only: inserted with the source's columns, `insert_values` (literals) filling
      or overriding columns such as load time or initial flags;
    * target only: kept unchanged. Nothing is deleted.

    `source` must hold one row per non-NULL key. With no target (a first load) this is a
    projection of the source and needs no join; otherwise one full outer join on the key,
    which evaluates the source once.
    """
    insert_values = dict(insert_values or {})
    if target is None:
        return source.select(*_inserted_row(source, columns, insert_values))

    s_name = {c: f"__s_{c}" for c in source.columns}
    s = (source.select([F.col(c).alias(s_name[c]) for c in source.columns])
         .withColumn("__in_s", F.lit(True)))
    t = target.select(*columns).withColumn("__in_t", F.lit(True))
    j = t.join(s, t[key] == s[s_name[key]], "full_outer")
    in_t, in_s = F.col("__in_t").isNotNull(), F.col("__in_s").isNotNull()

    def inserted(c: str) -> Column:
        if c in insert_values:
            return insert_values[c]
        return F.col(s_name[c]) if c in s_name else F.lit(None)

    out = []
    for c in columns:
        if c == key:
            expr = F.when(in_t, F.col(key)).otherwise(F.col(s_name[key]))
        elif c in update and c in s_name:
            expr = F.when(in_t & in_s, F.col(s_name[c])).when(in_t, F.col(c)).otherwise(inserted(c))
        else:
            expr = F.when(in_t, F.col(c)).otherwise(inserted(c))
        out.append(expr.alias(c))
    return j.select(*out)


def update_where(df: DataFrame, cond: Column, values: Mapping[str, Column]) -> DataFrame:
    """UPDATE ... SET col = value WHERE cond, as one projection (a NULL condition updates
    nothing)."""
    return df.withColumns({c: F.when(cond, v).otherwise(F.col(c)) for c, v in values.items()})

"""Type-2 history of tracked attributes across successive loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scd2_from_states(states: DataFrame, key: str, tracked: Sequence[str],
                     step_col: str = "step_date", order_col: str | None = None,
                     null_safe: bool = False) -> DataFrame:
    """History rows from each key's state at each load where it may have changed.

    `states` has one row per (key, load) with the load's date in `step_col` and the key's
    tracked values as of that load. Loads follow each other by `order_col`, which tells apart
    those of one day, or by date if it is not given. The first state opens a row; a later state opens a
    new row (closing the current one on that date) when, for some tracked column, both
    the current row's value and the new value are non-NULL and differ. A change to or
    from NULL is a change only if `null_safe` says so.

    The fold runs per key over at most one element per load with Spark's `aggregate`
    higher-order function, so it stays inside the JVM and needs no Python.
    """
    elem = F.struct(F.col(order_col or step_col).cast("timestamp").alias("o"), F.col(step_col).alias("d"), *[F.col(c) for c in tracked])
    seq = F.array_sort(F.collect_list(elem))
    open_type = "array<struct<o:timestamp,d:date," + ",".join(f"{c}:string" for c in tracked) + ">>"
    init = F.struct(F.array().cast(open_type).alias("opens"))

    def step(acc, x):
        cur = F.try_element_at(acc["opens"], F.lit(-1))
        changed = F.size(acc["opens"]) == 0
        for c in tracked:
            differs = ~x[c].eqNullSafe(cur[c])
            changed = changed | (differs if null_safe else differs & x[c].isNotNull() & cur[c].isNotNull())
        return F.struct(F.when(changed, F.concat(acc["opens"], F.array(x))).otherwise(acc["opens"]).alias("opens"))

    opens = states.groupBy(key).agg(F.aggregate(seq, init, step)["opens"].alias("opens"))
    rows = opens.select(key, F.posexplode("opens").alias("pos", "o"),
                        F.col("opens"))
    nxt = F.try_element_at(F.col("opens"), F.col("pos") + 2)
    return rows.select(
        key, *[F.col("o")[c].alias(c) for c in tracked],
        F.col("o")["d"].alias("start_date"),
        nxt["d"].alias("end_date"),
        nxt.isNull().alias("is_current"),
    )

"""Jobs that take the raw tables load by load and keep state between runs.

Every load is a version of the job's tables, on top of the version before it. A run takes all
loads that are due in one pass: a row of its tables says from which version (`since`) until
before which (`until`, null while it lasts) it holds, so that a record that stays as it is costs
one row, however many loads follow. A commit, written last, makes the run's versions count; it
says which loads were taken, on top of which version and from how many raw rows. A replayed run
finds its loads complete and changes nothing. Rows of any feed that arrive for a load already
taken send the job back to the version before it, from where that load and all later ones are
taken again.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeline.functions.timeutil import instant_lit
from spokeline.operators import validate as v
from spokeline.operators.quality import valid_only
from spokeline.sources.raw import RawTables
from spokeline.sources.store import TableStore

UTC = dt.timezone.utc
FEEDS = ["stations", "bikes", "users", "rentals"]
# A rental's parents: feed, the rental's column and the label function of the feed.
PARENTS = {"USER": ("users", "user_id", v.label_users), "BIKE": ("bikes", "bike_id", v.label_bikes),
           "START_STATION": ("stations", "start_station_id", v.label_stations)}


def as_utc(value: dt.datetime | None) -> dt.datetime | None:
    """PySpark returns timestamps as naive local datetimes; make them aware UTC."""
    if value is None:
        return None
    return value.astimezone(UTC)


class LoadStore(TableStore):
    """Tables written once per run, under its last version, and read as of any version."""

    def history(self, table: str, version: int) -> DataFrame:
        """All rows that the run of this version wrote."""
        return super().read_version(table, min(n for n in self.versions("commits") if n >= version))

    def read_version(self, table: str, version: int) -> DataFrame:
        return as_of_version(self.history(table, version), version).drop("since", "until")


def as_of_version(history: DataFrame, version: int) -> DataFrame:
    return history.filter((F.col("since") <= version) & (F.col("until").isNull() | (F.col("until") > version)))


class Loads:
    """The loads that one run takes: their times, versions and the commit they follow."""

    def __init__(self, times: list[dt.datetime], first: int, before: dict | None):
        self.times, self.before = times, before
        self.base, self.last = first - 1, first + len(times) - 1  # what was there before counts as load `base`
        self.previous = before["batch_load_time"] if before else None

    def version_of(self, received: Column) -> Column:
        """The version of the first load that can carry a row received at this time."""
        return F.size(F.filter(F.array(*map(instant_lit, self.times)), lambda t: t < received)) + (self.base + 1)

    def time_of(self, version: Column) -> Column:
        return F.element_at(F.array(*map(instant_lit, [self.previous or self.times[0], *self.times])), version - (self.base - 1))

    def years(self) -> list[tuple[dt.datetime, int, int]]:
        """Per calendar year: the time of its first load, its first version and the one after its last."""
        loads = [*([(self.base, self.previous)] if self.before else []), *enumerate(self.times, self.base + 1)]
        first = [(n, t) for i, (n, t) in enumerate(loads) if i == 0 or loads[i - 1][1].year != t.year]
        return [(t, n, end) for (n, t), end in zip(first, [*[n for n, _ in first[1:]], self.last + 1])]


def newest_records(feed: str, typed: DataFrame) -> DataFrame:
    """The records that were the newest of their key after some load, with `since` and `until`.

    typed: records with `since`, the version that brought them. Loads only add records, so one
    that isn't the newest when it comes never will be.
    """
    key, date = v.FEED_ORDER[feed]
    order = [*([date] if date else []), "_load_timestamp", "_metadata_filename", "_metadata_file_row_number"]
    own = Window.partitionBy(key)
    earlier = own.orderBy("since", *[F.col(c).desc_nulls_last() for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    best = F.max(F.struct(*order)).over(earlier)
    return (typed.withColumn("_best", best).filter(F.col("_best").isNull() | (F.struct(*order) > F.col("_best"))).drop("_best")
            .withColumn("until", F.lead("since").over(own.orderBy("since"))))


def validity_turns(feed: str, label, history: DataFrame, loads: Loads) -> DataFrame:
    """Per key of a parent feed, the versions at which it turns valid, then invalid, and so on.

    Whether a record is valid depends on the time only through its calendar year (a rider's age).
    """
    key, periods = v.FEED_ORDER[feed][0], []
    for time, first, end in loads.years():
        held = history.filter((F.col("since") < end) & (F.col("until").isNull() | (F.col("until") > first)))
        periods.append(valid_only(label(held, time, extras=("since", "until"))).select(
            F.col(key).alias("_key"), F.greatest("since", F.lit(first)).alias("a"), F.least("until", F.lit(end)).alias("b")))
    # Where one period ends and the next begins, nothing turns; nor does it after the last load.
    starts, ends = F.collect_set("a"), F.collect_set("b")
    turns = F.concat(F.array_except(starts, ends), F.array_except(ends, starts))
    return reduce(DataFrame.unionAll, periods).groupBy("_key").agg(F.filter(turns, lambda t: t <= loads.last).alias("_turns"))


def with_missing_parents(rentals: DataFrame, records: DataFrame, turns: dict[str, DataFrame], key: str = "rental_id") -> DataFrame:
    """Rentals with `missing`: which of USER, BIKE and START_STATION have no valid record.

    Each record is repeated, with its own `since`, wherever one of its parents turns valid or
    invalid while it is the newest. records: rows that hold every key and parents of `rentals`.
    Only these ids travel to the parents and back, so whole rentals stay where their key put them.
    """
    columns = [column for _, column, _ in PARENTS.values()]
    links = records.select(key, *columns)
    for name, (feed, column, _) in PARENTS.items():
        of_parent = turns[feed].select(F.col("_key").alias(f"_key_{name}"), F.col("_turns").alias(f"_{name}"))
        links = links.join(of_parent, F.col(column) == F.col(f"_key_{name}"), "left").drop(f"_key_{name}")
    links = links.groupBy(key).agg(F.collect_set(F.struct(*columns, *[f"_{name}" for name in PARENTS])).alias("_links"))
    own = lambda link: reduce(Column.__and__, [link[c].eqNullSafe(F.col(c)) for c in columns])
    rentals = rentals.join(links, key, "left").withColumn("_link", F.get(F.filter("_links", own), F.lit(0)))
    none = F.array().cast("array<int>")
    of = lambda name: F.coalesce(F.col(f"_link._{name}"), none)
    within = F.filter(F.concat(*map(of, PARENTS)), lambda t: (t > F.col("since")) & (F.col("until").isNull() | (t < F.col("until"))))
    rows = rentals.withColumn("_at", F.explode(F.array_distinct(F.concat(F.array("since"), within))))
    valid = lambda name: F.size(F.filter(of(name), lambda t: t <= F.col("_at"))) % 2 == 1
    return (rows.withColumn("missing", F.array_compact(F.array(*[F.when(~valid(name), F.lit(name)) for name in PARENTS])))
            .drop("since", "until", "_links", "_link").withColumnRenamed("_at", "since"))


class LoadByLoad:
    """State, commits and catching up; a job defines `process_loads`."""

    #: Feeds whose load times are the loads to take; rows of others go with the next load.
    load_feeds = FEEDS
    #: What a commit says about each load, beside its place in the chain.
    figures: dict[str, str] = {}

    def __init__(self, raw: RawTables, store: LoadStore):
        self.raw = raw
        self.store = store
        self.spark = raw.spark

    def process_loads(self, loads: Loads) -> dict[int, dict]:
        """Write the tables of these loads; returns the figures of each version."""
        raise NotImplementedError

    def committed_runs(self) -> list[int]:
        """The last version of every run."""
        return self.store.versions("commits")

    def last_version(self) -> int:
        done = self.committed_runs()
        return max(done) if done else 0

    def commits(self) -> list[dict]:
        """What was committed for every load ever taken, in order of version."""
        paths = [self.store.version_path("commits", n) for n in self.committed_runs()]
        rows = self.spark.read.parquet(*paths).collect() if paths else []
        return sorted(({**r.asDict(), "batch_load_time": as_utc(r["batch_load_time"])} for r in rows), key=lambda c: c["version"])

    def chain(self, commits: list[dict] | None = None) -> list[dict]:
        """The commits that the present state is built from, first to last."""
        by_version = {c["version"]: c for c in (self.commits() if commits is None else commits)}
        chain, at = [], max(by_version, default=0)
        while at:
            chain.append(by_version[at])
            at = by_version[at]["parent"]
        return chain[::-1]

    def typed(self, feed: str, loads: Loads) -> DataFrame:
        """The typed records that these loads bring, with `since`."""
        rows = v.TYPERS[feed](self.raw.raw(feed, until=loads.times[-1], after=loads.previous))
        return rows.withColumn("since", loads.version_of(F.col("_load_timestamp")))

    def parent_turns(self, loads: Loads) -> dict[str, DataFrame]:
        """Fold the loads' stations, bikes and riders into the state; returns when each was valid."""
        def fold(feed: str, label) -> DataFrame:
            rows = self.typed(feed, loads)
            if loads.before:
                rows = rows.unionByName(self.store.read_version(f"latest_{feed}", loads.before["version"]).withColumn("since", F.lit(loads.base)))
            return validity_turns(feed, label, self.store.write_version(f"latest_{feed}", newest_records(feed, rows), loads.last, replace=True), loads)

        with ThreadPoolExecutor(max_workers=len(PARENTS)) as pool:  # independent Spark jobs
            folds = {feed: pool.submit(fold, feed, label) for feed, _, label in PARENTS.values()}
            return {feed: job.result() for feed, job in folds.items()}

    def load_rows(self) -> dict[dt.datetime, int]:
        """Per load, the raw rows of all feeds since the load before it: one number per load."""
        times = reduce(DataFrame.unionAll, [self.raw.raw(f).select("_load_timestamp", F.lit(f in self.load_feeds).alias("own")) for f in FEEDS])
        found = times.groupBy("_load_timestamp").agg(F.count(F.lit(1)).alias("n"), F.max("own").alias("own")).orderBy("_load_timestamp").collect()
        rows, waiting = {}, 0
        for r in found:
            waiting += r["n"]
            if r["own"]:
                rows[as_utc(r["_load_timestamp"])] = waiting
                waiting = 0
        return rows

    def catch_up(self) -> None:
        """Take the loads that have rows not taken yet, and all after them, in one pass."""
        known, chain = self.load_rows(), self.chain()
        taken = {c["batch_load_time"]: c["raw_rows"] for c in chain}
        due = [t for t in known if taken.get(t) != known[t]]
        if not due:
            return
        kept = [c for c in chain if c["batch_load_time"] < min(due)]
        before, times = kept[-1] if kept else None, sorted(t for t in known if t >= min(due))
        loads = Loads(times, self.last_version() + 1, before)
        figures, parent, commits = self.process_loads(loads), before["version"] if before else 0, []
        for version, t in enumerate(times, loads.base + 1):
            commits.append((version, parent, t, known[t], *[figures[version][c] for c in self.figures]))
            parent = version
        schema = ["version long, parent long, batch_load_time timestamp, raw_rows long", *[f"{c} {kind}" for c, kind in self.figures.items()]]
        self.store.write_version("commits", self.spark.createDataFrame(commits, ", ".join(schema)).coalesce(1), loads.last, replace=True)

"""Access to the raw tables, optionally cut at a load time.

A raw table is the append-only landing of one feed: text columns plus lineage. Cutting
at a load keeps rows with `_load_timestamp` at or before (or strictly before) a given
instant; the filter is pushed down to the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions.timeutil import instant_lit


@dataclass
class RawTables:
    """The raw tables in a folder: `<root>/<name>.parquet`, plus extra appended parts.

    `extra` maps a table name to further folders whose rows belong to the same table,
    which is how loads that append new files are read back together with the base.
    """

    spark: SparkSession
    root: str
    extra: dict[str, list[str]] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        # Raw tables are plain folders of files, appended over time; read every file.
        base = self.spark.read.option("recursiveFileLookup", "true").parquet(self.path(name))
        parts = self.extra.get(name)
        return base.unionByName(self.spark.read.schema(base.schema).parquet(*parts)) if parts else base

    def stream(self, name: str, schema) -> DataFrame:
        """The table read as a stream of its files, oldest first.

        A table stored as a folder streams that folder; a table stored as a single file
        streams its parent folder filtered to that file name.
        """
        path = self.path(name)
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark._jsc.hadoopConfiguration())
        reader = self.spark.readStream.schema(schema)
        if fs.getFileStatus(p).isDirectory():
            return reader.option("recursiveFileLookup", "true").parquet(path)
        return reader.option("pathGlobFilter", p.getName()).parquet(str(p.getParent().toString()))

    def raw(self, feed: str, until=None, before=None, after=None) -> DataFrame:
        """Raw rows of a feed, cut at `until` (inclusive) or `before` (exclusive), and
        from `after` (exclusive) on."""
        df = self.table(f"raw_{feed}")
        return cut_loads(df, until=until, before=before, after=after)

    def stations(self, **cut) -> DataFrame:
        return self.raw("stations", **cut)

    def bikes(self, **cut) -> DataFrame:
        return self.raw("bikes", **cut)

    def users(self, **cut) -> DataFrame:
        return self.raw("users", **cut)

    def rentals(self, **cut) -> DataFrame:
        return self.raw("rentals", **cut)

    def landing_files(self) -> DataFrame:
        return self.table("landing_files")

    def role_grants(self) -> DataFrame:
        return self.table("role_grants")


def cut_loads(df: DataFrame, until=None, before=None, after=None) -> DataFrame:
    if until is not None:
        df = df.filter(F.col("_load_timestamp") <= instant_lit(until))
    if before is not None:
        df = df.filter(F.col("_load_timestamp") < instant_lit(before))
    if after is not None:
        df = df.filter(F.col("_load_timestamp") > instant_lit(after))
    return df

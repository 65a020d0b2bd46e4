"""Continuous ingestion of landed files into a feed's raw table.

Two sources, both read oldest first so a landed file arrives whole in one micro-batch:

* a landing log: a folder of Parquet files of landed text lines (`file_name`,
  `line_no`, `line`, `arrived_at`), one file per arrival;
* a landing folder of the landed files themselves, read as text; each micro-batch
  numbers its lines per file (allowed on the batch, not on the stream).

Each micro-batch parses the feed's CSV files it carries, skips files already present in
the raw table (its base rows plus every batch appended so far), and appends good rows
and quarantined lines as batch `stream-<batch id>`. A replayed batch finds its folders
committed and writes nothing; the checkpoint lets a stopped stream resume where it left
off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.schemas import FEED_TABLES, LANDING_SCHEMA, raw_schema
from spokeline.sources import landing as L
from spokeline.sources.files import number_lines, qualified, text_with_origin
from spokeline.sources.raw import RawTables
from spokeline.sources.store import TableStore


class FeedIngest:
    def __init__(self, raw: RawTables, store: TableStore, feed: str, files_root: str | None = None):
        self.raw = raw
        self.store = store
        self.feed = feed
        self.table_name = FEED_TABLES[feed]
        self.files_base = None if files_root is None else qualified(raw.spark, files_root) + "/"

    def current_raw(self, exclude: str | None = None) -> DataFrame:
        base = self.raw.table(self.table_name)
        appended = self.store.read_appended(self.table_name, raw_schema(self.feed), exclude=exclude)
        return base if appended is None else base.unionByName(appended)

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Append the batch's rows, quarantine and load log; the log, written last, marks
        the batch done. The load is computed without this batch's own earlier output,
        so a retry after a crash part-way gives the same rows, and each append skips a
        folder already committed."""
        name = f"stream-{batch_id:010d}"
        if self.store.committed(f"{self.store.table_dir('load_log')}/batch={name}"):
            return
        lines = batch if self.files_base is None else number_lines(batch, self.files_base)
        load = L.load_csv_feed(lines, self.current_raw(exclude=name), self.feed,
                               self.store.read_appended("load_log", exclude=name))
        self.store.append(self.table_name, load.rows, name)
        self.store.append("quarantine", load.quarantine, name)
        self.store.append("load_log", load.report.filter(F.col("status") == F.lit("LOADED")), name)

    def table(self) -> DataFrame:
        return self.current_raw()


def _start(source: DataFrame, ingest: FeedIngest, work_root: str, available_now: bool, every: str):
    writer = source.writeStream.foreachBatch(ingest.on_batch).option(
        "checkpointLocation", f"{work_root}/_stream_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start(), ingest


def start_feed_ingest(raw: RawTables, landing_log: str, work_root: str, feed: str = "rentals",
                      available_now: bool = True, every: str = "1 minute", files_per_batch: int = 1):
    """Stream a landing log (Parquet lines) into `feed`'s raw table; returns (query, ingest)."""
    spark = raw.spark
    ingest = FeedIngest(raw, TableStore(spark, work_root), feed)
    source = (spark.readStream.schema(LANDING_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_log))
    return _start(source, ingest, work_root, available_now, every)


def start_file_ingest(raw: RawTables, landing_root: str, work_root: str, feed: str = "rentals",
                      available_now: bool = True, every: str = "1 minute", files_per_batch: int = 10):
    """Stream landed files (text) under `landing_root` into `feed`'s raw table."""
    spark = raw.spark
    ingest = FeedIngest(raw, TableStore(spark, work_root), feed, files_root=landing_root)
    source = text_with_origin(spark.readStream.option("recursiveFileLookup", "true")
                              .option("maxFilesPerTrigger", files_per_batch).text(landing_root))
    return _start(source, ingest, work_root, available_now, every)


def start_rental_ingest(raw: RawTables, landing_log: str, work_root: str, **options):
    """The rental feed's landing-log stream."""
    return start_feed_ingest(raw, landing_log, work_root, "rentals", **options)

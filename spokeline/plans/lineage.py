"""Where every received record went: validated, superseded by another one, or dropped."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.operators import validate as v
from spokeline.plans.layers import AS_OF, raw_tables
from spokeline.session import new_work_dir
from spokeline.sources.raw import RawTables
from spokeline.sources.store import TableStore

RECORD = ("_metadata_filename", "_metadata_file_row_number")


def kept_records(raw: RawTables, store: TableStore, as_of=AS_OF) -> dict[str, DataFrame]:
    """Per feed, the record that stands for each id and its outcome: record_id, two lineage columns, outcome.

    Each feed's table is written once, with the few columns in use: parents are needed again to
    tell which rentals are orphans.
    """
    labels = {"stations": v.label_stations, "bikes": v.label_bikes, "users": v.label_users}
    tables = {}
    for feed, label in labels.items():
        rows = label(v.latest_records(feed, v.TYPERS[feed](raw.raw(feed))), as_of, extras=RECORD)
        tables[feed] = store.write_version(feed, rows.select(v.FEED_ORDER[feed][0], "dq_status", *RECORD), 1)
    rentals = v.label_rentals(v.dedup_rentals(raw.rentals()), as_of, extras=RECORD)
    rentals = store.write_version("rentals", rentals.select("rental_id", "user_id", "bike_id", "start_station_id", "dq_status", *RECORD), 1)
    placed = v.require_parents(rentals, tables["users"], tables["bikes"], tables["stations"]).select(*RECORD, F.lit(True).alias("placed"))
    tables["rentals"] = rentals.join(placed, list(RECORD), "left").withColumn(
        "dq_status", F.when(F.col("placed"), F.col("dq_status")).otherwise("ORPHANED"))
    return {feed: df.select(F.col(v.FEED_ORDER[feed][0]).alias("record_id"), *RECORD, F.col("dq_status").alias("outcome"))
            for feed, df in tables.items()}


def trace_records(received: DataFrame, kept: DataFrame) -> DataFrame:
    """Each received record (record_id and lineage) next to the one kept for its id; no id is an id, too."""
    k = kept.select(F.col("record_id").alias("_id"), F.col(RECORD[0]).alias("kept_filename"),
                    F.col(RECORD[1]).cast("bigint").alias("kept_row_number"), F.col("outcome").alias("_outcome"))
    records = received.select(F.col(RECORD[0]).alias("filename"), F.col(RECORD[1]).cast("bigint").alias("row_number"),
                              "record_id").dropDuplicates(["filename", "row_number"])
    itself = (F.col("filename") == F.col("kept_filename")) & (F.col("row_number") == F.col("kept_row_number"))
    return records.join(k, records["record_id"].eqNullSafe(k["_id"])).select(
        "filename", "row_number", "record_id", F.when(itself, F.col("_outcome")).otherwise("SUPERSEDED").alias("outcome"),
        "kept_filename", "kept_row_number")


def raw_record_lineage(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Every received record of all four feeds, from its file to what became of it."""
    raw = raw_tables(spark, tables_dir)
    kept = kept_records(raw, TableStore(spark, new_work_dir(spark, "record-lineage")), as_of)
    traced = [trace_records(raw.raw(feed).select(F.col(v.FEED_ORDER[feed][0]).alias("record_id"), *RECORD), rows)
              .select(F.lit(feed).alias("feed"), "*") for feed, rows in kept.items()]
    return reduce(DataFrame.unionByName, traced)

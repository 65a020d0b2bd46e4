"""The curation stream: progress survives a restart and a replayed batch changes nothing."""

import re
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from spokeline.plans.curated import FACT_COLUMNS
from spokeline.sources.raw import RawTables
from spokeline.streaming.curate import run_curation, start_curation_stream
from spokeline.streaming.loads import newest_records, with_missing_parents


def _copy_tables(spark, src, dst, loads):
    for t in ["raw_stations", "raw_bikes", "raw_users"]:
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{dst}/{t}.parquet")
    rentals = spark.read.parquet(f"{src}/raw_rentals.parquet")
    return rentals.filter(F.col("_load_timestamp").isin(*loads))


def _run(spark, tables_dir, work, **options):
    query, curation = start_curation_stream(RawTables(spark, tables_dir), work, **options)
    query.awaitTermination()
    assert query.exception() is None
    return curation


def _rows(df):
    return sorted(tuple(r) for r in df.select(*[c for c in FACT_COLUMNS if c != "ingestion_ts"]).collect())


def test_restart_and_replay_match_one_run(spark, data_root):
    src = f"{data_root}/sf0.001"
    loads = [r[0] for r in spark.read.parquet(f"{src}/raw_rentals.parquet")
             .select("_load_timestamp").distinct().orderBy("_load_timestamp").limit(4).collect()]
    split = tempfile.mkdtemp(prefix="spokeline-split-")
    whole = tempfile.mkdtemp(prefix="spokeline-whole-")
    part = _copy_tables(spark, src, split, loads)
    part.filter(F.col("_load_timestamp").isin(*loads[:2])).write.parquet(f"{split}/raw_rentals.parquet/p1")
    _copy_tables(spark, src, whole, loads).write.parquet(f"{whole}/raw_rentals.parquet")

    work = tempfile.mkdtemp(prefix="spokeline-work-")
    first = _run(spark, split, work)
    assert first.last_version() == 2
    # New files arrive; the stream restarts from its checkpoint and merges only them.
    part.filter(F.col("_load_timestamp").isin(*loads[2:])).write.parquet(f"{split}/raw_rentals.parquet/p2")
    second = _run(spark, split, work)
    assert second.last_version() == 4
    # A replayed batch finds every load committed.
    second.on_batch(RawTables(spark, split).table("raw_rentals"), 0)
    assert second.last_version() == 4

    one_run = _run(spark, whole, tempfile.mkdtemp(prefix="spokeline-work-"))
    assert _rows(second.fact()) == _rows(one_run.fact())
    audit = second.audit().orderBy("batch_load_time").collect()
    assert len(audit) == 4 and audit[0]["rows_merged"] == second.store.read_version("rentals_final", 1).count()
    keys = second.fact().groupBy("rental_id").count().filter("count > 1").count()
    assert keys == 0


def test_split_and_late_loads_match_one_run(spark, data_root):
    src = f"{data_root}/sf0.001"
    loads = [r[0] for r in spark.read.parquet(f"{src}/raw_rentals.parquet")
             .select("_load_timestamp").distinct().orderBy("_load_timestamp").limit(3).collect()]
    split = tempfile.mkdtemp(prefix="spokeline-split-")
    whole = tempfile.mkdtemp(prefix="spokeline-whole-")
    part = _copy_tables(spark, src, split, loads)
    _copy_tables(spark, src, whole, loads).write.parquet(f"{whole}/raw_rentals.parquet")
    odd_row = F.col("_metadata_file_row_number") % 2 == 1
    work = tempfile.mkdtemp(prefix="spokeline-work-")
    # Half of the second load comes first, the third load next, the other half and the first load last.
    second = F.col("_load_timestamp") == loads[1]
    part.filter(second & odd_row).write.parquet(f"{split}/raw_rentals.parquet/p1")
    _run(spark, split, work)
    part.filter(F.col("_load_timestamp") == loads[2]).write.parquet(f"{split}/raw_rentals.parquet/p2")
    _run(spark, split, work)
    part.filter((second & ~odd_row) | (F.col("_load_timestamp") == loads[0])).write.parquet(f"{split}/raw_rentals.parquet/p3")
    late = _run(spark, split, work)
    one_run = _run(spark, whole, tempfile.mkdtemp(prefix="spokeline-work-"))
    assert _rows(late.fact()) == _rows(one_run.fact())
    assert late.audit().count() == 3


def test_folded_state_equals_full_validation_at_each_load(spark, data_root):
    import datetime as dt

    from spokeline.operators import validate as v

    tables_dir = f"{data_root}/odd"
    curation = _run(spark, tables_dir, tempfile.mkdtemp(prefix="spokeline-work-"))
    commits = [(c["version"], c["batch_load_time"]) for c in curation.chain()]
    assert len(commits) == 18
    raw = RawTables(spark, tables_dir)
    for version, t in commits[:3] + commits[-2:]:
        t = t.astimezone(dt.timezone.utc)
        full = v.validate_all(raw.stations(until=t), raw.bikes(until=t), raw.users(until=t),
                              raw.rentals(until=t), as_of=t).rentals
        snap = curation.store.read_version("rentals_valid", version)
        assert snap.exceptAll(full).count() == 0 and full.exceptAll(snap).count() == 0


def test_file_ingest_stream_loads_each_file_once(spark, tmp_path, data_root):
    """Landed files streamed from a folder: a restart adds only new files."""
    import shutil

    from spokeline.streaming.ingest import start_file_ingest

    tables = tmp_path / "tables"
    tables.mkdir()
    shutil.copy(f"{data_root}/sf0.001/raw_stations.parquet", tables / "raw_stations.parquet")
    landing = tmp_path / "landing"
    header = "station_id,station_name,latitude,longitude,capacity,neighborhood,city_zone,install_date,status"
    # Made-up station files for the test.
    files = {"stations/a.csv": [header, "S1,One,45.1,12.1,10,Hill,A,2020-01-01,active", "bad,line"],
             "stations/b.csv": [header, "S2,Two,45.2,12.2,12,Hill,B,2020-01-01,active"]}

    def land(name):
        path = landing / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(files[name]) + "\n")

    def run():
        query, ingest = start_file_ingest(RawTables(spark, str(tables)), str(landing), str(tmp_path / "state"),
                                          feed="stations")
        query.awaitTermination()
        assert query.exception() is None
        return ingest

    land("stations/a.csv")
    first = run()
    land("stations/b.csv")
    second = run()
    base = spark.read.parquet(str(tables / "raw_stations.parquet")).count()
    rows = second.table()
    assert rows.count() == base + 2
    added = {(r.station_id, r._metadata_filename, r._metadata_file_row_number)
             for r in rows.filter(F.col("station_id").isin("S1", "S2")).collect()}
    assert added == {("S1", "stations/a.csv", 1), ("S2", "stations/b.csv", 1)}
    assert second.store.read_appended("quarantine").count() == 1
    assert first is not None


def test_bikes_that_arrive_late_change_the_loads_they_belong_to(spark, data_root, tmp_path):
    src = f"{data_root}/sf0.001"
    loads = [r[0] for r in spark.read.parquet(f"{src}/raw_rentals.parquet")
             .select("_load_timestamp").distinct().orderBy("_load_timestamp").limit(3).collect()]
    for name in ("split", "whole"):
        _copy_tables(spark, src, f"{tmp_path}/{name}", loads).write.parquet(f"{tmp_path}/{name}/raw_rentals.parquet")
    bikes = spark.read.parquet(f"{src}/raw_bikes.parquet")
    second = F.col("_load_timestamp") == loads[1]
    bikes.filter(~second).write.mode("overwrite").parquet(f"{tmp_path}/split/raw_bikes.parquet")
    early = run_curation(spark, f"{tmp_path}/split", f"{tmp_path}/work")
    assert early.last_version() == 3
    bikes.filter(second).write.mode("append").parquet(f"{tmp_path}/split/raw_bikes.parquet")
    late = run_curation(spark, f"{tmp_path}/split", f"{tmp_path}/work")
    assert len(late.chain()) == 3 and late.last_version() == 5  # the first load stays
    one_run = run_curation(spark, f"{tmp_path}/whole", f"{tmp_path}/other")
    assert _rows(late.fact()) == _rows(one_run.fact())


def test_whole_rentals_are_shuffled_once(spark, capsys):
    """Only ids travel to the parents, whose tables may be too large to be sent to every task."""
    rental = "rental_id string, user_id string, bike_id string, start_station_id string, price double, since int"
    lineage = "_load_timestamp timestamp, _metadata_filename string, _metadata_file_row_number long"
    rows = [("r1", "u1", "b1", "s1", 2.0, 1, None, "f", 1), ("r1", "u2", "b1", "s1", 3.0, 3, None, "g", 1), ("r2", None, "b1", "s1", 4.0, 1, None, "f", 2)]
    records = spark.createDataFrame(rows, f"{rental}, {lineage}")
    turns = {feed: spark.createDataFrame(keys, "_key string, _turns array<int>") for feed, keys in {
        "users": [("u1", [2]), ("u2", [1, 4])], "bikes": [("b1", [1])], "stations": [("s1", [1])]}.items()}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        checked = with_missing_parents(newest_records("rentals", records), records, turns)
        latest = checked.withColumn("n", F.row_number().over(Window.partitionBy("rental_id").orderBy(F.desc("since"))))
        latest.explain("formatted")
        found = {(r.rental_id, r.since): (r.price, r.missing) for r in latest.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    moved = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", capsys.readouterr().out)
    assert sum("price#" in columns for columns in moved) == 1
    assert found == {("r1", 1): (2.0, ["USER"]), ("r1", 2): (2.0, []), ("r1", 3): (3.0, []), ("r1", 4): (3.0, ["USER"]), ("r2", 1): (4.0, ["USER"])}

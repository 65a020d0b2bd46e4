"""Revenue as known at each load, and what the incrementally kept fact had left stale."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pytest

from spokeline.plans.curated import FACT_COLUMNS
from spokeline.plans.layers import validated
from spokeline.sources.store import TableStore
from spokeline.streaming.curate import run_curation
from spokeline.streaming.restate import OVERWRITTEN, UNTOUCHED, fact_differences, reconcile_fact, revenue_restatements

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def curated(spark, data_root, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("curation"))
    return f"{data_root}/odd", root, run_curation(spark, f"{data_root}/odd", root)


def plain_totals(curation):
    """Looks at the whole fact after every load."""
    out, before = {}, {}
    for commit in curation.chain():
        fact = {r.rental_id: r for r in curation.store.read_version("rentals_final", commit["version"]).collect()}
        months = defaultdict(list)
        for r in fact.values():
            if r.dq_status == "VALID" and r.start_time:
                months[r.start_time.date().replace(day=1)].append(r)
        for month, rows in months.items():
            prices = [Decimal(str(r.price)) for r in rows if r.price is not None]
            revenue = float(sum(prices).quantize(Decimal("0.01"), ROUND_HALF_UP)) if prices else None
            out[commit["batch_load_time"], month] = (
                len(rows), revenue, sum(r.rental_id not in before for r in rows),
                sum(r.rental_id in before and before[r.rental_id].price != r.price for r in rows))
        before = fact
    return out


def test_revenue_of_every_load(spark, curated):
    tables_dir, root, curation = curated
    found = revenue_restatements(spark, tables_dir, root).collect()
    assert {(r.load_time.astimezone(UTC), r.month): tuple(r)[2:] for r in found} == plain_totals(curation)
    assert len(found) == len(plain_totals(curation)) and any(r.repriced_rentals for r in found)
    assert sorted(revenue_restatements(spark, tables_dir, root).collect()) == sorted(found)
    # The changes of all loads of a run are found in one pass over them.
    assert curation.store.versions("revenue_changes") == curation.store.versions("commits") == [18]


def test_one_commit_holds_the_audit_of_every_load(spark, curated):
    _, _, curation = curated
    assert curation.store.versions("commits") == [18]
    merged = curation.store.history("rentals", 18).filter("merged").select("since", "record.dq_status").collect()
    expected = {c["batch_load_time"]: [sum(r.since == c["version"] for r in merged), sum(r.since == c["version"] and r.dq_status == "INVALID" for r in merged)]
                for c in curation.chain()}
    assert {r.batch_load_time.astimezone(UTC): [r.rows_merged, r.dq_failures] for r in curation.audit().collect()} == expected and len(expected) == 18


def test_a_rental_is_written_for_its_changes_not_for_every_load(spark, curated):
    tables_dir, root, curation = curated
    assert len(curation.chain()) == 18
    received = sum(curation.raw.raw(feed).count() for feed in ("stations", "bikes", "users", "rentals"))
    tables = [p.name for p in Path(root).iterdir() if not p.name.startswith("_") and p.name != "revenue_changes"]
    assert sum(spark.read.parquet(f"{root}/{t}/*").count() for t in tables) < 2 * received


def test_merged_fact_holds_nothing_stale(spark, curated, tmp_path):
    tables_dir, _, curation = curated
    store, rentals = TableStore(spark, str(tmp_path)), validated(spark, tables_dir).rentals
    fact = {r.rental_id: r for r in curation.fact().collect()}
    source = {r.rental_id: r for r in rentals.filter("rental_id IS NOT NULL").collect()}
    expected = {}
    for i in fact.keys() | source.keys():
        if i not in fact or i not in source:
            expected[i] = ("GONE" if i in fact else "MISSING", [], [])
        else:
            differ = [[c for c in names if fact[i][c] != source[i][c]] for names in (OVERWRITTEN, UNTOUCHED)]
            if any(differ):
                expected[i] = ("STALE", *differ)
    found = reconcile_fact(curation.fact(), rentals, store).collect()
    assert {r.rental_id: tuple(r)[1:4] for r in found} == expected and len(found) == len(expected)
    again = reconcile_fact(store.read_version("rentals_final", 1), rentals, store, version=2).collect()
    assert not any(r.repaired or r.finding == "MISSING" or r.newly_flagged for r in again)


def test_findings_on_a_few_rentals(spark, tmp_path):
    def row(i, **changed):
        own = {"rental_id": i, "user_id": "u", "price": 1.0, "duration_sec": 600, "distance_km": 1.0, "speed_kmh": 6.0, "dq_status": "VALID", "is_flagged": False}
        return tuple((own | changed).get(c) for c in FACT_COLUMNS)

    kinds = {"start_time": "timestamp_ntz", "end_time": "timestamp_ntz", "duration_sec": "bigint", "distance_km": "double", "price": "double", "speed_kmh": "double",
             "ultra_short_trip_flag": "int", "unrealistic_speed_flag": "int", "ingestion_ts": "timestamp", "is_flagged": "boolean"}
    schema = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in FACT_COLUMNS)
    fact = spark.createDataFrame([row("same"), row("gone"), row("fast"), row("moved"), row("unpriced")], schema)
    valid = spark.createDataFrame([row("same"), row("new", duration_sec=30), row("fast", speed_kmh=90.0), row("moved", user_id="w"),
                                   row("unpriced", price=None), row(None)], schema).drop("is_flagged", "ingestion_ts")
    found = {r.rental_id: tuple(r)[1:] for r in reconcile_fact(fact, valid, TableStore(spark, str(tmp_path))).collect()}
    assert found == {"gone": ("GONE", [], [], False), "new": ("MISSING", [], [], True), "fast": ("STALE", ["speed_kmh"], [], True),
                     "moved": ("STALE", [], ["user_id"], False), "unpriced": ("STALE", ["price"], [], False)}
    assert fact_differences(fact, fact).count() == 0

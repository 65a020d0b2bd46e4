"""Stateful jobs run twice on the same store: nothing is loaded twice, logs only grow."""

import tempfile
from spokeline.plans.refresh import full_refresh
from spokeline.sources.store import TableStore


def test_refresh_twice_keeps_one_fact_and_appends_audit(spark, data_root):
    tables = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="spokeline-refresh-")
    audit1 = full_refresh(spark, tables, store_root=root).collect()
    audit2 = full_refresh(spark, tables, as_of="2027-01-11 00:00:00", store_root=root).collect()
    assert len(audit1) == 5 and len(audit2) == 10
    store = TableStore(spark, root)
    assert store.versions("rentals_final") == [1, 2]
    fact = store.read_version("rentals_final", 2)
    assert fact.groupBy("rental_id").count().filter("count > 1").count() == 0
    assert fact.count() == store.read_version("rentals_final", 1).count()
    for view in ["KPI_ANOMALOUS_RENTAL_SCORE", "KPI_AVG_REVENUE", "KPI_ACTIVE_RIDER_ENGAGEMENT",
                 "KPI_FLEET_HEALTH", "KPI_AVG_REVENUE_BY_CHANNEL"]:
        assert spark.table(view).count() >= 1


def test_refresh_publishes_change_feeds_and_exceptions(spark, data_root):
    tables = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="spokeline-refresh-")
    full_refresh(spark, tables, store_root=root)
    store = TableStore(spark, root)
    first = store.read_appended("rentals_valid_changes")
    assert first.count() == store.read_version("rentals_valid", 1).count()
    full_refresh(spark, tables, as_of="2027-01-11 00:00:00", store_root=root)
    # Same raw rows a day later: nothing changed but the run time.
    assert store.read_appended("rentals_valid_changes").count() == first.count()
    assert store.read_appended("dq_exceptions").count() > 0

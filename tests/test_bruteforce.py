"""Jobs without a SQL statement, checked against plain-Python versions on the small tables."""

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from spokeline.operators import validate as v
from spokeline.plans import history, reports
from spokeline.plans.layers import validated
from spokeline.sources.raw import RawTables

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def _loads(raw: RawTables, table: str):
    return [r[0].astimezone(UTC) for r in raw.table(table).select("_load_timestamp").distinct()
            .orderBy("_load_timestamp").collect()]


def test_rider_history_matches_a_per_load_replay(spark, tables_dir):
    raw = RawTables(spark, tables_dir)
    current, out = {}, []
    for t in _loads(raw, "raw_users"):
        users = v.validate_users(raw.users(until=t), as_of=t).filter(F.col("user_id").isNotNull())
        for r in users.select("user_id", "email", "city").collect():
            cur = current.get(r.user_id)
            changed = cur is None or any(
                r[c] is not None and cur[c] is not None and r[c] != cur[c] for c in ("email", "city"))
            if changed:
                if cur is not None:
                    cur["end_date"], cur["is_current"] = t.date(), False
                cur = {"user_id": r.user_id, "email": r.email, "city": r.city,
                       "start_date": t.date(), "end_date": None, "is_current": True}
                current[r.user_id] = cur
                out.append(cur)
    expected = sorted(tuple(str(x) for x in d.values()) for d in out)
    got = sorted(tuple(str(x) for x in r) for r in history.users_history_scd2(spark, tables_dir).collect())
    assert got == expected


def _point(text):
    if text is None or text.count(",") != 1:
        return None
    try:
        lat, lon = (float(p.strip()) for p in text.split(","))
    except ValueError:
        return None
    if not (math.isfinite(lat) and math.isfinite(lon) and -90 <= lat <= 90 and -180 <= lon <= 180):
        return None
    return lat, lon


def _hav(a, b):
    if a is None or b is None:
        return None
    p1, l1, p2, l2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    return 2 * 6371000.0 * math.asin(min(1.0, math.sqrt(h)))


def _split_csv(line):
    """Character by character: quotes toggle, a doubled quote inside quotes is one quote."""
    fields, buf, inq, i = [], [], False, 0
    while i < len(line):
        ch = line[i]
        if ch == '"':
            if inq and i + 1 < len(line) and line[i + 1] == '"':
                buf.append('"')
                i += 1
            else:
                inq = not inq
        elif ch == "," and not inq:
            fields.append("".join(buf))
            buf = []
        else:
            buf.append(ch)
        i += 1
    fields.append("".join(buf))
    return fields, not inq and line.count('"') % 2 == 0


def test_resend_report_matches_pandas(spark, tables_dir):
    raw = RawTables(spark, tables_dir)
    got = {(r.feed, r.load_time.astimezone(UTC)): tuple(r[2:]) for r in reports.duplicate_resend_report(
        spark, tables_dir).collect()}
    for feed, key in [("stations", "station_id"), ("bikes", "bike_id"), ("users", "user_id"), ("rentals", "rental_id")]:
        df = raw.table(f"raw_{feed}").toPandas()
        first = df.dropna(subset=[key]).groupby(key)["_load_timestamp"].min()
        for t, g in df.groupby("_load_timestamp"):
            keyed = g.dropna(subset=[key])
            counts = keyed[key].value_counts()
            resent = sum(1 for k in counts.index if first[k] < t)
            exp = (len(g), resent, int((counts > 1).sum()), len(g) - len(g.drop_duplicates()),
                   int(g[key].isna().sum()))
            assert got[(feed, t.to_pydatetime().astimezone(UTC))] == exp


def _auc(scores, labels):
    df = pd.DataFrame({"s": scores, "y": labels})
    df["r"] = df.s.rank()
    pos, neg = (df.y == 1).sum(), (df.y == 0).sum()
    return (df.r[df.y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_late_arrivals_match_pandas(spark, tables_dir):
    raw = RawTables(spark, tables_dir)
    df = v.type_rentals(raw.rentals()).select("_load_timestamp", "start_time").toPandas()
    loads = sorted(df._load_timestamp.unique())
    prev = {t: (loads[i - 1] if i else None) for i, t in enumerate(loads)}
    got = {r.load_time.astimezone(UTC): (r.rows, r.late_rows, r.max_late_days)
           for r in reports.late_rental_arrivals(spark, tables_dir).collect()}
    # Load times come back as UTC wall-clock values; zone-less starts are read as UTC too.
    for t, g in df.groupby("_load_timestamp"):
        p = prev[t]
        starts = pd.to_datetime(g.start_time)
        late = (starts.notna() & (starts < p)) if p is not None else starts.isna() & False
        days = ((t - starts[late]).dt.total_seconds() // 86400).astype("Int64")
        exp = (len(g), int(late.sum()), None if not late.any() else int(days.max()))
        assert got[pd.Timestamp(t).tz_localize("UTC").to_pydatetime()] == exp


def test_history_lookup_matches_pandas(spark, tables_dir):
    from spokeline.plans.curated import rentals_final
    hist = history.users_history_scd2(spark, tables_dir).toPandas()
    fact = rentals_final(spark, tables_dir).select("rental_id", "user_id", "start_time").toPandas()
    by_user = {u: g for u, g in hist.groupby("user_id")}
    got = {r.rental_id: (r.email_at_start, r.city_at_start)
           for r in history.rentals_with_user_history(spark, tables_dir).collect()}
    assert len(got) == len(fact)
    for r in fact.itertuples():
        exp = (None, None)
        if r.start_time is not None and not pd.isna(r.start_time) and r.user_id in by_user:
            day = pd.Timestamp(r.start_time).date()
            g = by_user[r.user_id]
            m = g[(g.start_date <= day) & (g.end_date.isna() | (g.end_date > day))]
            assert len(m) <= 1
            if len(m):
                exp = (m.email.iloc[0], m.city.iloc[0])
        exp = tuple(None if (x is None or (isinstance(x, float) and math.isnan(x))) else x for x in exp)
        assert got[r.rental_id] == exp


def test_applied_changes_match_pandas(spark, tables_dir):
    from spokeline.plans.curated import FACT_COLUMNS, rentals_after_changes
    cut = "2026-12-01 02:00:00"
    old = validated(spark, tables_dir, before=cut).rentals.toPandas().set_index("rental_id")
    new = validated(spark, tables_dir).rentals.toPandas().set_index("rental_id")
    old = old[old.index.notna()]
    new = new[new.index.notna()]
    ignore = {"validated_at", "_load_timestamp"}
    cols = [c for c in new.columns if c not in ignore]

    def same(a, b):
        return all((pd.isna(a[c]) and pd.isna(b[c])) or a[c] == b[c] for c in cols)

    got = {r.rental_id: r for r in rentals_after_changes(spark, tables_dir, cut=cut).collect()}
    assert set(got) == set(old.index) | set(new.index)
    for k, g in got.items():
        if k in old.index and k in new.index and not same(old.loc[k], new.loc[k]):
            src, keep = new.loc[k], old.loc[k]
            assert (g.price, g.duration_sec) == (None if pd.isna(src.price) else src.price,
                                                 None if pd.isna(src.duration_sec) else src.duration_sec)
            assert g.distance_km == (None if pd.isna(keep.distance_km) else keep.distance_km)
        elif k in old.index:
            keep = old.loc[k]
            assert g.price == (None if pd.isna(keep.price) else keep.price)
        else:
            assert g.ingestion_ts is not None and g.price == (None if pd.isna(new.loc[k].price) else new.loc[k].price)
        flag = ((g.duration_sec is not None and g.duration_sec < 60) or (g.speed_kmh is not None and g.speed_kmh > 80)
                or (g.distance_km == 0 and g.duration_sec is not None and g.duration_sec > 300))
        assert g.is_flagged == flag
    assert list(next(iter(got.values())).asDict()) == FACT_COLUMNS


def test_curation_stream_matches_a_per_load_replay(spark, data_root):
    from spokeline.plans.curated import FACT_COLUMNS
    from spokeline.streaming.curate import run_curation
    import tempfile

    tables_dir = f"{data_root}/odd"
    raw = RawTables(spark, tables_dir)
    ignore = {"validated_at", "_load_timestamp"}
    prev, fact = {}, {}
    for t in _loads(raw, "raw_rentals"):
        now = {}
        for r in validated(spark, tables_dir, as_of=t, until=t).rentals.collect():
            if r.rental_id is not None:
                now[r.rental_id] = {k: x for k, x in r.asDict().items() if k not in ignore}
        for k, row in now.items():
            if prev.get(k) == row:
                continue
            if k in fact:
                fact[k].update(price=row["price"], duration_sec=row["duration_sec"])
            else:
                fact[k] = {c: row.get(c) for c in FACT_COLUMNS}
                fact[k].update(ingestion_ts=t, is_flagged=False)
        for f in fact.values():
            d, s, km = f["duration_sec"], f["speed_kmh"], f["distance_km"]
            if (d is not None and d < 60) or (s is not None and s > 80) or (km == 0 and d is not None and d > 300):
                f["is_flagged"] = True
        prev = now
    got = {r.rental_id: r.asDict() for r in run_curation(
        spark, tables_dir, tempfile.mkdtemp(prefix="spokeline-replay-")).fact().collect()}
    assert set(got) == set(fact)
    for k, exp in fact.items():
        g = dict(got[k])
        g["ingestion_ts"] = g["ingestion_ts"].astimezone(UTC)
        assert g == exp, k

"""Jobs without reference SQL, checked by brute force, bounds, laws or held-out accuracy."""

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from eventmart.plans import analytics, audits, churn, runs
from eventmart.plans.identity import components
from eventmart.plans.profiles import KEYED
from rawrows import raw_frame


def test_identity_components_brute_force(spark):
    # Made-up installs and identifiers: a chain a-b-c through two ids, a hot id shared by d..h, and a loner.
    edges = [("a", "u:1"), ("b", "u:1"), ("b", "a:x"), ("c", "a:x")] + [(i, "a:hot") for i in "defgh"]
    installs = sorted({i for i, _ in edges} | {"z"})
    inst = spark.createDataFrame([("p", i) for i in installs], "property_id string, install string")
    e = spark.createDataFrame([("p", i, k) for i, k in edges], "property_id string, install string, ident string")
    got = {r.install: r.label for r in components(inst, e).collect()}
    parent = {i: i for i in installs}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_ident = defaultdict(list)
    for i, k in edges:
        by_ident[k].append(i)
    for members in by_ident.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for i in installs:
        groups[find(i)].append(i)
    want = {i: min(g) for g in groups.values() for i in g}
    assert got == want


def test_identity_components_long_chain_settles(spark):
    # Made-up path of 100 installs, least id at the far end. There is no limit on rounds, so labels always settle.
    names = [f"i{n:03d}" for n in range(100, 0, -1)]
    inst = spark.createDataFrame([("p", i) for i in names], "property_id string, install string")
    e = spark.createDataFrame(
        [("p", i, f"u:{n}") for n in range(99) for i in (names[n], names[n + 1])],
        "property_id string, install string, ident string",
    )
    got = components(inst, e).collect()
    assert sorted(r.install for r in got) == sorted(names) and {r.label for r in got} == {"i001"}


def test_profile_divergence_matches_row_by_row(spark, small):
    from eventmart.plans.audits import shared_flatten_columns
    from eventmart.plans.flatten import event_fields
    from eventmart.plans.profiles import DAILY, KEYED
    from eventmart.sources.catalog import Catalog
    from eventmart.sources.shards import read_events

    cat = Catalog(spark, small)
    pid = cat.loaded_properties()[0][0]
    raw = read_events(spark, cat.events_path, cat.stream_ids(pid)).withColumn("rid", F.monotonically_increasing_id()).cache()
    k = {r.rid: r for r in event_fields(raw, KEYED, keep=("rid",)).collect()}
    d = {r.rid: r for r in event_fields(raw, DAILY, keep=("rid",)).collect()}
    report = {r.column_name: (r.rows, r.differing) for r in audits.profile_divergence_report(spark, small).collect()}
    assert set(report) == set(shared_flatten_columns())
    for col, (rows, differing) in report.items():
        assert rows == len(k)
        assert differing == sum(1 for i in k if k[i][col] != d[i][col])
    for col in ("event_timestamp", "event_name", "user_pseudo_id", "platform"):
        assert report[col][1] == 0


def test_backfill_law(spark, small):
    flat = runs.backfill_keyed_dates(spark, small)
    assert flat.where(F.col("surrogate_key").isNotNull()).groupBy("surrogate_key").count().where("count > 1").count() == 0


def test_churn_model_beats_chance_on_held_out_installs(spark, data_dir):
    import datetime as dt
    import os

    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    root = os.path.join(data_dir, "sf0.01")
    ev = churn.install_events(spark, root)
    cut = churn.latest_landing_day(spark, root) - dt.timedelta(days=2 * churn.HORIZON_DAYS)
    data = churn.labelled(ev, cut)
    train, test = data.randomSplit([0.7, 0.3], seed=7)
    model = churn.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="churned", rawPredictionCol="rawPrediction").evaluate(model.transform(test))
    assert auc > 0.6
    scored = churn.churn_propensity(spark, root)
    assert scored.where((F.col("churn_score") < 0) | (F.col("churn_score") > 1)).count() == 0


def test_active_users_rolling_brute_force(spark, tmp_path):
    import datetime as dt

    from eventmart.schema import APP_STREAMS

    # Made-up installs: a long gap (days with no one in the 30-day window), repeated rows,
    # a NULL install, a NULL timestamp and a stream outside the catalogue.
    def at(day, hour=3):
        t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day - 1, hours=hour)
        return int(t.timestamp() * 1_000_000)

    rows = [
        {"user_pseudo_id": "a", "event_timestamp": at(1), "event_name": "e"},
        {"user_pseudo_id": "a", "event_timestamp": at(1), "event_name": "e"},
        {"user_pseudo_id": "a", "event_timestamp": at(3, hour=20), "event_name": "e"},
        {"user_pseudo_id": "b", "event_timestamp": at(2), "event_name": "e"},
        {"user_pseudo_id": "a", "event_timestamp": at(45), "event_name": "e"},
        {"user_pseudo_id": None, "event_timestamp": at(10), "event_name": "e"},
        {"user_pseudo_id": "c", "event_timestamp": None, "event_name": "e"},
        {"user_pseudo_id": "d", "event_timestamp": at(5), "event_name": "e", "stream_id": "unknown"},
    ]
    root = str(tmp_path)
    raw_frame(spark, rows).write.parquet(f"{root}/app_events.parquet")
    spark.createDataFrame([("s1", "p1", None, None, "ANDROID", "keyed", None, None)], APP_STREAMS).write.parquet(
        f"{root}/app_streams.parquet"
    )
    got = {(r.day, r.dau, r.wau, r.mau, r.dau_per_mau) for r in analytics.active_users_rolling(spark, root).collect()}

    active = set()
    for r in rows:
        if r["user_pseudo_id"] and r["event_timestamp"] is not None and r.get("stream_id", "s1") == "s1":
            local = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=r["event_timestamp"], hours=7)
            active.add((r["user_pseudo_id"], local.date()))
    days = sorted({d for _, d in active})
    want = set()
    d = days[0]
    while d <= days[-1]:
        dau = len({u for u, x in active if x == d})
        wau = len({u for u, x in active if d - dt.timedelta(days=7) < x <= d})
        mau = len({u for u, x in active if d - dt.timedelta(days=30) < x <= d})
        want.add((d, dau, wau, mau, dau / mau if mau else None))
        d += dt.timedelta(days=1)
    assert got == want
    assert any(m == 0 for _, _, _, m, _ in got)

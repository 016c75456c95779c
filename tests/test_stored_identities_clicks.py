"""Stored tables under concurrent writers, the log by day, identities by day and click prediction."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adspark.sources import store
from tests.helpers import log_rows, raw_line


def table(spark, *rows):
    return spark.createDataFrame(list(rows), "k string, day string, v int")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_interleaved_writes_are_both_kept(spark, tmp_path):
    path, base = str(tmp_path), table(spark, ("a", "d1", 0), ("b", "d1", 0), (None, "d2", 0))
    read = lambda: rows(store.read_store(spark, path, ["k", "day"], base))
    assert store.committed_writes(spark, path) == [] and read() == rows(base)
    # Both writers read the same table before either of them writes.
    first, second = (store.read_store(spark, path, ["k", "day"], base) for _ in range(2))
    store.append_write(first.where("k = 'a'").withColumn("v", F.lit(1)), path, by=["day"])
    store.append_write(second.where("k = 'b'").withColumn("v", F.lit(2)), path, by=["day"])
    assert read() == [("a", "d1", 1), ("b", "d1", 2), (None, "d2", 0)]
    # A key's rows are replaced together, however many there are.
    store.append_write(table(spark, ("a", "d1", 7), ("a", "d1", 7)), path, by=["day"])
    assert read() == [("a", "d1", 7), ("a", "d1", 7), ("b", "d1", 2), (None, "d2", 0)]


def test_unfinished_writes_are_not_read_and_merges_change_nothing(spark, tmp_path):
    path = str(tmp_path)
    for k, v in (("a", 1), ("b", 2), ("a", 3)):
        store.append_write(table(spark, (k, "d", v)), path)
    table(spark, ("a", "d", 9)).withColumn("written", F.lit("9")).write.parquet(f"{path}/rows/write=9")  # never committed
    writes = store.committed_writes(spark, path)
    store.merge_writes(spark, path, ["k"])
    # A second merge that began at the same time, and a write that finished in between.
    late = store._rows(spark, path, writes).withColumn("_order", F.struct("written", "write"))
    store.append_write(store.newest_rows(late, ["k"], "_order").drop("_order", "write"), path, replaces=[w.write for w in writes])
    store.append_write(table(spark, ("c", "d", 4)), path)
    assert rows(store.read_store(spark, path, ["k"])) == [("a", "d", 3), ("b", "d", 2), ("c", "d", 4)]
    assert len(store.committed_writes(spark, path)) == 3


def test_a_delivery_added_again_replaces_itself_and_a_day_is_read_alone(spark, tmp_path):
    from adspark.operators import kpi
    from adspark.plans.deliveries import read_region_report, read_stored_log, store_delivery

    path = str(tmp_path)
    event = lambda day, **k: {"requestmode": 1, "processnode": 1, "provincename": "P", "requestdate": f"{day} 10:00:00", **k}
    one = log_rows(spark, [event("2026-03-01"), event("2026-03-02"), event("junk")])
    two = log_rows(spark, [event("2026-03-02"), event("2026-03-02", provincename=None)])
    for log, name in ((one, "x"), (two, "y"), (one, "x")):
        store_delivery(log, name, path)
    assert read_stored_log(spark, path).count() == 5
    day = kpi.kpi_by_region(read_stored_log(spark, path, "2026-03-02"))
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "= 2026-03-02)]" in plan
    assert sorted((r.provincename, r.raw_requests) for r in day.collect()) == [("", 1), ("P", 2)]
    report = {(str(r.day), r.provincename): r.raw_requests for r in read_region_report(spark, path).collect()}
    assert report == {("2026-03-01", "P"): 1, ("2026-03-02", "P"): 2, ("2026-03-02", ""): 1, ("None", "P"): 1}


def test_money_sums_do_not_depend_on_row_order(spark):
    from adspark.functions.kpi import exact_sum

    values = [0.1, 0.2, 0.3, 1e17, -1e17, 0.7] * 50
    for order in (values, sorted(values), sorted(values, reverse=True)):
        frame = spark.createDataFrame([(v,) for v in order], "v double").repartition(3)
        assert frame.agg(exact_sum("v")).first()[0] == 65.0
    assert spark.createDataFrame([(1e300,), (0.5,), (None,)], "v double").agg(exact_sum("v")).first()[0] == 1e300
    assert spark.createDataFrame([], "v double").agg(exact_sum("v")).first()[0] == 0.0


def test_raw_log_profiles_set_bad_lines_aside_and_survive_a_rerun(spark, sf0001, tmp_path):
    from adspark.operators.profiles import profile_rows
    from adspark.plans.deliveries import raw_log_to_daily_profiles
    from adspark.sources.tables import read_table

    good = {"imei": "1", "client": 1, "requestdate": "2026-03-0411:12:43"}
    lines = [raw_line(good), raw_line(good), raw_line({**good, "requestdate": ""}), raw_line({"client": 1}), "a,b", ""]
    spark.createDataFrame([(v,) for v in lines], "value string").write.parquet(str(tmp_path / "log_lines.parquet"))
    for name in ("app_dict_lines", "stopwords", "area_cache", "profile_store"):
        read_table(spark, sf0001, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    stored = []
    for run in ("a", "b"):
        got = raw_log_to_daily_profiles(spark, str(tmp_path), str(tmp_path / "store"), str(tmp_path / run))
        weights = {(r.user_key, r.day, r.tag): r.weight for r in got.collect()}
        assert weights["IM:1", "2026-03-04", "1Android D00010001"] == 2 and {k[:2] for k in weights} == {("IM:1", "2026-03-04")}
        aside = spark.read.parquet(str(tmp_path / run))
        assert rows(aside) == [("no day", lines[2]), ("too few fields", ""), ("too few fields", "a,b")]
        before = profile_rows(read_table(spark, str(tmp_path), "profile_store"))
        stored.append(rows(store.read_store(spark, str(tmp_path / "store"), ["user_key", "day"], before)))
    assert stored[0] == stored[1] and len(stored[0]) == before.count() + len(weights)


def test_merged_profiles_count_days_once_and_skip_nulls(spark):
    from adspark.operators.profiles import merge_days, profile_rows

    days = [("u", "d2", [("t", 2), ("t", 3), None, (None, 4)]), ("u", "d1", [("t", None), ("z", 0)]), ("", "d1", []), ("未知", "d1", [("t", 1)])]
    stored = spark.createDataFrame(days, "user_key string, day string, tags array<struct<tag string, weight bigint>>")
    assert rows(merge_days(profile_rows(stored))) == [("u", "t", 5, 2, "d1", "d2"), ("u", "z", 0, 1, "d1", "d1"), ("未知", "t", 1, 1, "d1", "d1")]


def test_id_sharing_counts_linked_ids_of_each_kind(spark):
    from adspark.operators.graph import device_id_sharing

    # One phone number plate "0" on three devices with a mac each, one of them with an idfa.
    log = log_rows(spark, [{"imei": "0", "mac": "a"}, {"imei": "0", "mac": "b", "idfa": "i"}, {"imei": "0", "mac": "c"}, {"mac": "c"}, {"openudid": "lone"}])
    expected = [("IDi", 1, 2, 1), ("IM0", 3, 4, 3), ("MCa", 1, 1, 1), ("MCb", 1, 2, 1), ("MCc", 2, 1, 1), ("OPlone", 1, 0, 0)]
    assert rows(device_id_sharing(log)) == expected


def changes_one_day_at_a_time(events):
    """(old label, day, new label) by relabelling everything anew after each day."""
    out, labels, links = {}, {}, []
    for day, group in itertools.groupby(sorted(events, key=lambda e: (e[0] or "", e[1])), key=lambda e: e[0]):
        links += [ids for _, ids in group]
        now = {i: i for ids in links for i in ids}
        while True:
            smaller = {i: min(now[j] for j in ids) for ids in links for i in ids}
            merged = defaultdict(lambda: "~")
            for ids in links:
                least = min(smaller[i] for i in ids)
                for i in ids:
                    merged[i] = min(merged[i], least, now[i])
            if dict(merged) == now:
                break
            now = dict(merged)
        out |= {old: (old, day, now[old]) for old in set(labels.values()) if now[old] != old}
        labels = now
    return sorted(out.values(), key=repr), labels


def test_identities_by_day_equal_a_full_run_after_each_day(spark, sf0001, tmp_path):
    from adspark.operators.graph import connected_components, identity_edges
    from adspark.operators.kpi import request_day
    from adspark.operators.tags import identified_events, with_device_ids
    from adspark.plans.identity import identity_changes_by_day
    from adspark.sources.tables import read_log_table

    log = read_log_table(spark, sf0001)
    got = identity_changes_by_day(spark, sf0001, str(tmp_path))
    events = with_device_ids(identified_events(log)).select(request_day().cast("string"), "ids").distinct().collect()
    expected, labels = changes_one_day_at_a_time([tuple(e) for e in events])
    assert sorted(((r.old_component, r.day and str(r.day), r.component) for r in got.collect()), key=repr) == expected and expected
    stored = store.read_store(spark, f"{tmp_path}/labels", ["id"])
    assert {r.id: r.component for r in stored.collect()} == labels
    assert rows(stored) == rows(connected_components(identity_edges(log)))


def test_clicks_are_predicted_from_earlier_days_only(spark, sf001, tmp_path):
    from adspark.operators.clicks import ad_sessions, click_probabilities, fit_click_model
    from adspark.plans.prediction import predict_ad_clicks
    from adspark.sources.tables import read_log_table

    day = "2026-03-08"
    got = predict_ad_clicks(spark, sf001, day, str(tmp_path / "model")).collect()
    assert (tmp_path / "model" / "metadata").exists() and len({r.sessionid for r in got}) == len(got) > 0
    loss = lambda p, y: -math.log(p if y else 1 - p)
    sessions = ad_sessions(read_log_table(spark, sf001), day)
    share = sessions.where("not scored").agg(F.avg("clicked")).first()[0]
    assert all(0 < r.click_probability < 1 for r in got)
    mean = lambda f: sum(map(f, got)) / len(got)
    assert mean(lambda r: loss(r.click_probability, r.clicked)) <= mean(lambda r: loss(share, r.clicked)) + 0.01

    # The day's clicks are all changed, and every row is repeated.
    log = read_log_table(spark, sf001)
    late = ad_sessions(log, day).where("scored").select("sessionid")
    unclicked = log.join(late, "sessionid", "left_anti").unionByName(log.join(late, "sessionid").where("requestmode != 3"))
    again = ad_sessions(unclicked.unionByName(unclicked), day)
    same = {r.sessionid: r.click_probability for r in click_probabilities(fit_click_model(again.where("not scored")), again.where("scored")).collect()}
    assert same == pytest.approx({r.sessionid: r.click_probability for r in got}, abs=1e-6)
    assert click_probabilities(fit_click_model(again.limit(0)), again.where("scored")).count() == len(got)


def test_log_is_stored_by_day_without_sorting_it(spark, tmp_path, monkeypatch):
    from adspark.plans import deliveries
    from adspark.schema import LOG_COLUMNS
    from adspark.sources import ingest

    days, at = ["2026-03-01", "2026-03-02", "2026-03-03"], LOG_COLUMNS.index("requestdate")
    made = [(",".join([""] * at + [f"{day} 10:00:00"] + [""] * (len(LOG_COLUMNS) - at - 1)),) for day in days]
    lines = spark.createDataFrame(made, "value string")
    lines.write.parquet(str(tmp_path / "log_lines.parquet"))
    ingest.typed_lines(lines).write.parquet(str(tmp_path / "ad_events.parquet"))
    key, before, seen = "spark.sql.maxConcurrentOutputFileWriters", spark.conf.getAll, []
    write = store.append_write

    def watched(df, *args, by=(), **kwargs):
        seen.extend(int(df.sparkSession.conf.get(key)) for _ in by)
        return write(df, *args, by=by, **kwargs)

    monkeypatch.setattr(store, "append_write", watched)
    report = deliveries.add_log_delivery(spark, str(tmp_path), store_path=str(tmp_path / "stored"))
    assert len(seen) == 2 and min(seen) >= 31
    assert report.sparkSession is spark and spark.conf.getAll == before
    log = deliveries.read_stored_log(spark, str(tmp_path / "stored"))
    assert sorted((r.day, r["count"]) for r in log.groupBy("day").count().collect()) == [(day, 2) for day in days]
    assert sorted(str(r.day) for r in report.collect()) == days

"""Streams resume without double counting; sketches stay within their error bounds."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from adspark.operators import kpi, metrics, sketches
from adspark.plans import tagging
from adspark.streaming import reports as streams
from tests.compare import spark_rows


def _split_log(src: str, dst: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    step = math.ceil(table.num_rows / parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dst, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_stream_resumes_without_double_counting(spark, sf0001, tmp_path):
    staging = tmp_path / "staging"
    source = tmp_path / "source"
    staging.mkdir()
    source.mkdir()
    parts = _split_log(os.path.join(sf0001, "ad_events.parquet"), str(staging), 4)
    stream_dir = str(tmp_path / "stream")

    def run():
        agg = streams.kpi_by_region_stream(streams.read_log_stream(spark, str(source), max_files_per_trigger=1))
        streams.run_update_stream(agg, stream_dir, "resume_test")
        return streams.current_view(spark, stream_dir, ["provincename", "cityname"], agg)

    keys = ["provincename", "cityname"]
    for p in parts[:2]:
        os.rename(p, source / os.path.basename(p))
    first = run()
    template = first
    assert streams.compact_stream(spark, stream_dir, keys, template) >= 0
    assert spark_rows(streams.current_view(spark, stream_dir, keys, template)) == spark_rows(first)
    for p in parts[2:]:
        os.rename(p, source / os.path.basename(p))
    resumed = run()
    again = run()
    want = spark_rows(kpi.kpi_by_region(spark.read.parquet(os.path.join(sf0001, "ad_events.parquet"))))
    assert spark_rows(resumed) == want
    assert spark_rows(again) == want
    streams.compact_stream(spark, stream_dir, keys, template)
    streams.compact_stream(spark, stream_dir, keys, template)
    assert spark_rows(streams.current_view(spark, stream_dir, keys, template)) == want


def test_hourly_stream_reads_both_time_forms(spark, tmp_path):
    from tests.helpers import log_rows

    rows = [
        {"requestdate": "2026-03-04 11:12:43", "requestmode": 1, "processnode": 1},
        {"requestdate": "2026-03-0411:59:59", "requestmode": 1, "processnode": 1},
        {"requestdate": "2026-02-30 11:00:00", "requestmode": 1, "processnode": 1},
        {"requestdate": "", "requestmode": 1, "processnode": 1},
        {"requestdate": "2026-03-04 11:59:60", "requestmode": 1, "processnode": 1},
    ]
    out = log_rows(spark, rows).select(streams.request_hour().alias("h")).collect()
    assert [str(r.h) if r.h else None for r in out] == ["2026-03-04 11:00:00", "2026-03-04 11:00:00", None, None, None]


def test_batch_latency(spark):
    # Metrics documents are made up for the test.
    g = "app-1.driver.Job.StreamingMetrics.streaming."
    docs = [
        (1, '{"gauges": {"%slastReceivedBatch_processingStartTime": {"value": 1575360903014}, '
            '"%slastReceivedBatch_processingEndTime": {"value": 1575360903357}}}' % (g, g)),
        (2, '{"gauges": {"%slastReceivedBatch_processingStartTime": {"value": 1}}}' % g),
        (3, '{"gauges": {}}'),
        (4, '{"gauges": {"%slastReceivedBatch_processingStartTime": {"value": 1' % g),
    ]
    df = spark.createDataFrame(docs, "snapshot_id long, body string")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        rows = metrics.batch_latency(df).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(r) for r in rows] == [(1, 343, "2019-12-03 08:15:03")]


def test_approx_distinct_within_five_percent(spark, sf001):
    log = spark.read.parquet(os.path.join(sf001, "ad_events.parquet"))
    exact = {(r[0], r[1]): r[2] for r in sketches.distinct_devices_by_region(log).collect()}
    est = {(r[0], r[1]): r[2] for r in sketches.approx_distinct_devices_by_region(log).collect()}
    assert set(exact) == set(est)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_users_by_app_within_five_percent(spark, sf001):
    from adspark.functions.ids import is_identified, user_key

    log = spark.read.parquet(os.path.join(sf001, "ad_events.parquet"))
    exact = {
        r[0]: r[1]
        for r in log.where(is_identified())
        .groupBy(F.coalesce("appid", F.lit("")).alias("appid"))
        .agg(F.countDistinct(user_key()))
        .collect()
    }
    est = {r[0]: r[1] for r in sketches.approx_distinct_users_by_app(log).collect()}
    assert set(exact) == set(est)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_win_price_quantiles_rank_bounds(spark, odd):
    log = spark.read.parquet(os.path.join(odd, "ad_events.parquet"))
    got = {r.provincename: r for r in sketches.win_price_quantiles_by_province(log).collect()}
    won = log.where("iseffective = 1 and isbilling = 1 and iswin = 1").select(
        F.coalesce("provincename", F.lit("")).alias("p"), "winprice"
    )
    values = {}
    for r in won.collect():
        values.setdefault(r.p, []).append(r.winprice)
    assert set(values) == set(got)
    for p, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[p].n == n
        for q, est in ((0.5, got[p].p50), (0.9, got[p].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_approx_keyword_frequencies_bounds(spark, sf001):
    exact = {r.tag: r.weight for r in tagging.keyword_tag_counts(spark, sf001).collect()}
    total = sum(exact.values())
    est = {r.tag: r.weight_est for r in tagging.approx_keyword_frequencies(spark, sf001).collect()}
    assert all(t in est for t, w in exact.items() if w >= 0.001 * total)
    assert all(abs(w - exact[t]) <= 0.0005 * total for t, w in est.items())

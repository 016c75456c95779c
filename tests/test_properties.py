"""Laws that hold across jobs, and brute-force checks on generated logs."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adspark.functions.kpi import MEASURES
from adspark.operators import kpi, tags
from adspark.operators.tags import TagSides
from adspark.plans import identity, reports, tagging
from tests.compare import spark_rows
from tests.helpers import log_rows


def _sums(df, cols=MEASURES):
    row = df.agg(*[F.sum(c).alias(c) for c in cols]).first()
    return tuple(round(row[c], 6) for c in cols)


def test_funnel_is_monotone_and_differences_follow(spark, sf001):
    for r in reports.kpi_by_region(spark, sf001).collect():
        assert r.raw_requests >= r.valid_requests >= r.ad_requests
    for r in reports.kpi_rule_differences_by_region(spark, sf001).collect():
        assert r.d_raw_requests == r.d_valid_requests == r.d_ad_requests <= 0


def test_total_tag_weight_is_the_same_everywhere(spark, odd):
    total = tagging.event_tag_counts(spark, odd).agg(F.sum("weight")).first()[0]
    assert tagging.daily_user_profiles(spark, odd).agg(F.sum("weight")).first()[0] == total
    assert identity.identity_vertices(spark, odd).agg(F.sum("weight")).first()[0] == total
    assert identity.identity_profiles(spark, odd).agg(F.sum("weight")).first()[0] == total
    hist = identity.component_size_histogram(spark, odd).collect()
    ids = identity.device_components(spark, odd).count()
    assert sum(r.size * r.components for r in hist) == ids


def test_results_do_not_depend_on_partitioning(spark, odd):
    log = spark.read.parquet(os.path.join(odd, "ad_events.parquet"))
    sides = tagging.load_sides(spark, odd)
    one = spark_rows(tags.user_profiles(log.repartition(1), sides))
    many = spark_rows(tags.user_profiles(log.repartition(13), sides))
    assert one == many
    assert spark_rows(kpi.kpi_by_region(log.repartition(1))) == spark_rows(kpi.kpi_by_region(log.repartition(7)))


def test_tags_of_one_event(spark):
    # Made up for the test.
    row = {
        "adspacetype": 11, "adspacetypename": "视频", "appname": "Chess", "adplatformproviderid": 7, "client": 2,
        "networkmannername": "5G", "ispname": "联通", "provincename": "P", "cityname": "C", "keywords": "abc|stop", "mac": "m",
    }
    sides = TagSides(
        app_dict=spark.createDataFrame([], "appid string, appname string"),
        stopwords=spark.createDataFrame([("stop",)], "word string"),
        area_cache=spark.createDataFrame([], "geohash string, areas string"),
    )
    got = sorted(r.tag for r in tags.event_tags(log_rows(spark, [row]), sides).collect())
    assert got == sorted(["LC11", "LN视频", "APPChess", "CN7", "2 IOS D00010002", "_ D00020005", "联通D00030002", "Kabc", "ZPP", "ZCC"])


EVENT = st.fixed_dictionaries(
    {
        "requestmode": st.integers(0, 4),
        "processnode": st.integers(0, 4),
        "iseffective": st.integers(0, 1),
        "isbilling": st.integers(0, 1),
        "isbid": st.integers(0, 1),
        "iswin": st.integers(0, 1),
        "adorderid": st.integers(0, 2),
        "winprice": st.integers(0, 4000).map(lambda v: v / 2),
        "adpayment": st.integers(0, 4000).map(lambda v: v / 2),
        "provincename": st.sampled_from(["P1", "P2", "", "P1 "]),
        "keywords": st.lists(st.sampled_from(["ab", "abc", "stop", "四个字的", "😀😀", "abcdefghi", " x "]), max_size=4).map("|".join),
        "imei": st.sampled_from(["", "i1", "i2"]),
        "mac": st.sampled_from(["", "m1"]),
    }
)


def _python_kpis(events, rules):
    out = {}
    for e in events:
        k = out.setdefault(e["provincename"], [0] * 7 + [0.0, 0.0])
        billed = e["iseffective"] == 1 and e["isbilling"] == 1
        req = e["requestmode"] == 1
        pn = e["processnode"]
        if rules == "win_flag":
            stages = (req and pn >= 1, req and pn >= 2, req and pn >= 3)
            win = billed and e["iswin"] == 1 and e["adorderid"] != 0
            paid = billed and e["iswin"] == 1
        else:
            stages = (req and pn in (1, 2, 3), req and pn in (2, 3), req and pn == 3)
            win = paid = billed and e["isbid"] == 1 and e["adorderid"] != 0
        flags = stages + (billed and e["isbid"] == 1, win, e["requestmode"] == 2 and e["iseffective"] == 1,
                          e["requestmode"] == 3 and e["iseffective"] == 1)
        for i, f in enumerate(flags):
            k[i] += int(f)
        if paid:
            k[7] += e["winprice"]
            k[8] += e["adpayment"]
    return {p: tuple(v[:7]) + (v[7] / 1000, v[8] / 1000) for p, v in out.items()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(EVENT, min_size=1, max_size=30))
def test_kpis_match_brute_force(spark, events):
    log = log_rows(spark, events)
    for rules in ("win_flag", "bid_flag"):
        got = {r[0]: tuple(r[1:]) for r in kpi.kpi_report(log, ["provincename"], rules).collect()}
        assert got == _python_kpis(events, rules)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(EVENT, min_size=1, max_size=30))
def test_keyword_tags_match_brute_force(spark, events):
    sides = TagSides(stopwords=spark.createDataFrame([("stop",)], "word string"))
    got = {r.tag: r.weight for r in tags.tag_counts(tags.event_tags(log_rows(spark, events), sides, families=("keyword",))).collect()}
    want = {}
    for e in events:
        if not (e["imei"] or e["mac"]):
            continue
        for w in e["keywords"].split("|"):
            units = len(w.encode("utf-16-le")) // 2
            if 3 <= units <= 8 and w != "stop":
                want["K" + w] = want.get("K" + w, 0) + 1
    assert got == want

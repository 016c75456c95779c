"""KPI rule sets, device IDs, tag families and profile upserts on small built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from adspark.operators import kpi, profiles, tags
from adspark.operators.tags import TagSides
from tests.helpers import log_rows


def _report(spark, rows, rules):
    return kpi.kpi_report(log_rows(spark, rows), [], rules).first().asDict()


def test_request_stage_rules_differ(spark):
    rows = [{"requestmode": 1, "processnode": 4}]
    win, bid = _report(spark, rows, "win_flag"), _report(spark, rows, "bid_flag")
    assert (win["raw_requests"], win["valid_requests"], win["ad_requests"]) == (1, 1, 1)
    assert (bid["raw_requests"], bid["valid_requests"], bid["ad_requests"]) == (0, 0, 0)


def test_win_rules_differ(spark):
    lost_bid = [{"iseffective": 1, "isbilling": 1, "isbid": 1, "iswin": 0, "adorderid": 9, "winprice": 2000.0}]
    win, bid = _report(spark, lost_bid, "win_flag"), _report(spark, lost_bid, "bid_flag")
    assert (win["wins"], win["spend"]) == (0, 0.0)
    assert (bid["wins"], bid["spend"]) == (1, 2.0)
    no_bid = [{"iseffective": 1, "isbilling": 1, "isbid": 0, "iswin": 1, "adorderid": 0, "winprice": 2000.0}]
    win, bid = _report(spark, no_bid, "win_flag"), _report(spark, no_bid, "bid_flag")
    assert (win["wins"], win["spend"]) == (0, 2.0)
    assert (bid["wins"], bid["spend"]) == (0, 0.0)


def test_totals_of_empty_log_are_one_zero_row(spark):
    empty = log_rows(spark, [{"requestmode": 1}]).limit(0)
    rows = kpi.kpi_report(empty, [], "win_flag").collect()
    assert len(rows) == 1 and all(v == 0 for v in rows[0].asDict().values())


def test_user_key_and_device_ids(spark):
    rows = [{"mac": "x"}, {"imeimd5": "h"}, {"androidid": " "}, {"imei": "i", "idfa": "f"}]
    df = tags.with_device_ids(tags.with_user_key(tags.identified_events(log_rows(spark, rows))))
    got = sorted((r.user_key, tuple(r.ids)) for r in df.select("user_key", "ids").collect())
    assert got == [("IM: ", ("AD ",)), ("IM:i", ("IMi", "IDf")), ("IM:x", ("MCx",))]


def _family(spark, rows, family, stop=("stop",), app_dict=(("app.k", "Known"),)):
    sides = TagSides(
        app_dict=spark.createDataFrame(list(app_dict), "appid string, appname string"),
        stopwords=spark.createDataFrame([(w,) for w in stop], "word string"),
        area_cache=spark.createDataFrame([], "geohash string, areas string"),
    )
    out = tags.tag_counts(tags.event_tags(log_rows(spark, rows), sides, families=(family,)))
    return {r.tag: r.weight for r in out.collect()}


def test_slot_type_padding(spark):
    rows = [{"imei": "d", "adspacetype": v} for v in (2, 12, 123, 0, -1)]
    assert _family(spark, rows, "slot_type") == {"LC02": 1, "LC12": 1, "LC123": 1}


def test_network_matching_is_case_sensitive(spark):
    rows = [{"imei": "d", "networkmannername": v} for v in ("Wifi", "WIFI", "4G", "")]
    assert _family(spark, rows, "network") == {"WifiD00020001": 1, "_ D00020005": 2, "4GD00020002": 1}


def test_keyword_lengths_stopwords_and_repeats(spark):
    rows = [{"imei": "d", "keywords": "ab|abc|abcdefgh|abcdefghi|stop|abc|😀😀|😀"}]
    assert _family(spark, rows, "keyword") == {"Kabc": 2, "Kabcdefgh": 1, "K😀😀": 1}


def test_app_tag_fallbacks(spark):
    rows = [
        {"imei": "d", "appid": "app.u"},
        {"imei": "d", "appid": "app.k"},
        {"imei": "d", "appid": "app.k", "appname": "Logged"},
        {"imei": "d"},
    ]
    got = _family(spark, rows, "app", app_dict=(("app.k", "Known"), ("", "Empty")))
    assert got == {"APP其他": 1, "APPKnown": 1, "APPLogged": 1}


def test_os_and_carrier_tags(spark):
    rows = [{"imei": "d", "client": c, "ispname": i} for c, i in ((1, "移动"), (2, "中国移动"), (9, ""))]
    assert _family(spark, rows, "os") == {"1Android D00010001": 1, "2 IOS D00010002": 1, "_ 其他 D00010004": 1}
    assert _family(spark, rows, "carrier") == {"移动D00030001": 1, "_ D00030004": 2}


def test_unidentified_events_emit_nothing(spark):
    assert _family(spark, [{"imeimd5": "h", "client": 1}], "os") == {}


def test_upsert_profiles_replaces_only_written_users_of_the_day(spark):
    stored = spark.createDataFrame(
        [("a", "d1", [("t", 1)]), ("b", "d1", [("t", 2)]), ("b", "d0", [("t", 3)]), ("b", "d1", [("t", 2)])],
        "user_key string, day string, tags array<struct<tag:string,weight:bigint>>",
    )
    new = spark.createDataFrame([("b", "y", 5), ("b", "x", 1), ("c", "z", 1)], "user_key string, tag string, weight bigint")
    once = profiles.upsert_profiles(stored, new, "d1")
    twice = profiles.upsert_profiles(once, new, "d1")

    def rows(df):
        return sorted((r.user_key, r.day, tuple((t.tag, t.weight) for t in r.tags)) for r in df.collect())

    want = [("a", "d1", (("t", 1),)), ("b", "d0", (("t", 3),)), ("b", "d1", (("x", 1), ("y", 5))), ("c", "d1", (("z", 1),))]
    assert rows(once) == want
    assert rows(twice) == want


def test_profile_lines_format(spark):
    p = spark.createDataFrame([("u", "b,(", 2), ("u", "a", 10)], "user_key string, tag string, weight bigint")
    assert profiles.profile_lines(p).first().tags == "(a,10),(b,(,2)"


def _java_double(v: float) -> str:
    """Java's Double.toString form, from Python's shortest round-trip digits."""
    if v == 0:
        return "0.0"
    if 1e-3 <= abs(v) < 1e7:
        s = repr(float(v))
        return s if "." in s or "e" in s else s + ".0"
    mantissa, exp = f"{v:e}".split("e")
    digits = repr(float(v)).replace("-", "")
    sig = digits.replace(".", "").lstrip("0").split("e")[0].rstrip("0") or "0"
    m = sig[0] + "." + (sig[1:] or "0")
    return ("-" if v < 0 else "") + m + "E" + str(int(exp))


def test_region_report_line_shape(spark):
    report = spark.createDataFrame(
        [("North", "Port Town", 9, 7, 5, 6, 3, 8, 1, 0.25, 12.5)],
        "provincename string, cityname string, raw_requests long, valid_requests long, ad_requests long, "
        "bids long, wins long, impressions long, clicks long, spend double, cost double",
    )
    line = kpi.report_lines(report, ["provincename", "cityname"], "region").first().line
    assert line == "(North,Port Town):<9.0,7.0,5.0,6.0,3.0,0.25,12.5,8.0,1.0>"
    named = kpi.report_lines(report.withColumn("appname", F.lit(None).cast("string")), ["appname"], "name")
    assert named.first().line.startswith("null : <9.0,")


def test_keyed_mean_ignores_nulls(spark):
    pairs = spark.createDataFrame([("u", -6), ("u", 10), ("u", None), ("v", 7), ("w", None)], "key string, value int")
    got = {r.key: (r.total, r.mean) for r in kpi.keyed_mean(pairs, "key", "value").collect()}
    assert got == {"u": (4, 2.0), "v": (7, 7.0), "w": (None, None)}


def test_drop_stopwords_keeps_repeats_of_other_words(spark):
    from adspark.operators.lookups import drop_stopwords

    words = spark.createDataFrame([("x",), ("x",), ("stop",), ("Stop",), (None,)], "word string")
    stop = spark.createDataFrame([("stop",)], "word string")
    got = sorted((r.word or "") for r in drop_stopwords(words, stop).collect())
    assert got == ["", "Stop", "x", "x"]


def test_stored_lookup_leaves_unknown_apps_null(spark):
    from adspark.operators import lookups

    log = log_rows(spark, [{"appid": "app.u"}, {"appid": "app.k"}, {"appid": "app.e"}, {"appname": "Logged"}])
    stored = spark.createDataFrame([("app.k", "Known"), ("app.e", "")], "appid string, appname string")
    got = sorted((r.appname is None, r.appname or "") for r in lookups.fill_app_name_stored(log, stored).collect())
    assert got == [(False, ""), (False, "Known"), (False, "Logged"), (True, "")]


def test_per_event_measures_sum_to_the_report(spark, odd):
    import os

    log = spark.read.parquet(os.path.join(odd, "ad_events.parquet"))
    for rules in ("win_flag", "bid_flag"):
        per_event = kpi.with_kpis(log, rules).agg(*[F.sum(m).alias(m) for m in
                                                    ("raw_requests", "wins", "clicks", "spend", "cost")]).first()
        report = kpi.kpi_report(log, [], rules).first()
        for m in ("raw_requests", "wins", "clicks"):
            assert per_event[m] == report[m]
        for m in ("spend", "cost"):
            assert abs(per_event[m] - report[m]) < 1e-6


def test_extra_tag_columns_are_emitted(spark):
    sides = TagSides(stopwords=spark.createDataFrame([], "word string"))
    extra = F.array(F.struct(F.lit("EXTRA").alias("tag"), F.lit(None).cast("string").alias("kw"),
                             F.lit(1).cast("long").alias("weight")))
    rows = [{"imei": "d", "client": 1}, {"imei": "e", "client": 2}]
    out = tags.tag_counts(tags.event_tags(log_rows(spark, rows), sides, families=("os",), extra=(extra,)))
    assert {r.tag: r.weight for r in out.collect()} == {"EXTRA": 2, "1Android D00010001": 1, "2 IOS D00010002": 1}


def test_preview_is_ordered(spark):
    df = spark.createDataFrame([(i, f"k{i % 3}") for i in range(30)], "v int, k string")
    got = [r.v for r in kpi.preview(df, 5, [F.col("v").desc()]).collect()]
    assert got == [29, 28, 27, 26, 25]

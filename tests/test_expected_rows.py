"""Reports and lookups against rows worked out by hand, with ties, nulls and unreadable values."""

from __future__ import annotations

import datetime as dt

import pytest

from adspark.operators import geo, kpi
from adspark.operators.tags import TagSides, event_tags
from tests.helpers import log_rows

WON = {"iseffective": 1, "isbilling": 1, "iswin": 1}


def test_regions_with_equal_requests_rank_by_name(spark):
    request = {"requestmode": 1, "processnode": 1}
    regions = [("b", "x"), ("b", None), ("a", "z"), ("a", "z"), (None, "y")]
    log = log_rows(spark, [request | {"provincename": p, "cityname": c} for p, c in regions])
    got = [(r["rank"], r.provincename, r.cityname, r.raw_requests) for r in kpi.kpi_region_preview(log, 3).orderBy("rank").collect()]
    assert got == [(1, "a", "z", 2), (2, "", "y", 1), (3, "b", "", 1)]


def test_apps_with_equal_spend_rank_by_id(spark):
    rows = [
        WON | {"appid": "b", "winprice": 1500.0, "adorderid": 1}, WON | {"appid": "a", "winprice": 1500.0},
        WON | {"appid": None, "winprice": 500.0, "adorderid": 1}, WON | {"appid": "", "winprice": 2000.0}, {"appid": "c", "winprice": 9000.0},
    ]
    got = [tuple(r) for r in kpi.top_apps_by_spend(log_rows(spark, rows), 10).orderBy("rank").collect()]
    assert got == [(1, "", 2.5, 1), (2, "a", 1.5, 0), (3, "b", 1.5, 1), (4, "c", 0.0, 0)]


def test_days_are_read_as_written(spark):
    dates = ["2026-03-08 23:59:59", "2026-03-0800:00:01", "2026-02-30 10:00:00", "8 March", "", None]
    log = log_rows(spark, [{"requestmode": 2, "iseffective": 1, "requestdate": d} for d in dates])
    assert {r.day: r.impressions for r in kpi.kpi_by_day(log).collect()} == {dt.date(2026, 3, 8): 2, None: 4}


def test_cached_areas_of_event_cells(spark):
    cells = spark.createDataFrame([("wx4g0b", 3), ("wx4g0c", 1), ("wx4g0d", 2)], "geohash string, events bigint")
    cache = spark.createDataFrame([("wx4g0b", "B,,A"), ("wx4g0c", ""), ("other0", "C")], "geohash string, areas string")
    got = {r.geohash: (r.events, r.areas) for r in geo.with_cached_areas(cells, cache).collect()}
    assert got == {"wx4g0b": (3, ["B", "A"]), "wx4g0c": (1, []), "wx4g0d": (2, None)}


def test_stop_words_touch_only_keywords(spark):
    sides = TagSides(stopwords=spark.createDataFrame([("stop",), ("|ZPstop",), (None,)], "word string"))
    log = log_rows(spark, [{"imei": "d", "keywords": "stop|kept", "provincename": "stop"}])
    assert sorted(r.tag for r in event_tags(log, sides, ("keyword", "region")).collect()) == ["Kkept", "ZPstop"]

"""Ingest and parsing rules: split without quoting, strict numbers, dictionaries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adspark.functions.parse import parse_double, parse_int
from adspark.sources import dictionaries, ingest
from adspark.operators import lookups
from tests.helpers import raw_line


def _col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_int(spark):
    got = _col(spark, ["7", "+7", "007", " 7", "7.9", "", "2147483648", "x", None], parse_int)
    assert got == [7, 7, 7, 0, 0, 0, 0, 0, 0]


def test_parse_double_decimal(spark):
    got = _col(spark, ["6228", "6228.0", "7.9", "1e3", "NaN", "1d", "", "Infinity", "-.5", "1e999"], parse_double)
    assert got == [6228.0, 6228.0, 7.9, 1000.0, 0.0, 0.0, 0.0, 0.0, -0.5, 0.0]


def test_parse_double_integer_only(spark):
    got = _col(spark, ["6228", "6228.0", "7.9", "1e3"], lambda c: parse_double(c, "integer_only"))
    assert got == [6228.0, 0.0, 0.0, 0.0]


def test_split_log_field_counts(spark):
    lines = [
        raw_line({"sessionid": "a"}, 84),
        raw_line({"sessionid": "b"}, 85),
        raw_line({"sessionid": "c"}, 86),
        "," * 84,
    ]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    typed = ingest.typed_lines(df).select("sessionid", "mediatype", "title").collect()
    assert sorted(r[0] for r in typed) == ["", "b", "c"]
    assert all(r[1] == 0 and r[2] == "" for r in typed)


def test_split_ignores_quotes(spark):
    # A title holding a quoted comma shifts every later field by one.
    line = raw_line({"title": '"a', "keywords": 'b"'}, 86)
    df = spark.createDataFrame([(line,)], "value string")
    row = ingest.typed_lines(df).select("title", "keywords").first()
    assert (row[0], row[1]) == ('"a', 'b"')


def test_read_app_dict_last_line_wins(spark):
    lines = spark.createDataFrame(
        [(1, "1\tOld\tx\t1\tapp.a"), (2, "2\tShort\tx\tapp.b"), (3, "3\tNew \tx\t1\tapp.a\textra"), (4, "4\tBlank\tx\t1\t")],
        "line_no bigint, line string",
    )
    d = {r.appid: r.appname for r in dictionaries.read_app_dict(lines).collect()}
    assert d == {"app.a": "New ", "": "Blank"}


def test_upsert_app_dict_keeps_untouched_and_is_idempotent(spark):
    stored = spark.createDataFrame([("a", "A"), ("b", "B")], "appid string, appname string")
    updates = spark.createDataFrame([("b", "B2"), ("c", "C")], "appid string, appname string")
    once = lookups.upsert_app_dict(stored, updates)
    twice = lookups.upsert_app_dict(once, updates)
    want = {("a", "A"), ("b", "B2"), ("c", "C")}
    assert {tuple(r) for r in once.collect()} == want
    assert {tuple(r) for r in twice.collect()} == want


def test_read_stopwords_exact(spark):
    words = spark.createDataFrame([("w",), ("w ",), ("w",), ("",), ("W",)], "word string")
    assert sorted(r[0] for r in dictionaries.read_stopwords(words).collect()) == ["", "W", "w", "w "]


def test_convert_text_log_round_trips(spark, tmp_path):
    src = tmp_path / "raw"
    src.mkdir()
    lines = [raw_line({"sessionid": f"s{i}", "requestmode": i % 3 + 1, "winprice": "6228.0"}) for i in range(50)]
    lines += ["too,short", raw_line({"sessionid": "x", "adorderid": "7.9"}, 90)]
    (src / "part-0.txt").write_text("\n".join(lines) + "\n", encoding="utf-8")
    dst = str(tmp_path / "typed")
    ingest.convert_log(spark, str(src), dst)
    back = spark.read.parquet(dst)
    assert back.count() == 51
    assert back.where("sessionid = 'x'").first().adorderid == 0
    assert back.agg(F.sum("winprice")).first()[0] == 50 * 6228.0
    with pytest.raises(Exception):
        ingest.convert_log(spark, str(src), dst)


def test_dictionary_text_file_keeps_file_order(spark, tmp_path):
    path = tmp_path / "dict.txt"
    rows = [f"{i}\tName{i}\tcat\t1.0\tapp.{i % 7}" for i in range(200)]
    path.write_text("\n".join(rows) + "\n", encoding="utf-8")
    numbered = dictionaries.app_dict_lines_from_text(spark.read.text(str(path)))
    d = {r.appid: r.appname for r in dictionaries.read_app_dict(numbered).collect()}
    assert d == {f"app.{k}": f"Name{max(i for i in range(200) if i % 7 == k)}" for k in range(7)}

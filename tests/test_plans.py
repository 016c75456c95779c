"""Physical plan checks: built-in expressions only, pruned scans, one scan for tagging."""

from __future__ import annotations

import contextlib
import io
import re
from adspark.plans import identity, reports, tagging

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_region_report_reads_eleven_columns_and_shuffles_once(spark, sf001):
    p = plan(reports.kpi_by_region(spark, sf001))
    read_schema = [line for line in p.splitlines() if line.startswith("ReadSchema")][0]
    assert read_schema.split("struct<", 1)[1].count(",") + 1 == 11
    exchanges = [line for line in p.splitlines() if re.match(r"^\(\d+\) Exchange", line)]
    assert len(exchanges) == 1 and "partial_count" in p


def test_tagging_scans_the_log_once_without_python(spark, sf001):
    p = plan(tagging.event_tag_counts(spark, sf001))
    assert p.count("ad_events.parquet") == 1
    assert not any(n in p for n in PYTHON_NODES)


def test_tagging_broadcasts_small_lookups(spark, sf001):
    p = plan(tagging.event_tag_counts(spark, sf001))
    joins = [line for line in p.splitlines() if re.match(r"^\(\d+\) BroadcastHashJoin", line)]
    assert len(joins) == 3


def test_identity_jobs_have_no_python_nodes(spark, sf001):
    p = plan(identity.identity_vertices(spark, sf001))
    assert not any(n in p for n in PYTHON_NODES)


def test_rows_are_spread_only_when_asked(spark):
    from adspark.sources.tables import spread_partitions

    rows = spark.range(0, 1000, numPartitions=1)
    assert spread_partitions(rows) is rows
    spread = spread_partitions(rows, 6)
    assert spread.rdd.getNumPartitions() == 6
    assert sorted(r.id for r in spread.collect()) == list(range(1000))

"""Funnel and spend reports over the typed log.

Every report is one grouped aggregate: Spark computes partial aggregates on
the map side, so a hot group (one city or app holding a large share of the
rows) costs one partial row per task, not a skewed shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adspark.functions.kpi import (
    BID_FLAG, LINE_ORDER, WIN_FLAG, KpiRules, exact_sum, kpi_aggregates, kpi_parts, kpi_totals, measure_conditions, money, rules_for,
)
from adspark.functions.text import double_text
from adspark.functions.parse import text

TEXT_KEYS = {"provincename", "cityname", "ispname", "networkmannername", "appid", "appname", "adspacetypename"}


def key_column(name: str, null_as_empty: bool = True) -> Column:
    """A grouping key; text keys read null as '' (unless told not to) and are otherwise exact."""
    return text(name).alias(name) if null_as_empty and name in TEXT_KEYS else F.col(name)


def with_kpis(log: DataFrame, rules: KpiRules | str = WIN_FLAG) -> DataFrame:
    """Each event's contribution to the nine measures, as columns."""
    r = rules_for(rules)
    conds = measure_conditions(r)
    cols = [F.when(cond, 1).otherwise(0).cast("long").alias(name) for name, cond in conds.items()]
    cols += [
        F.when(r.paid(), F.col("winprice") / 1000.0).otherwise(0.0).alias("spend"),
        F.when(r.paid(), F.col("adpayment") / 1000.0).otherwise(0.0).alias("cost"),
    ]
    return log.select("*", *cols)


def kpi_report(
    log: DataFrame, by: list[str], rules: KpiRules | str = WIN_FLAG, null_as_empty: bool = True
) -> DataFrame:
    """The nine measures per group of ``by``; an empty ``by`` gives one row, also for an empty log.

    Text keys read null as ''; with ``null_as_empty=False`` null keys form their own group.
    """
    aggs = kpi_aggregates(rules)
    if not by:
        return log.agg(*aggs)
    return log.groupBy(*[key_column(c, null_as_empty) for c in by]).agg(*aggs)


def kpi_by_app_name(log: DataFrame, app_dict: DataFrame, rules: KpiRules | str = BID_FLAG, other: str | None = None) -> DataFrame:
    """The nine measures per display app name: the logged name, else the dictionary's, else ``other``.

    Measures are first aggregated per (appid, appname) on the log, so only
    those groups meet the dictionary, whatever its size, and a hot app is one
    partial row per task. Counts and raw price sums add up exactly; spend and
    cost are divided by 1000 once, after the last sum. ``other=None`` leaves
    unknown apps in a null group.
    """
    raw = log.groupBy(text("appid").alias("appid"), text("appname").alias("appname")).agg(*kpi_parts(rules))
    d = app_dict.select(F.col("appid").alias("_dict_appid"), F.col("appname").alias("_dict_name"))
    joined = raw.join(d, F.col("appid") == F.col("_dict_appid"), "left")
    looked_up = F.col("_dict_name") if other is None else F.coalesce("_dict_name", F.lit(other))
    name = F.when(F.col("appname") != "", F.col("appname")).otherwise(looked_up)
    return joined.groupBy(name.alias("appname")).agg(*kpi_totals())


def region_counts(log: DataFrame) -> DataFrame:
    """Events per province and city."""
    return log.groupBy(key_column("provincename"), key_column("cityname")).agg(F.count(F.lit(1)).alias("ct"))


def kpi_by_region(log: DataFrame) -> DataFrame:
    return kpi_report(log, ["provincename", "cityname"], WIN_FLAG)


def kpi_by_carrier(log: DataFrame) -> DataFrame:
    return kpi_report(log, ["ispname"], WIN_FLAG)


def kpi_by_network(log: DataFrame) -> DataFrame:
    return kpi_report(log, ["networkmannername"], WIN_FLAG)


def kpi_by_device_type(log: DataFrame) -> DataFrame:
    return kpi_report(log, ["devicetype"], WIN_FLAG)


def kpi_by_os(log: DataFrame) -> DataFrame:
    return kpi_report(log, ["client"], WIN_FLAG)


def kpi_by_region_bid_flag(log: DataFrame) -> DataFrame:
    return kpi_report(log, ["provincename", "cityname"], BID_FLAG)


def kpi_rule_differences(log: DataFrame, by: list[str]) -> DataFrame:
    """Bid-rule minus win-rule measures per group, in one aggregate over one scan."""
    win = measure_conditions(WIN_FLAG)
    bid = measure_conditions(BID_FLAG)
    aggs = [
        (F.count_if(bid[m]) - F.count_if(win[m])).alias(f"d_{m}")
        for m in ("raw_requests", "valid_requests", "ad_requests", "wins")
    ]
    for name, col in (("spend", "winprice"), ("cost", "adpayment")):
        aggs.append((money(col, BID_FLAG.paid()) - money(col, WIN_FLAG.paid())).alias(f"d_{name}"))
    return log.groupBy(*[key_column(c) for c in by]).agg(*aggs)


def ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with a gapless ``rank`` 1..n.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its
    best ``n``), so only ``n`` rows per task reach the final merge.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("rank"), *df.columns)


def preview(df: DataFrame, n: int, order_by: list[Column]) -> DataFrame:
    """The first ``n`` rows in a stated order, so a preview is reproducible."""
    return df.orderBy(*order_by).limit(n)


def kpi_region_preview(log: DataFrame, n: int = 20) -> DataFrame:
    report = kpi_by_region(log)
    order = [F.col("raw_requests").desc(), F.col("provincename").asc(), F.col("cityname").asc()]
    return ranked(report, order, n)


def keyed_mean(df: DataFrame, key: str, value: str) -> DataFrame:
    """Sum, count and mean of ``value`` per ``key``, in one partial aggregate."""
    n = F.count(value)
    total = F.when(n > 0, exact_sum(value))
    return df.groupBy(key).agg(total.alias("total"), n.alias("n"), F.when(n > 0, total / n).alias("mean"))


def mean_win_price_by_app(log: DataFrame) -> DataFrame:
    won = log.where(WIN_FLAG.paid()).select(text("appid").alias("appid"), "winprice")
    return keyed_mean(won, "appid", "winprice")


REQUEST_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def request_day() -> Column:
    """The date in the first 10 characters of requestdate, or null."""
    head = F.substr(text("requestdate"), F.lit(1), F.lit(10))
    return F.when(head.rlike(REQUEST_DAY_PATTERN + "$"), F.try_to_date(head, "yyyy-MM-dd"))


def kpi_by_day(log: DataFrame) -> DataFrame:
    return log.groupBy(request_day().alias("day")).agg(*kpi_aggregates(WIN_FLAG))


def daily_region_parts(log: DataFrame) -> DataFrame:
    """Win-rule measures per day, province and city of a part of the log, to be added up by ``daily_region_report``."""
    return log.groupBy(request_day().alias("day"), key_column("provincename"), key_column("cityname")).agg(*kpi_parts(WIN_FLAG))


def daily_region_report(parts: DataFrame) -> DataFrame:
    """The nine measures per day, province and city over all parts."""
    return parts.groupBy("day", "provincename", "cityname").agg(*kpi_totals())


def top_apps_by_spend(log: DataFrame, n: int = 10) -> DataFrame:
    paid = WIN_FLAG.paid()
    per_app = log.groupBy(text("appid").alias("appid")).agg(
        money("winprice", paid).alias("spend"),
        F.count_if(WIN_FLAG.win()).alias("wins"),
    )
    return ranked(per_app, [F.col("spend").desc(), F.col("appid").asc()], n)


def report_lines(report: DataFrame, keys: list[str], key_format: str = "region") -> DataFrame:
    """Text export of a bid-order report: ``(p,c):<v1,...,v9>`` or ``name : <v1,...,v9>``.

    Values are printed as doubles in the row-wise order (spend and cost before
    impressions and clicks); a null name prints as ``null``.
    """
    values = F.concat_ws(",", *[double_text(m) for m in LINE_ORDER])
    if key_format == "region":
        head = F.concat(F.lit("("), F.concat_ws(",", *[F.col(k) for k in keys]), F.lit("):<"))
    else:
        head = F.concat(F.coalesce(F.col(keys[0]), F.lit("null")), F.lit(" : <"))
    return report.select(*keys, F.concat(head, values, F.lit(">")).alias("line"))


def write_lines(lines: DataFrame, path: str, line_col: str = "line") -> str:
    """Writes one text line per row; fails if ``path`` exists."""
    lines.select(line_col).write.mode("errorifexists").text(path)
    return path


def query_log(spark: SparkSession, log: DataFrame, sql: str, view: str = "log") -> DataFrame:
    """Runs ``sql`` over the log registered as temporary view ``view``."""
    log.createOrReplaceTempView(view)
    return spark.sql(sql)


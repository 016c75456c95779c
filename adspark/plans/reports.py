"""Funnel and spend reports over the typed log ``ad_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adspark.operators import kpi
from adspark.sources import store
from adspark.session import new_output_dir
from adspark.sources.tables import read_log_table

# DuckDB fragments shared by the check SQL below.
_BILLED = "iseffective = 1 and isbilling = 1"
_WIN_PAID = f"{_BILLED} and iswin = 1"
_BID_PAID = f"{_BILLED} and isbid = 1 and adorderid <> 0"
WIN_MEASURES_SQL = f"""
  count(*) filter (where requestmode = 1 and processnode >= 1)::bigint as raw_requests,
  count(*) filter (where requestmode = 1 and processnode >= 2)::bigint as valid_requests,
  count(*) filter (where requestmode = 1 and processnode >= 3)::bigint as ad_requests,
  count(*) filter (where {_BILLED} and isbid = 1)::bigint as bids,
  count(*) filter (where {_WIN_PAID} and adorderid <> 0)::bigint as wins,
  count(*) filter (where requestmode = 2 and iseffective = 1)::bigint as impressions,
  count(*) filter (where requestmode = 3 and iseffective = 1)::bigint as clicks,
  coalesce(sum(winprice) filter (where {_WIN_PAID}), 0) / 1000 as spend,
  coalesce(sum(adpayment) filter (where {_WIN_PAID}), 0) / 1000 as cost"""
BID_MEASURES_SQL = f"""
  count(*) filter (where requestmode = 1 and processnode in (1, 2, 3))::bigint as raw_requests,
  count(*) filter (where requestmode = 1 and processnode in (2, 3))::bigint as valid_requests,
  count(*) filter (where requestmode = 1 and processnode = 3)::bigint as ad_requests,
  count(*) filter (where {_BILLED} and isbid = 1)::bigint as bids,
  count(*) filter (where {_BID_PAID})::bigint as wins,
  count(*) filter (where requestmode = 2 and iseffective = 1)::bigint as impressions,
  count(*) filter (where requestmode = 3 and iseffective = 1)::bigint as clicks,
  coalesce(sum(winprice) filter (where {_BID_PAID}), 0) / 1000 as spend,
  coalesce(sum(adpayment) filter (where {_BID_PAID}), 0) / 1000 as cost"""
_REGION = "coalesce(provincename, '') as provincename, coalesce(cityname, '') as cityname"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log_table(spark, data_dir)


REGION_COUNTS_SQL = f"select {_REGION}, count(*)::bigint as ct from ad_events group by 1, 2"


def region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per province and city."""
    return kpi.region_counts(_log(spark, data_dir))


KPI_BY_REGION_SQL = f"select {_REGION}, {WIN_MEASURES_SQL} from ad_events group by 1, 2"


def kpi_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine win-rule measures per province and city."""
    return kpi.kpi_by_region(_log(spark, data_dir))


KPI_BY_CARRIER_SQL = f"select coalesce(ispname, '') as ispname, {WIN_MEASURES_SQL} from ad_events group by 1"


def kpi_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine win-rule measures per carrier name."""
    return kpi.kpi_by_carrier(_log(spark, data_dir))


KPI_BY_NETWORK_SQL = (
    f"select coalesce(networkmannername, '') as networkmannername, {WIN_MEASURES_SQL} from ad_events group by 1"
)


def kpi_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine win-rule measures per network name ('Wifi' and 'WIFI' apart)."""
    return kpi.kpi_by_network(_log(spark, data_dir))


KPI_BY_DEVICE_TYPE_SQL = f"select devicetype, {WIN_MEASURES_SQL} from ad_events group by 1"


def kpi_by_device_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine win-rule measures per raw device-type code."""
    return kpi.kpi_by_device_type(_log(spark, data_dir))


KPI_BY_OS_SQL = f"select client, {WIN_MEASURES_SQL} from ad_events group by 1"


def kpi_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine win-rule measures per raw OS code."""
    return kpi.kpi_by_os(_log(spark, data_dir))


KPI_BY_REGION_BID_FLAG_SQL = f"select {_REGION}, {BID_MEASURES_SQL} from ad_events group by 1, 2"


def kpi_by_region_bid_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine bid-rule measures per province and city."""
    return kpi.kpi_by_region_bid_flag(_log(spark, data_dir))


KPI_BY_OS_BID_FLAG_SQL = f"select client, {BID_MEASURES_SQL} from ad_events group by 1"


def kpi_by_os_bid_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine bid-rule measures per raw OS code."""
    return kpi.kpi_report(_log(spark, data_dir), ["client"], "bid_flag")


KPI_TOTALS_WIN_FLAG_SQL = f"select {WIN_MEASURES_SQL} from ad_events"


def kpi_totals_win_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine win-rule measures over the whole log, one row."""
    return kpi.kpi_report(_log(spark, data_dir), [], "win_flag")


KPI_TOTALS_BID_FLAG_SQL = f"select {BID_MEASURES_SQL} from ad_events"


def kpi_totals_bid_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine bid-rule measures over the whole log, one row."""
    return kpi.kpi_report(_log(spark, data_dir), [], "bid_flag")


KPI_RULE_DIFFERENCES_BY_REGION_SQL = f"""
with w as (select {_REGION}, {WIN_MEASURES_SQL} from ad_events group by 1, 2),
     b as (select {_REGION}, {BID_MEASURES_SQL} from ad_events group by 1, 2)
select w.provincename, w.cityname,
  b.raw_requests - w.raw_requests as d_raw_requests,
  b.valid_requests - w.valid_requests as d_valid_requests,
  b.ad_requests - w.ad_requests as d_ad_requests,
  b.wins - w.wins as d_wins,
  b.spend - w.spend as d_spend,
  b.cost - w.cost as d_cost
from w join b using (provincename, cityname)"""


def kpi_rule_differences_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, bid-rule minus win-rule measures for the ones that differ."""
    return kpi.kpi_rule_differences(_log(spark, data_dir), ["provincename", "cityname"])


KPI_REGION_PREVIEW_SQL = f"""
select (row_number() over (order by raw_requests desc, provincename, cityname))::int as rank, *
from (select {_REGION}, {WIN_MEASURES_SQL} from ad_events group by 1, 2)
order by rank limit 20"""


def kpi_region_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 regions with the most raw requests, ranked."""
    return kpi.kpi_region_preview(_log(spark, data_dir), 20)


MEAN_WIN_PRICE_BY_APP_SQL = f"""
select coalesce(appid, '') as appid, sum(winprice) as total, count(*)::bigint as n, sum(winprice) / count(*) as mean
from ad_events where {_WIN_PAID} group by 1"""


def mean_win_price_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, count and mean win price per app over won, billed events."""
    return kpi.mean_win_price_by_app(_log(spark, data_dir))


DAY_SQL = """(case when regexp_full_match(substr(coalesce(requestdate, ''), 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            then try_strptime(substr(requestdate, 1, 10), '%Y-%m-%d')::date end)"""
KPI_BY_DAY_SQL = f"""
select {DAY_SQL} as day,
  {WIN_MEASURES_SQL}
from ad_events group by 1"""


def kpi_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine win-rule measures per calendar day of the request time; unreadable times form a null day."""
    return kpi.kpi_by_day(_log(spark, data_dir))


TOP_APPS_BY_SPEND_SQL = f"""
select (row_number() over (order by spend desc, appid))::int as rank, appid, spend, wins from (
  select coalesce(appid, '') as appid,
    coalesce(sum(winprice) filter (where {_WIN_PAID}), 0) / 1000 as spend,
    count(*) filter (where {_WIN_PAID} and adorderid <> 0)::bigint as wins
  from ad_events group by 1)
order by rank limit 10"""


def top_apps_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 app IDs with the highest win-rule spend."""
    return kpi.top_apps_by_spend(_log(spark, data_dir), 10)


def java_double_sql(v: str) -> str:
    """DuckDB text of a double in the export's form: plain for 0.001 <= |v| < 1e7, else 'E' notation."""
    e = f"floor(log10(abs({v})))::int"
    return (
        f"(case when {v} = 0 then '0.0' when abs({v}) >= 0.001 and abs({v}) < 1e7 then {v}::double::varchar "
        f"else ({v} / pow(10, {e}))::varchar || 'E' || {e}::varchar end)"
    )


KPI_BY_REGION_BID_FLAG_LINES_SQL = f"""
select provincename, cityname,
  '(' || provincename || ',' || cityname || '):<' || concat_ws(',',
    {java_double_sql('raw_requests')}, {java_double_sql('valid_requests')}, {java_double_sql('ad_requests')},
    {java_double_sql('bids')}, {java_double_sql('wins')}, {java_double_sql('spend')}, {java_double_sql('cost')},
    {java_double_sql('impressions')}, {java_double_sql('clicks')}) || '>' as line
from ({KPI_BY_REGION_BID_FLAG_SQL})"""


def kpi_by_region_bid_flag_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bid-rule region report as one text line per region."""
    report = kpi.kpi_by_region_bid_flag(_log(spark, data_dir))
    lines = kpi.report_lines(report, ["provincename", "cityname"], "region")
    lines = store.materialize(spark, lines, "kpi_by_region_bid_flag_rows")
    kpi.write_lines(lines, new_output_dir(spark, "kpi_by_region_bid_flag_lines"))
    return lines


# A default statement for the ad hoc SQL job: requests per carrier and network.
DEFAULT_ADHOC_SQL = (
    "select ispname, networkmannername, count(*) as events, "
    "sum(case when requestmode = 1 then 1 else 0 end) as requests "
    "from log group by ispname, networkmannername"
)


ADHOC_SQL_OVER_LOG_SQL = DEFAULT_ADHOC_SQL.replace("from log", "from ad_events")


def adhoc_sql_over_log(spark: SparkSession, data_dir: str, sql: str = DEFAULT_ADHOC_SQL) -> DataFrame:
    """Runs a user-supplied SQL statement over the typed log registered as view ``log``."""
    return kpi.query_log(spark, _log(spark, data_dir), sql, "log")

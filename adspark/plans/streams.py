"""Streaming jobs; their results equal the batch jobs over the whole log."""

from __future__ import annotations

from adspark.plans.reports import KPI_BY_REGION_SQL, WIN_MEASURES_SQL
from adspark.plans.tagging import DAILY_USER_PROFILES_SQL
from adspark.streaming.reports import streaming_hourly_kpis, streaming_kpi_by_region, streaming_user_profiles

STREAMING_KPI_BY_REGION_SQL = KPI_BY_REGION_SQL

STREAMING_HOURLY_KPIS_SQL = f"""
select window_start, {WIN_MEASURES_SQL} from (
  select *, try_strptime(regexp_replace(coalesce(requestdate, ''), '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}) ?', '\\1 '),
                         '%Y-%m-%d %H:%M:%S') as t,
         date_trunc('hour', t) as window_start
  from ad_events
  where regexp_full_match(coalesce(requestdate, ''), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ?[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}'))
where t is not null group by 1"""

STREAMING_USER_PROFILES_SQL = DAILY_USER_PROFILES_SQL

__all__ = [
    "streaming_kpi_by_region",
    "streaming_hourly_kpis",
    "streaming_user_profiles",
    "STREAMING_KPI_BY_REGION_SQL",
    "STREAMING_HOURLY_KPIS_SQL",
    "STREAMING_USER_PROFILES_SQL",
]

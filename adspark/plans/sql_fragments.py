"""DuckDB fragments shared by the check SQL of the jobs.

They restate the row rules of the jobs in DuckDB so each job can be checked
against an independent engine over the same tables.
"""

from __future__ import annotations

from adspark.functions.geohash import BASE32, BITS, CELLS

_DECIMAL = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def parsed_double_sql(col: str) -> str:
    """Text read as a finite double, else 0."""
    v = f"(case when regexp_matches(coalesce({col}, ''), {_DECIMAL}) then try_cast({col} as double) end)"
    return f"(case when isfinite({v}) then {v} else 0.0 end)"


def _interleave(x: str, y: str) -> str:
    terms = []
    for i in range(BITS):
        terms.append(f"((({x} >> {BITS - 1 - i}) & 1) << {2 * BITS - 1 - 2 * i})")
        terms.append(f"((({y} >> {BITS - 1 - i}) & 1) << {2 * BITS - 2 - 2 * i})")
    return "(" + " | ".join(terms) + ")"


def geohash_sql(lon: str, lat: str) -> str:
    """6-character geohash of a usable position, else null."""
    x = f"least(floor(({lon} + 180) / 360 * {CELLS})::bigint, {CELLS - 1})"
    y = f"least(floor(({lat} + 90) / 180 * {CELLS})::bigint, {CELLS - 1})"
    bits = _interleave(x, y)
    chars = " || ".join(f"substr('{BASE32}', (({bits} >> {25 - 5 * j}) & 31)::int + 1, 1)" for j in range(6))
    usable = f"({lon} between -180 and 180 and {lat} between -90 and 90 and not ({lon} = 0 and {lat} = 0))"
    return f"(case when {usable} then {chars} end)"


def decode_sql(g: str) -> tuple[str, str]:
    """Cell indices (x, y) of a 6-character geohash text."""
    digits = [f"(instr('{BASE32}', substr({g}, {j + 1}, 1)) - 1)::bigint" for j in range(6)]
    bits = "(" + " | ".join(f"({d} << {25 - 5 * j})" for j, d in enumerate(digits)) + ")"
    x = " | ".join(f"((({bits} >> {2 * BITS - 1 - 2 * i}) & 1) << {BITS - 1 - i})" for i in range(BITS))
    y = " | ".join(f"((({bits} >> {2 * BITS - 2 - 2 * i}) & 1) << {BITS - 1 - i})" for i in range(BITS))
    return f"({x})", f"({y})"


GEOHASH_OF_EVENT_SQL = geohash_sql(parsed_double_sql("long"), parsed_double_sql("lat"))

IDENTIFIED_SQL = (
    "(coalesce(imei, '') <> '' or coalesce(mac, '') <> '' or coalesce(idfa, '') <> '' "
    "or coalesce(openudid, '') <> '' or coalesce(androidid, '') <> '')"
)

USER_KEY_SQL = (
    "'IM:' || coalesce(nullif(coalesce(imei, ''), ''), nullif(coalesce(mac, ''), ''), "
    "nullif(coalesce(idfa, ''), ''), nullif(coalesce(openudid, ''), ''), nullif(coalesce(androidid, ''), ''))"
)

DEVICE_IDS_SQL = (
    "list_filter([case when coalesce(imei, '') <> '' then 'IM' || imei end, "
    "case when coalesce(mac, '') <> '' then 'MC' || mac end, "
    "case when coalesce(idfa, '') <> '' then 'ID' || idfa end, "
    "case when coalesce(openudid, '') <> '' then 'OP' || openudid end, "
    "case when coalesce(androidid, '') <> '' then 'AD' || androidid end], lambda x: x is not null)"
)

APP_DICT_SQL = """
select appid, arg_max(appname, line_no) as appname from (
  select string_split(line, chr(9)) as f, line_no from app_dict_lines)
cross join lateral (select f[5] as appid, f[2] as appname)
where len(f) >= 5 group by appid"""

# UTF-16 length: code points plus one per character outside the basic plane.
UTF16_LEN_SQL = "(length({w}) + length(regexp_replace({w}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"

# The tags of every identified event, one row per emission: (ev, family, tag).
# ``ev`` numbers the events, ``src`` holds the identified events with
# user_key, ids, the dictionary name and the cached areas.
EVENT_TAGS_SQL = f"""
with d as ({APP_DICT_SQL}),
src as (
  select row_number() over () as ev, e.*, {USER_KEY_SQL} as user_key, {DEVICE_IDS_SQL} as ids,
         d.appname as dict_name, c.areas as cached_areas
  from (select *, {GEOHASH_OF_EVENT_SQL} as geohash from ad_events where {IDENTIFIED_SQL}) e
  left join d on coalesce(e.appid, '') = d.appid
  left join area_cache c on e.geohash = c.geohash),
tags as (
  select ev, 'slot_type' as family,
         case when adspacetype < 10 then 'LC0' || adspacetype else 'LC' || adspacetype end as tag
    from src where adspacetype > 0
  union all
  select ev, 'slot_name', 'LN' || adspacetypename from src where coalesce(adspacetypename, '') <> ''
  union all
  select ev, 'app', 'APP' || case when coalesce(appname, '') <> '' then appname else coalesce(dict_name, '其他') end
    from src where coalesce(appname, '') <> '' or coalesce(appid, '') <> ''
  union all
  select ev, 'channel', 'CN' || adplatformproviderid from src where adplatformproviderid <> 0
  union all
  select ev, 'os', case client when 1 then '1Android D00010001' when 2 then '2 IOS D00010002'
                      when 3 then '3 WinPhone D00010003' else '_ 其他 D00010004' end from src
  union all
  select ev, 'network', case coalesce(networkmannername, '') when 'Wifi' then 'WifiD00020001'
      when '4G' then '4GD00020002' when '3G' then '3GD00020003' when '2G' then '2GD00020004'
      else '_ D00020005' end from src
  union all
  select ev, 'carrier', case coalesce(ispname, '') when '移动' then '移动D00030001' when '联通' then '联通D00030002'
      when '电信' then '电信D00030003' else '_ D00030004' end from src
  union all
  select ev, 'keyword', 'K' || w from (select ev, unnest(string_split(coalesce(keywords, ''), '|')) as w from src)
    where {UTF16_LEN_SQL.format(w='w')} between 3 and 8 and w not in (select word from stopwords where word is not null)
  union all
  select ev, 'region', 'ZP' || provincename from src where coalesce(provincename, '') <> ''
  union all
  select ev, 'region', 'ZC' || cityname from src where coalesce(cityname, '') <> ''
  union all
  select ev, 'area', a from (select ev, unnest(string_split(cached_areas, ',')) as a from src
                             where cached_areas is not null) where a <> ''
)"""


def family_counts_sql(families: tuple[str, ...] | None) -> str:
    where = "" if families is None else "where family in (" + ", ".join(f"'{f}'" for f in families) + ")"
    return f"{EVENT_TAGS_SQL}\nselect tag, count(*)::bigint as weight from tags {where} group by tag"

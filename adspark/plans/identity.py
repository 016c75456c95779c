"""Identity jobs: the device graph, its components and identity profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.operators import graph, kpi
from adspark.plans import tagging
from adspark.plans.sql_fragments import DEVICE_IDS_SQL, EVENT_TAGS_SQL, IDENTIFIED_SQL
from adspark.plans.tagging import DEFAULT_DAY, load_sides
from adspark.session import new_output_dir, store_dir
from adspark.sources import store
from adspark.sources.tables import read_log_table

IDENTITY_EDGES_SQL = f"""
select distinct ids[1] as src, unnest(ids) as dst
from (select {DEVICE_IDS_SQL} as ids from ad_events where {IDENTIFIED_SQL})"""


def identity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges of the device identity graph: each event's first ID to each of its IDs."""
    return graph.identity_edges(read_log_table(spark, data_dir, spread=True))


IDENTITY_VERTICES_SQL = f"""{EVENT_TAGS_SQL}
select id, tag, sum(weight)::bigint as weight from (
  select s.ids[1] as id, t.tag, 1 as weight from tags t join src s using (ev)
  union all
  select ids[1], unnest(ids), 0 from src)
group by 1, 2"""


def identity_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's tags, and its IDs at weight 0, gathered on its first ID."""
    return graph.identity_vertices(read_log_table(spark, data_dir, spread=True), load_sides(spark, data_dir))


# Reachability closure over the undirected graph; labels are the smallest reachable ID.
DEVICE_COMPONENTS_SQL = f"""
with recursive e as ({IDENTITY_EDGES_SQL}),
u as (select src as a, dst as b from e union select dst, src from e),
reach(a, b) as (select a, a from u union select r.a, u.b from reach r join u on r.b = u.a)
select a as id, min(b) as component from reach group by a"""


def device_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.connected_components(graph.identity_edges(read_log_table(spark, data_dir, spread=True)))


def device_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device ID labelled with the smallest ID connected to it through shared events."""
    return device_labels(spark, data_dir)


IDENTITY_COMPONENT_MEMBER_ROWS_SQL = f"""
with l as ({DEVICE_COMPONENTS_SQL})
select component, id, count(*) over (partition by component)::bigint as size from l"""


def identity_component_member_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each component's member IDs, one row per member, with the component's size."""
    return graph.component_member_rows(device_labels(spark, data_dir))


COMPONENT_SIZE_HISTOGRAM_SQL = f"""
with l as ({DEVICE_COMPONENTS_SQL})
select size, count(*)::bigint as components from (select component, count(*)::bigint as size from l group by 1)
group by 1"""


def component_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many identity components have each size; exposes giant components."""
    return graph.component_size_histogram(device_labels(spark, data_dir))


IDENTITY_PROFILES_SQL = f"""
with v as ({IDENTITY_VERTICES_SQL}),
l as ({DEVICE_COMPONENTS_SQL})
select l.component, v.tag, sum(v.weight)::bigint as weight from v join l using (id) group by 1, 2"""


def identity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag weights per identity (component of linked device IDs), its IDs at weight 0."""
    return graph.identity_profiles(read_log_table(spark, data_dir, spread=True), load_sides(spark, data_dir))


TAG_AUDIENCE_SIZES_SQL = f"""
with p as ({IDENTITY_PROFILES_SQL}), l as ({DEVICE_COMPONENTS_SQL}),
n as (select component, count(*) as size from l group by 1)
select tag, count(*)::bigint as identities, sum(size)::bigint as devices, sum(weight)::bigint as weight
from p join n using (component) where weight > 0 group by 1"""


def tag_audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many identities and device IDs each tag reaches."""
    labels = device_labels(spark, data_dir)
    log = read_log_table(spark, data_dir, spread=True)
    return graph.tag_audience_sizes(graph.identity_profiles(log, load_sides(spark, data_dir), labels), labels)


DEVICE_ID_SHARING_SQL = f"""
with src as (select {DEVICE_IDS_SQL} as ids from ad_events where {IDENTIFIED_SQL}),
r as (select ids, unnest(ids) as id from src),
p as (select distinct id, other from (select id, unnest(ids) as other from r) where id <> other),
k as (select id, substr(other, 1, 2) as kind, count(*) as n from p group by 1, 2),
m as (select id, sum(n) as linked, max(n) as most from k group by 1)
select e.id, e.events::bigint as events, coalesce(m.linked, 0)::bigint as linked_ids, coalesce(m.most, 0)::bigint as max_per_kind
from (select id, count(*) as events from r group by 1) e left join m using (id)"""


def device_id_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each device ID, how many other IDs appear with it; finds placeholders and shared IDs."""
    return graph.device_id_sharing(read_log_table(spark, data_dir, spread=True))


UPSERT_IDENTITY_PROFILE_ROWS_SQL = f"""
with p as ({IDENTITY_PROFILES_SQL})
select user_key, day, t.tag as tag, t.weight as weight from (select user_key, day, unnest(tags) as t from profile_store
  where not (day = '{DEFAULT_DAY}' and coalesce(user_key in (select component from p), false)) or day is null)
union all
select component, '{DEFAULT_DAY}', tag, weight from p"""


def upsert_identity_profile_rows(
    spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, store_path: str | None = None
) -> DataFrame:
    """Stores the day's identity profiles, one row per tag: the rows of written identities replaced, all else kept."""
    rows = identity_profiles(spark, data_dir).withColumnRenamed("component", "user_key")
    path = store_path or store_dir(spark, "identity_profile_rows", data_dir)
    return tagging.store_profile_rows(spark, data_dir, rows.withColumn("day", F.lit(day)), path)


def add_identity_day(spark: SparkSession, edges: DataFrame, day: str | None, store_path: str) -> None:
    """Adds one day's identity edges to the stored identities; stores changed labels and which labels they replace.

    Days must be added in order. Only identities that the edges touch are searched.
    """
    labels = store.read_store(spark, f"{store_path}/labels", ["id"], spark.createDataFrame([], "id string, component string"))
    changed, outdated = graph.join_components(labels, edges)
    store.append_write(outdated.select("old_component", F.lit(day).cast("date").alias("day"), "component"), f"{store_path}/changes")
    store.append_write(changed, f"{store_path}/labels")


def identity_changes_by_day(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Builds the device identities day by day and returns which identity each outdated label belongs to since when.

    Following ``component`` from any outdated label leads to its identity's
    current one, so histories stored under old labels stay together. Events
    without a day are added before the first day.
    """
    path = store_path or new_output_dir(spark, "identities_by_day")
    log = read_log_table(spark, data_dir, spread=True).withColumn("day", kpi.request_day().cast("string"))
    # An edge matters on the first day that has it; '' stands for no day.
    edges = graph.identity_edges(log, by=("day",)).groupBy("src", "dst").agg(F.min(F.coalesce("day", F.lit(""))).alias("day"))
    edges = store.materialize(spark, edges, "identity_edges_by_day")
    for row in edges.select("day").distinct().orderBy("day").collect():
        add_identity_day(spark, edges.where(F.col("day") == row.day), row.day or None, path)
    return store.read_store(spark, f"{path}/changes", base=spark.createDataFrame([], "old_component string, day date, component string"))

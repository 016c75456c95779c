"""The device identity graph and its connected components.

Vertices are kind-prefixed device IDs. Each event links its first ID to each
of its IDs (a star per event rather than all pairs), which connects exactly
the same sets with at most five edges per event.

Components are found with the alternating large-star / small-star algorithm
(Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014).
Each round is a few grouped minimums and joins. The minimums are checkpointed
before they are joined: adaptive execution splits a hub vertex's rows only when
neither side of the join is a grouped aggregate. Every round's edges are checkpointed to the shared checkpoint
folder, so lineage stays short and a lost executor recomputes one round.
Labels are the smallest ID string of each component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.operators.tags import TagSides, event_tags, identified_events, with_device_ids
from adspark.session import checkpoint_root


def identity_edges(log: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``(src, dst, *by)``: each identified event's first ID linked to each of its IDs, itself included."""
    events = with_device_ids(identified_events(log))
    return events.select(F.get("ids", 0).alias("src"), F.explode("ids").alias("dst"), *by).distinct()


def identity_vertices(log: DataFrame, sides: TagSides) -> DataFrame:
    """``(id, tag, weight)``: each event's tags (weight 1) and IDs (weight 0) on its first ID only."""
    events = with_device_ids(log).withColumn("id", F.get("ids", 0))
    tagged = event_tags(events, sides, keep=("id",), with_ids=True)
    return tagged.groupBy("id", "tag").agg(F.sum("weight").alias("weight"))


def _oriented(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Undirected edges as ``(hi, lo)`` with hi > lo, self-loops and repeats dropped."""
    e = edges.select(F.greatest(src, dst).alias("hi"), F.least(src, dst).alias("lo"))
    return e.where(F.col("hi") != F.col("lo")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    """Links every vertex's larger neighbours to the minimum of the vertex and its neighbours.

    For an edge (hi, lo) the output is (hi, m(lo)) with m(v) the smallest of v
    and its smaller neighbours.
    """
    mins = e.groupBy(F.col("hi").alias("v")).agg(F.min("lo").alias("m")).checkpoint()
    joined = e.join(mins, e["lo"] == mins["v"], "left")
    # One output row per input edge; repeats are removed by the small-star step that follows.
    return joined.select("hi", F.coalesce("m", "lo").alias("lo"))


def _small_star(e: DataFrame) -> DataFrame:
    """Links every vertex and its smaller neighbours to the minimum among them.

    For a vertex v with smaller neighbours S and m = min(S), each edge (v, u)
    becomes (u, m) when u != m and (v, m) when u == m.
    """
    mins = e.groupBy("hi").agg(F.min("lo").alias("m")).checkpoint()
    joined = e.join(mins, "hi")
    new_hi = F.when(F.col("lo") == F.col("m"), F.col("hi")).otherwise(F.col("lo"))
    return joined.select(new_hi.alias("hi"), F.col("m").alias("lo")).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every vertex has at most one smaller neighbour and that one is a root.

    One grouped aggregate over both ends of every edge: per vertex, how many
    parents it has (edges where it is ``hi``) and whether it is a parent.
    """
    ends = e.select(F.col("hi").alias("v"), F.lit(1).alias("child"), F.lit(0).alias("parent")).unionByName(
        e.select(F.col("lo").alias("v"), F.lit(0).alias("child"), F.lit(1).alias("parent"))
    )
    per_vertex = ends.groupBy("v").agg(F.sum("child").alias("parents"), F.max("parent").alias("is_parent"))
    bad = per_vertex.where((F.col("parents") > 1) | ((F.col("parents") >= 1) & (F.col("is_parent") == 1)))
    return bad.limit(1).count() == 0


def connected_components(
    edges: DataFrame, vertices: DataFrame | None = None, src: str = "src", dst: str = "dst"
) -> DataFrame:
    """``(id, component)`` for every vertex, component = smallest ID reachable ignoring direction.

    ``vertices`` (column ``id``) adds vertices without edges to the edges' ends.
    """
    checkpoint_root(edges.sparkSession)
    # Read three times below, so stored first: finding the edges may take longer than all that follows.
    edges = edges.select(src, dst).checkpoint()
    ends = edges.select(F.col(src).alias("id")).unionByName(edges.select(F.col(dst).alias("id")))
    if vertices is not None:
        ends = ends.unionByName(vertices.select("id"))
    vertices = ends.distinct()
    e = _oriented(edges, src, dst).checkpoint()
    while not _is_star_forest(e):
        e = _small_star(_large_star(e).checkpoint()).checkpoint()
    parent = e.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
    return vertices.join(parent, "id", "left").select("id", F.coalesce("component", "id").alias("component")).checkpoint()


def join_components(labels: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Adds new edges to labelled vertices: ``(changed labels, outdated labels)``.

    ``labels`` is ``(id, component)`` as ``connected_components`` gives it, so
    far. Each end of a new edge stands for its whole component, so only the
    components that the edges touch are searched. ``(id, component)`` of the
    first result are the new vertices and those whose label changed; the second
    is ``(old_component, component)`` for labels that no longer hold.
    """
    checkpoint_root(labels.sparkSession)
    end = lambda name: labels.select(F.col("id").alias(name), F.col("component").alias(f"{name}_component"))
    known = edges.select("src", "dst").join(end("src"), "src", "left").join(end("dst"), "dst", "left")
    known = known.select("src", "dst", F.coalesce("src_component", "src").alias("a"), F.coalesce("dst_component", "dst").alias("b"))
    merged = connected_components(known, src="a", dst="b")
    moved = merged.where("id != component").select(F.col("id").alias("old_component"), "component")
    outdated = moved.join(labels.select(F.col("component").alias("old_component")).distinct(), "old_component", "left_semi").checkpoint()
    fresh = merged.join(labels.select("id"), "id", "left_anti")
    relabelled = labels.withColumnRenamed("component", "old_component").join(outdated, "old_component").select("id", "component")
    return fresh.unionByName(relabelled), outdated


def attach_component(rows: DataFrame, labels: DataFrame, id_col: str = "id") -> DataFrame:
    """Adds each row's component label by joining on its vertex ID."""
    return rows.join(labels.withColumnRenamed("id", id_col), id_col, "inner")


def component_sizes(labels: DataFrame) -> DataFrame:
    """``(component, size)``."""
    return labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))


def component_member_rows(labels: DataFrame) -> DataFrame:
    """``(component, id, size)``: one row per member, with its component's size.

    Members stay rows rather than one list per component: a placeholder ID
    shared by many devices makes one component hold a large share of all IDs.
    """
    return labels.join(component_sizes(labels).checkpoint(), "component").select("component", "id", "size")


def component_size_histogram(labels: DataFrame) -> DataFrame:
    """``(size, components)``: how many components have each size."""
    return component_sizes(labels).groupBy("size").agg(F.count(F.lit(1)).alias("components"))


def identity_profiles(log: DataFrame, sides: TagSides, labels: DataFrame | None = None) -> DataFrame:
    """``(component, tag, weight)``: tag weights per identity, member IDs at weight 0.

    Tags are first summed per (first ID, tag), then moved to the first ID's
    component and summed again; each event counts once. ``labels`` are the
    log's components where the caller has them.
    """
    labels = connected_components(identity_edges(log)) if labels is None else labels
    vertices = identity_vertices(log, sides)
    # An ID has many tags and one label: a hash table of the labels saves sorting the tags.
    joined = attach_component(vertices, labels.hint("shuffle_hash"), "id")
    return joined.groupBy("component", "tag").agg(F.sum("weight").alias("weight"))


def tag_audience_sizes(profiles: DataFrame, labels: DataFrame) -> DataFrame:
    """``(tag, identities, devices, weight)``: identities with each tag, their device IDs and the tag's weight."""
    tagged = profiles.where("weight > 0").join(component_sizes(labels).checkpoint(), "component")
    return tagged.groupBy("tag").agg(
        F.count(F.lit(1)).alias("identities"), F.sum("size").alias("devices"), F.sum("weight").alias("weight")
    )


def device_id_sharing(log: DataFrame) -> DataFrame:
    """``(id, events, linked_ids, max_per_kind)``: how many other IDs appear with each ID, at most of one kind.

    An event has at most one ID of each kind, so more than one linked ID of a
    kind means that devices share the ID.
    """
    sets = with_device_ids(identified_events(log)).groupBy("ids").agg(F.count(F.lit(1)).alias("events"))
    rows = sets.select("ids", "events", F.explode("ids").alias("id"))
    events = rows.groupBy("id").agg(F.sum("events").alias("events"))
    pairs = rows.select("id", F.explode("ids").alias("other")).where("id != other").distinct()
    kinds = pairs.groupBy("id", F.substring("other", 1, 2).alias("kind")).agg(F.count(F.lit(1)).alias("n"))
    linked = kinds.groupBy("id").agg(F.sum("n").alias("linked_ids"), F.max("n").alias("max_per_kind"))
    return events.join(linked, "id", "left").na.fill(0, ["linked_ids", "max_per_kind"])

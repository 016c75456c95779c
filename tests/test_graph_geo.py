"""Connected components, identity profiles, geocells and area lookups."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from adspark.functions.geohash import EARTH_RADIUS_M, with_geocell
from adspark.operators import geo, graph
from adspark.operators.tags import TagSides
from tests.helpers import log_rows


def _components(spark, edges, vertices=None):
    e = spark.createDataFrame(edges, "src string, dst string")
    v = None if vertices is None else spark.createDataFrame([(x,) for x in vertices], "id string")
    return {r.id: r.component for r in graph.connected_components(e, v).collect()}


def _union_find(edges, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def test_two_components_joined_at_their_largest_ids(spark):
    labels = _components(spark, [("a", "z"), ("b", "z"), ("y", "b"), ("c", "x"), ("x", "d")])
    assert labels == dict.fromkeys("abyz", "a") | dict.fromkeys("cdx", "c")


def test_hub_rows_are_split_between_tasks(spark):
    from adspark.operators.graph import attach_component, connected_components

    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        labels = connected_components(spark.range(200).selectExpr("'hub' src", "cast(id as string) dst"))
        hub = spark.range(0, 200_000, 1, 8).selectExpr("if(id < 199000, 'hub', string(id % 200)) id", "uuid() value")
        joined = attach_component(hub, labels)
        joined.write.format("noop").mode("overwrite").save()
        assert joined.count() == 200_000
        rows = joined.selectExpr("component", "value")
        rows.collect()
        assert "skew=true" in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_singletons_self_loops_and_chains(spark):
    chain = [(f"v{i:04d}", f"v{i + 1:04d}") for i in range(999, 0, -1)]
    labels = _components(spark, chain + [("s", "s")], vertices=["iso"])
    assert labels["iso"] == "iso" and labels["s"] == "s"
    assert set(c for v, c in labels.items() if v.startswith("v")) == {"v0001"}


def test_random_graphs_match_union_find(spark):
    rng = random.Random(7)
    for n, m in ((40, 30), (200, 150), (60, 120)):
        vertices = [f"n{rng.randrange(10**6):06d}" for _ in range(n)]
        vertices = sorted(set(vertices))
        edges = [(rng.choice(vertices), rng.choice(vertices)) for _ in range(m)]
        assert _components(spark, edges, vertices) == _union_find(edges, vertices)


def test_identity_profile_counts_an_event_once(spark):
    row = {"imei": "i1", "mac": "m1", "idfa": "f1", "openudid": "o1", "androidid": "a1", "client": 1}
    sides = TagSides(
        app_dict=spark.createDataFrame([], "appid string, appname string"),
        stopwords=spark.createDataFrame([], "word string"),
        area_cache=spark.createDataFrame([], "geohash string, areas string"),
    )
    out = {(r.component, r.tag): r.weight for r in graph.identity_profiles(log_rows(spark, [row]), sides).collect()}
    assert out[("ADa1", "1Android D00010001")] == 1
    assert all(out[("ADa1", i)] == 0 for i in ("IMi1", "MCm1", "IDf1", "OPo1", "ADa1"))
    assert sum(out.values()) == 3  # one each for the OS, network and carrier tags


def test_geocells(spark):
    pts = [(57.64911, 10.40744), (42.6, -5.6), (90.0, 180.0), (-90.0, -180.0), (0.0, 0.0), (91.0, 0.0)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    got = [r.geohash for r in with_geocell(df, F.col("lon"), F.col("lat")).collect()]
    assert got == ["u4pruy", "ezs42e", "zzzzzz", "000000", None, None]


def test_blank_and_junk_positions_have_no_cell(spark):
    rows = [{"long": v, "lat": w} for v, w in (("", ""), ("x", "1"), ("0.0", "0"), ("116.4", "39.9"), ("1e2", "3e1"))]
    cells = {r.geohash for r in geo.event_cells(log_rows(spark, rows)).collect()}
    # Junk reads as 0, so ("x", "1") is the usable position (0, 1); only (0, 0) and blanks drop out.
    assert cells == {"s00j8n", "wx4fbx", "wjr4et"}


def test_extract_areas(spark):
    # Geocoder replies are made up for the test.
    bodies = [
        '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"},{"name":"B"}]}}}',
        '{"status":1,"regeocode":{"addressComponent":{"businessAreas":[[],{"name":"A"}]}}}',
        '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[[]]}}}',
        '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"id":1},{"name":2},{"name":""}]}}}',
        '{"status":"0","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]}}}',
        '{"status":0}',
        '{"regeocode":{}}',
        '{"status":"1","regeocode":{}}',
        "not json",
        '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}',
    ]
    df = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "geohash string, body string")
    got = [list(r.areas) for r in geo.extract_areas(df).orderBy(F.col("geohash").cast("int")).collect()]
    assert got == [["A", "B"], ["A"], [], [""], [], [], [], [], [], []]


def _haversine(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(h, 1.0)))


def test_nearby_areas_match_brute_force(spark):
    from adspark.functions.geohash import with_cell_centre

    rng = random.Random(3)
    centres = [(179.99, 10.0), (-179.99, 10.0), (0.0, 89.99), (30.0, -89.98), (116.4, 39.9), (10.0, 60.0)]
    areas = []
    for lon, lat in centres:
        for k in range(25):
            dlon = rng.uniform(-0.2, 0.2) if abs(lat) < 80 else rng.uniform(-180, 180)
            areas.append((f"a{len(areas) % 40}", ((lon + dlon + 180) % 360) - 180, max(-90.0, min(90.0, lat + rng.uniform(-0.05, 0.05)))))
    pts = spark.createDataFrame(centres, "lon double, lat double")
    cells = with_geocell(pts, F.col("lon"), F.col("lat")).select("geohash")
    area_df = spark.createDataFrame(areas, "name string, lon double, lat double")
    got = {(r.geohash, r.name): r.distance_m for r in geo.nearby_areas(cells, area_df).collect()}
    want = {}
    for r in with_cell_centre(cells, "geohash", "clon", "clat").collect():
        for name, lon, lat in areas:
            d = _haversine(r.clon, r.clat, lon, lat)
            if d <= 3000:
                want[(r.geohash, name)] = min(d, want.get((r.geohash, name), d))
    assert set(got) == set(want) and len(want) > 20
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_refresh_twice_changes_nothing(spark):
    cache = spark.createDataFrame([("wx4g0b", ""), ("wx4g0c", "Kept"), ("s00000", "")], "geohash string, areas string")
    cells = spark.createDataFrame([("wx4g0e",), ("wx4g0c",)], "geohash string")
    areas = spark.createDataFrame([("Z", 116.36, 39.92), ("Y", 116.37, 39.93), ("Z", 116.36, 39.921)], "name string, lon double, lat double")
    once = geo.refresh_area_cache(cache, cells, areas)
    twice = geo.refresh_area_cache(once, cells, areas)
    a = sorted(tuple(r) for r in once.collect())
    assert a == sorted(tuple(r) for r in twice.collect())
    assert ("wx4g0c", "Kept") in a and ("s00000", "") in a


def test_ids_with_equal_string_hashes_stay_apart(spark):
    # "IMAa" and "IMBB" share a 32-bit string hash; labels are the ID strings themselves.
    assert _components(spark, [("IMAa", "IMAa"), ("IMBB", "IMBB")]) == {"IMAa": "IMAa", "IMBB": "IMBB"}


def _python_geohash(lon: float, lat: float) -> str:
    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"
    x = min(math.floor((lon + 180) / 360 * 32768), 32767)
    y = min(math.floor((lat + 90) / 180 * 32768), 32767)
    bits = 0
    for i in range(14, -1, -1):
        bits = (bits << 2) | (((x >> i) & 1) << 1) | ((y >> i) & 1)
    return "".join(alphabet[(bits >> (25 - 5 * j)) & 31] for j in range(6))


def test_geohash_matches_a_bit_by_bit_encoder(spark):
    rng = random.Random(11)
    pts = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(300)]
    pts += [(180.0, 0.5), (-180.0, 0.5), (0.0, 90.0), (0.0, -90.0), (1e-9, 0.0), (-1e-9, -1e-9)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    got = [(r.lon, r.lat, r.geohash) for r in with_geocell(df, F.col("lon"), F.col("lat")).collect()]
    assert all(g == _python_geohash(lon, lat) for lon, lat, g in got)
    from adspark.functions.geohash import with_cell_centre

    centres = with_cell_centre(with_geocell(df, F.col("lon"), F.col("lat")), "geohash", "clon", "clat").collect()
    assert all(_python_geohash(r.clon, r.clat) == r.geohash for r in centres)


def test_hub_vertex_with_thousands_of_neighbours(spark):
    # A placeholder ID shared by many devices: one hub linked to 3,000 leaves, plus unrelated parts.
    leaves = [f"L{i:05d}" for i in range(3000)]
    edges = [("H", leaf) for leaf in leaves] + [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(200)] + [("x", "y")]
    vertices = ["H", *leaves, *[f"c{i:03d}" for i in range(201)], "x", "y", "alone"]
    assert _components(spark, edges, ["alone"]) == _union_find(edges, vertices)


def test_edges_of_components_are_found_once(spark):
    found = spark.sparkContext.accumulator(0)

    def edges(batches):
        for batch in batches:
            found.add(len(batch))
            yield batch

    pairs = spark.createDataFrame([(1, 2), (2, 3), (7, 7), (8, 9)], "src bigint, dst bigint").mapInPandas(edges, "src bigint, dst bigint")
    labels = {(r.id, r.component) for r in graph.connected_components(pairs).collect()}
    assert labels == {(1, 1), (2, 1), (3, 1), (7, 7), (8, 8), (9, 8)}
    assert found.value == 4

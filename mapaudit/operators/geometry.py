"""Extents, node positions and way polylines.

Boxes are per-block `min`/`max` aggregates, combined on the map side.

A polyline needs the position of every node a way uses. Nodes do not fit on
one machine, so the lookup is a join of the unnested references with one
resolved position per node id, followed by a regroup by way that restores
list order from the reference positions. Copies of a node id resolve to the
copy stored last in `(source, block_id, pos)` order, picked by a `max` over a
struct, which is a map-side-combinable aggregate. The join is left-outer, so
an unknown node leaves a null element and a polyline is never shortened.
Request-driven lookups first cut the node table down to the ids they need
with a semi-join, which the planner broadcasts when the id set is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapaudit.operators.model import NODE, ROW_KEY, WAY, of_kind
from mapaudit.operators.skew import salted_left_join
from mapaudit.operators.topology import junction_way_sets

_BOX = ("min_lat", "min_lon", "max_lat", "max_lon")


def _box_aggs():
    return [F.min("lat").alias("min_lat"), F.min("lon").alias("min_lon"),
            F.max("lat").alias("max_lat"), F.max("lon").alias("max_lon")]


def block_bboxes(entities: DataFrame) -> DataFrame:
    """Bounding box of the nodes of each storage block.

    Plain min and max: no antimeridian handling; a single node gives a
    zero-area box; blocks without nodes give no row.
    """
    return of_kind(entities, NODE).groupBy("source", "block_id").agg(*_box_aggs())


def source_extents(entities: DataFrame) -> DataFrame:
    """Bounding box of all nodes of each extract file, with its node blocks.

    Computed from the block boxes, so the second aggregation reads one row
    per block rather than one per node.
    """
    return (block_bboxes(entities).groupBy("source")
            .agg(F.min("min_lat").alias("min_lat"), F.min("min_lon").alias("min_lon"),
                 F.max("max_lat").alias("max_lat"), F.max("max_lon").alias("max_lon"),
                 F.count(F.lit(1)).alias("n_blocks")))


def _last_stored(*fields: str):
    return F.max(F.struct(*[F.col(c) for c in (*ROW_KEY, *fields)]))


def resolved_node_points(entities: DataFrame) -> DataFrame:
    """One position per node id: the copy stored last wins."""
    return (of_kind(entities, NODE)
            .groupBy(F.col("id").alias("node_id"))
            .agg(_last_stored("lat", "lon").alias("p"), F.count(F.lit(1)).alias("n_copies"))
            .select("node_id", F.col("p.lat").alias("lat"), F.col("p.lon").alias("lon"),
                    "n_copies"))


def latest_points(entities: DataFrame, node_ids: DataFrame | None = None) -> DataFrame:
    """(node_id, lat, lon) of the last stored copy, optionally for some ids only."""
    nodes = of_kind(entities, NODE).withColumnRenamed("id", "node_id")
    if node_ids is not None:
        nodes = nodes.join(node_ids.select("node_id"), "node_id", "left_semi")
    return (nodes.groupBy("node_id").agg(_last_stored("lat", "lon").alias("p"))
            .select("node_id", F.col("p.lat").alias("lat"), F.col("p.lon").alias("lon")))


def latest_ways(entities: DataFrame, way_ids: DataFrame | None = None) -> DataFrame:
    """(way_id, node_refs, stored_at) of the last stored copy of each way id.

    `stored_at` sorts ways in stored order.
    """
    ways = of_kind(entities, WAY).withColumnRenamed("id", "way_id")
    if way_ids is not None:
        ways = ways.join(way_ids.select("way_id"), "way_id", "left_semi")
    return (ways.groupBy("way_id").agg(_last_stored("node_refs").alias("w"))
            .select("way_id", F.col("w.node_refs").alias("node_refs"),
                    F.struct(*[F.col(f"w.{c}") for c in ROW_KEY]).alias("stored_at")))


def _point_array(refs: DataFrame, points: DataFrame, key: list[str]) -> DataFrame:
    """Join references to points and regroup them into ordered point lists.

    `refs` has the key columns, `idx` and `node_id` (null idx for an empty
    list). Returns the key columns, the row count `m`, the number of identical
    `copies` of a list with points, and `pts`: the (idx, found, lat, lon) structs
    of all copies in list order.
    """
    found = points.select("node_id", "lat", "lon", F.lit(True).alias("found"))
    joined = salted_left_join(refs, found, ["node_id"], [F.col(c) for c in (*key, "idx")])
    item = F.when(F.col("idx").isNotNull(),
                  F.struct("idx", F.coalesce("found", F.lit(False)).alias("found"), "lat", "lon"))
    pts = F.collect_list(item)
    return (joined.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("m"),
                 F.count_if(F.col("idx") == 0).alias("copies"), F.sort_array(pts).alias("pts")))


def _points_of(pts):
    return F.transform(pts, lambda p: F.when(p["found"], F.struct(
        p["lat"].alias("lat"), p["lon"].alias("lon"))))


def _missing_of(pts):
    return F.size(F.filter(pts, lambda p: ~p["found"]))


def _check_missing(df: DataFrame, on_missing: str) -> DataFrame:
    """Keep null points (`null`) or fail the job on the first one (`error`)."""
    if on_missing == "null":
        return df
    if on_missing != "error":
        raise ValueError("on_missing must be 'null' or 'error'")
    message = F.format_string("way %d uses %d node(s) stored nowhere", F.col("way_id"),
                              F.col("n_missing"))
    return df.where(F.when(F.col("n_missing") == 0, F.lit(True))
                    .otherwise(F.raise_error(message).cast("boolean")))


def polylines(ways: DataFrame, points: DataFrame, on_missing: str = "null") -> DataFrame:
    """Resolve `(way_id, node_refs)` rows, one per way id, into point lists.

    Returns way_id, `points` (same order and length as node_refs, null where a
    node is unknown) and `n_missing`. With `on_missing="error"` an unknown
    node fails the job instead.
    """
    refs = ways.select("way_id", F.posexplode_outer("node_refs").alias("idx", "node_id"))
    grouped = _point_array(refs, points, ["way_id"])
    return _check_missing(grouped.select("way_id", _points_of(F.col("pts")).alias("points"),
                                         _missing_of(F.col("pts")).alias("n_missing")), on_missing)


def way_geometries(entities: DataFrame, on_missing: str = "null") -> DataFrame:
    """Every way row, copies included, with its ordered polyline.

    Copies of a way row are identical, so their references are resolved
    together: sorted by list position, every k-th struct of k copies is one list. With
    `on_missing="error"` a way using a node stored nowhere fails the job.
    """
    refs = (of_kind(entities, WAY)
            .select(*ROW_KEY, F.col("id").alias("way_id"),
                    F.posexplode_outer("node_refs").alias("idx", "node_id")))
    grouped = _point_array(refs, resolved_node_points(entities), [*ROW_KEY, "way_id"])
    grouped = grouped.withColumn("pts", F.filter("pts", lambda p, i: i % F.col("copies") == 0))
    copies = F.when(F.col("copies") == 0, F.col("m")).otherwise(F.col("copies")).cast("int")
    resolved = (grouped
                .select("way_id", *ROW_KEY, _points_of(F.col("pts")).alias("points"),
                        _missing_of(F.col("pts")).alias("n_missing"),
                        F.explode(F.array_repeat(F.lit(True), copies)).alias("_copy"))
                .drop("_copy"))
    return _check_missing(resolved, on_missing)


def requested_way_ids(requests: DataFrame) -> DataFrame:
    """(request_id, way_id) for the distinct way ids of each request."""
    return requests.select("request_id", F.explode(F.array_distinct("way_ids")).alias("way_id"))


def ways_by_id(entities: DataFrame, requests: DataFrame) -> DataFrame:
    """Every way row named by each request, copies included."""
    ways = of_kind(entities, WAY).select(F.col("id").alias("way_id"), *ROW_KEY, "node_refs")
    return (requested_way_ids(requests).join(ways, "way_id")
            .select("request_id", "way_id", *ROW_KEY, "node_refs"))


def nodes_of_ways(entities: DataFrame, requests: DataFrame) -> DataFrame:
    """Every stored node row used by the ways of each request."""
    used = (ways_by_id(entities, requests)
            .select("request_id", F.explode("node_refs").alias("node_id")).distinct())
    nodes = of_kind(entities, NODE).select(F.col("id").alias("node_id"), "lat", "lon", *ROW_KEY)
    return used.join(nodes, "node_id").select("request_id", "node_id", "lat", "lon", *ROW_KEY)


def junction_point(entities: DataFrame, requests: DataFrame) -> DataFrame:
    """The junction node of each request whose ways pass through it."""
    req = requests.select("request_id", F.col("node_id").alias("junction_id"))
    qualifying = (ways_by_id(entities, requests).join(req, "request_id")
                  .where(F.array_contains("node_refs", F.col("junction_id")))
                  .select("request_id", F.col("junction_id").alias("node_id")).distinct())
    points = latest_points(entities, qualifying)
    return (qualifying.join(points, "node_id", "left")
            .select("request_id", "node_id", "lat", "lon"))


def named_ways(requests: DataFrame) -> DataFrame:
    """(request_id, junction_id, way_id): each distinct way id of a request."""
    return requests.select("request_id", F.col("node_id").alias("junction_id"),
                           F.explode(F.array_distinct("way_ids")).alias("way_id"))


def request_ways(entities: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The named ways of each request that exist, and their last stored copies.

    Returns `(chosen, ways)`: chosen has request_id, junction_id, way_id and the columns of
    ways, which has one row per way id (way_id, node_refs, stored_at).
    """
    named = named_ways(requests)
    ways = latest_ways(entities, named)
    return named.join(ways, "way_id"), ways


def junction_extract(entities: DataFrame, requests: DataFrame,
                     on_missing: str = "null") -> DataFrame:
    """Junction coordinates and the polyline of each way of each request.

    A request qualifies when its node lies on at least one of its ways;
    unknown way ids and non-qualifying requests give no rows. A node stored
    nowhere leaves a null point, or fails the job with `on_missing="error"`.
    """
    chosen, ways = request_ways(entities, requests)
    qualifying = (chosen.groupBy("request_id")
                  .agg(F.bool_or(F.array_contains("node_refs", F.col("junction_id"))).alias("on"))
                  .where("on").select("request_id"))
    wanted = ways.select(F.explode("node_refs").alias("node_id")).union(requests.select("node_id"))
    points = latest_points(entities, wanted)
    lines = polylines(ways, points)
    junction = points.select(F.col("node_id").alias("junction_id"),
                             F.col("lat").alias("junction_lat"), F.col("lon").alias("junction_lon"))
    result = (chosen.join(qualifying, "request_id", "left_semi")
              .join(lines, "way_id").join(junction, "junction_id", "left"))
    return (_check_missing(result, on_missing)
            .select("request_id", "way_id", "junction_lat", "junction_lon", "points"))


def junction_geometries(entities: DataFrame) -> DataFrame:
    """Every mid-way junction with the polyline of each distinct way through it.

    One aggregation over the references finds the junctions and the distinct
    ways through each; each junction lies on its ways, so one position lookup
    serves both the polylines and the junction points.
    """
    through = (junction_way_sets(entities)
               .select("node_id", F.explode("way_ids").alias("way_id")))
    ways = latest_ways(entities, through)
    points = latest_points(entities, ways.select(F.explode("node_refs").alias("node_id")))
    lines = polylines(ways, points)
    junction = points.select("node_id", F.col("lat").alias("junction_lat"),
                             F.col("lon").alias("junction_lon"))
    # The lines come last, so that they are not sent on once for each of their junctions.
    return (through.join(junction, "node_id", "left").join(lines, "way_id")
            .select("node_id", "way_id", "junction_lat", "junction_lon", "points"))


# Reference SQL (DuckDB dialect) over views `osm_entities` and `extract_requests`,
# used to test the operators.
BLOCK_BBOXES_SQL = """
SELECT source, block_id, min(lat) AS min_lat, min(lon) AS min_lon,
       max(lat) AS max_lat, max(lon) AS max_lon
FROM osm_entities WHERE entity_type = 'node' GROUP BY source, block_id
"""

SOURCE_EXTENTS_SQL = """
SELECT source, min(lat) AS min_lat, min(lon) AS min_lon, max(lat) AS max_lat,
       max(lon) AS max_lon, count(DISTINCT block_id) AS n_blocks
FROM osm_entities WHERE entity_type = 'node' GROUP BY source
"""

_LATEST_POINTS_SQL = """
latest_points AS (
  SELECT node_id, lat, lon FROM (
    SELECT id AS node_id, lat, lon,
           row_number() OVER (PARTITION BY id ORDER BY source DESC, block_id DESC, pos DESC) AS rn
    FROM osm_entities WHERE entity_type = 'node') WHERE rn = 1)
"""

_LATEST_WAYS_SQL = """
latest_ways AS (
  SELECT way_id, node_refs FROM (
    SELECT id AS way_id, node_refs,
           row_number() OVER (PARTITION BY id ORDER BY source DESC, block_id DESC, pos DESC) AS rn
    FROM osm_entities WHERE entity_type = 'way') WHERE rn = 1)
"""

RESOLVED_NODE_POINTS_SQL = """
SELECT node_id, lat, lon, n_copies FROM (
  SELECT id AS node_id, lat, lon, count(*) OVER (PARTITION BY id) AS n_copies,
         row_number() OVER (PARTITION BY id ORDER BY source DESC, block_id DESC, pos DESC) AS rn
  FROM osm_entities WHERE entity_type = 'node') WHERE rn = 1
"""

WAY_GEOMETRIES_SQL = "WITH " + _LATEST_POINTS_SQL + """,
w AS (
  SELECT source, block_id, pos, id AS way_id, any_value(node_refs) AS node_refs,
         count(*) AS copies
  FROM osm_entities WHERE entity_type = 'way' GROUP BY source, block_id, pos, id),
r AS (
  SELECT source, block_id, pos, generate_subscripts(node_refs, 1) AS k,
         unnest(node_refs) AS node_id FROM w),
g AS (
  SELECT r.source, r.block_id, r.pos,
         list(CASE WHEN p.node_id IS NULL THEN NULL ELSE {'lat': p.lat, 'lon': p.lon} END
              ORDER BY r.k) AS points,
         count(*) FILTER (WHERE p.node_id IS NULL) AS n_missing
  FROM r LEFT JOIN latest_points p ON p.node_id = r.node_id
  GROUP BY r.source, r.block_id, r.pos)
SELECT way_id, source, block_id, pos, points, n_missing FROM (
  SELECT w.way_id, w.source, w.block_id, w.pos,
         coalesce(g.points, []) AS points, CAST(coalesce(g.n_missing, 0) AS INTEGER) AS n_missing,
         unnest(range(w.copies)) AS copy
  FROM w LEFT JOIN g ON g.source = w.source AND g.block_id = w.block_id AND g.pos = w.pos)
"""

_REQUESTED_SQL = """
requested AS (
  SELECT DISTINCT request_id, unnest(way_ids) AS way_id FROM extract_requests)
"""

WAYS_BY_ID_SQL = "WITH " + _REQUESTED_SQL + """
SELECT q.request_id, e.id AS way_id, e.source, e.block_id, e.pos, e.node_refs
FROM requested q JOIN osm_entities e ON e.entity_type = 'way' AND e.id = q.way_id
"""

NODES_OF_WAYS_SQL = "WITH " + _REQUESTED_SQL + """,
used AS (
  SELECT DISTINCT request_id, unnest(e.node_refs) AS node_id
  FROM requested q JOIN osm_entities e ON e.entity_type = 'way' AND e.id = q.way_id)
SELECT u.request_id, u.node_id, n.lat, n.lon, n.source, n.block_id, n.pos
FROM used u JOIN osm_entities n ON n.entity_type = 'node' AND n.id = u.node_id
"""

JUNCTION_POINT_SQL = "WITH " + _REQUESTED_SQL + ", " + _LATEST_POINTS_SQL + """,
qualifying AS (
  SELECT DISTINCT r.request_id, r.node_id
  FROM extract_requests r JOIN requested q ON q.request_id = r.request_id
  JOIN osm_entities e ON e.entity_type = 'way' AND e.id = q.way_id
  WHERE list_contains(e.node_refs, r.node_id))
SELECT q.request_id, q.node_id, p.lat, p.lon
FROM qualifying q LEFT JOIN latest_points p ON p.node_id = q.node_id
"""

_POLYLINE_SQL = """
polyline AS (
  SELECT way_id,
         list(CASE WHEN p.node_id IS NULL THEN NULL ELSE {'lat': p.lat, 'lon': p.lon} END
              ORDER BY k) AS points
  FROM (SELECT way_id, generate_subscripts(node_refs, 1) AS k, unnest(node_refs) AS node_id
        FROM latest_ways) r
  LEFT JOIN latest_points p ON p.node_id = r.node_id
  GROUP BY way_id)
"""

JUNCTION_EXTRACT_SQL = ("WITH " + _REQUESTED_SQL + ", " + _LATEST_POINTS_SQL + ", "
                        + _LATEST_WAYS_SQL + ", " + _POLYLINE_SQL + """,
chosen AS (
  SELECT q.request_id, r.node_id AS junction_id, w.way_id, w.node_refs
  FROM requested q JOIN extract_requests r ON r.request_id = q.request_id
  JOIN latest_ways w ON w.way_id = q.way_id),
qualifying AS (
  SELECT DISTINCT request_id FROM chosen WHERE list_contains(node_refs, junction_id))
SELECT c.request_id, c.way_id, j.lat AS junction_lat, j.lon AS junction_lon,
       coalesce(pl.points, []) AS points
FROM chosen c JOIN qualifying USING (request_id)
LEFT JOIN polyline pl ON pl.way_id = c.way_id
LEFT JOIN latest_points j ON j.node_id = c.junction_id
""")

JUNCTION_GEOMETRIES_SQL = ("WITH " + _LATEST_POINTS_SQL + ", " + _LATEST_WAYS_SQL + ", "
                           + _POLYLINE_SQL + """,
refs AS (
  SELECT id AS way_id, len(node_refs) AS n,
         generate_subscripts(node_refs, 1) - 1 AS idx, unnest(node_refs) AS node_id
  FROM osm_entities WHERE entity_type = 'way'),
junctions AS (
  SELECT node_id FROM refs GROUP BY node_id
  HAVING count(*) > 2 AND NOT bool_and(idx = 0 OR idx = n - 1)),
through AS (
  SELECT DISTINCT r.node_id, r.way_id FROM refs r JOIN junctions USING (node_id))
SELECT t.node_id, t.way_id, j.lat AS junction_lat, j.lon AS junction_lon,
       coalesce(pl.points, []) AS points
FROM through t LEFT JOIN polyline pl ON pl.way_id = t.way_id
LEFT JOIN latest_points j ON j.node_id = t.node_id
""")

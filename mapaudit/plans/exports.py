"""Text exports: map layers, junction lines, missing ids and reports.

Layers and lines are built with column expressions; sinks use Spark's text
writer. Line sinks refuse to overwrite an existing folder, so a rerun never
mixes old and new part files; layer sinks replace the earlier layer.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapaudit.functions.text import digits, lines, percent_text, shortest_decimal, six_decimals
from mapaudit.operators.census import percentage
from mapaudit.operators.geometry import latest_points, request_ways
from mapaudit.operators.integrity import missing_nodes
from mapaudit.operators.skew import salted_left_join
from mapaudit.operators.topology import junction_line, midway_junctions

log = logging.getLogger("mapaudit")

# Layer syntax: a JavaScript variable holding the list of boxes.
BBOX_LAYER_PREFIX = "var bboxes = ["
BBOX_LAYER_SUFFIX = "]"


def box_text():
    """'[min_lat,min_lon,max_lat,max_lon]' with six decimals, latitude first."""
    return F.concat(F.lit("["), F.concat_ws(",", six_decimals(F.col("min_lat")),
                                            six_decimals(F.col("min_lon")),
                                            six_decimals(F.col("max_lat")),
                                            six_decimals(F.col("max_lon"))), F.lit("]"))


def bbox_layer(boxes: DataFrame, order: list[str]) -> DataFrame:
    """All boxes as one layer text, ordered by the `order` columns.

    The result is a single row by definition, so the final step of the
    aggregation runs in one task; partial lists are built per task first.
    """
    keyed = boxes.select(F.struct(*[F.col(c) for c in order], box_text().alias("t")).alias("b"))
    return keyed.agg(
        F.count(F.lit(1)).alias("n_boxes"),
        F.concat(F.lit(BBOX_LAYER_PREFIX),
                 F.array_join(F.transform(F.sort_array(F.collect_list("b")), lambda b: b["t"]), ","),
                 F.lit(BBOX_LAYER_SUFFIX)).alias("layer"))


def write_bbox_layer(boxes: DataFrame, order: list[str], path: str) -> None:
    """Write the layer of `boxes` as one text file, replacing an earlier one.

    The boxes are written one per row, in order, by a single ordered writer, so
    the file is exactly the layer text while no task holds more than one box:
    the layer is not limited by the largest value Spark can hold in one row.
    The writer's line separator is the closing bracket `]`: each row is a box
    without its closing bracket (the first one prefixed by the layer's opening
    text), and a final empty row closes the list.
    """
    key = F.struct(*[F.col(c) for c in order])
    keyed = boxes.select(key.alias("k"), box_text().alias("t"))
    opened = F.expr("substring(t, 1, length(t) - 1)")
    first = keyed.agg(F.min("k").alias("k"))
    body = keyed.select(
        F.lit(1).alias("part"), "k",
        F.when(F.col("k") == first.scalar(), F.concat(F.lit(BBOX_LAYER_PREFIX), opened))
        .otherwise(F.concat(F.lit(","), opened)).alias("text"))
    no_boxes = first.where(F.col("k").isNull()).select(
        F.lit(0).alias("part"), "k", F.lit(BBOX_LAYER_PREFIX).alias("text"))
    closing = first.where(F.col("k").isNotNull()).select(
        F.lit(2).alias("part"), "k", F.lit("").alias("text"))
    rows = no_boxes.unionByName(body).unionByName(closing)
    (rows.repartition(1).sortWithinPartitions("part", "k").select("text")
     .write.mode("overwrite").option("lineSep", BBOX_LAYER_SUFFIX).text(path))


def write_new_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one text column as lines into a new folder; fails if it exists."""
    df.select(column).write.mode("errorifexists").text(path)


def junction_lines(entities: DataFrame) -> DataFrame:
    """Mid-way junctions as `node,way,way,...` lines."""
    return midway_junctions(entities).select("node_id", junction_line(F.col("node_id"), F.col("way_ids"))
                                             .alias("line"))


def missing_id_lines(entities: DataFrame) -> DataFrame:
    return missing_nodes(entities).select(digits(F.col("node_id")).alias("line"))


# Line templates of the census report (six lines) and the integrity report (four lines).
CENSUS_REPORT_LINES = (
    "Total entities: {entities}",
    "Error: {errors}",
    "Nodes: {nodes} => {node_pct}% of entities",
    "Ways: {ways} => {way_pct}% of entities",
    "Relations: {relations} => {relation_pct}% of entities",
    "Intersections: {intersections} => {intersection_pct}% of nodes",
)
INTEGRITY_REPORT_LINES = (
    "Total nodes ids: {nodes}",
    "Error: {errors}",
    "Nodes used in ways: {nodes_used_in_ways}",
    "Nodes used in ways but not found: {nodes_not_found}",
)


def _render(template: str, values: dict):
    """Fill one report line from columns: literal text and column values in order."""
    parts = []
    rest = template
    while "{" in rest:
        before, _, after = rest.partition("{")
        name, _, rest = after.partition("}")
        parts.extend([F.lit(before), values[name]])
    parts.append(F.lit(rest))
    return F.concat(*parts)


def census_report(census: DataFrame) -> DataFrame:
    """Add the six-line report to a census row (errors default to 0)."""
    if "errors" not in census.columns:
        census = census.withColumn("errors", F.lit(0).cast("bigint"))
    e, n = F.col("entities"), F.col("nodes")
    values = {c: digits(F.col(c)) for c in ("entities", "errors", "nodes", "ways", "relations",
                                           "intersections")}
    values.update({"node_pct": percent_text(percentage(n, e)),
                   "way_pct": percent_text(percentage(F.col("ways"), e)),
                   "relation_pct": percent_text(percentage(F.col("relations"), e)),
                   "intersection_pct": percent_text(percentage(F.col("intersections"), n))})
    return census.select(*census.columns, lines(*[_render(t, values) for t in CENSUS_REPORT_LINES])
                         .alias("report"))


def integrity_report(counts: DataFrame) -> DataFrame:
    """Add the four-line report to a reference-integrity row (errors default to 0)."""
    if "errors" not in counts.columns:
        counts = counts.withColumn("errors", F.lit(0).cast("bigint"))
    values = {c: digits(F.col(c)) for c in ("nodes", "errors", "nodes_used_in_ways",
                                           "nodes_not_found")}
    return counts.select(*counts.columns, lines(*[_render(t, values) for t in INTEGRITY_REPORT_LINES])
                         .alias("report"))


def log_reports(df: DataFrame, column: str = "report") -> None:
    """Log report texts of a small result, one per row, from the driver.

    Without any logging set up by the application they go to standard error.
    """
    if not log.hasHandlers():
        log.addHandler(logging.StreamHandler())
    if not log.isEnabledFor(logging.INFO):
        log.setLevel(logging.INFO)
    for row in df.select(column).coalesce(1).toLocalIterator():
        log.info("%s", row[column])


def _point_text(lat, lon):
    """`[lat,lon]`, with `null` for a coordinate that is not known."""
    lat, lon = (F.coalesce(shortest_decimal(x), F.lit("null")) for x in (lat, lon))
    return F.concat(F.lit("["), lat, F.lit(","), lon, F.lit("]"))


def junction_layers(entities: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request: status and the map layer of its junction and ways.

    status is `no_ways` (no named way exists), `junction_off_ways` (the node
    is on none of them), `missing_node` (a used node is stored nowhere) or
    `ok`; only `ok` requests get a layer. Ways appear once each, in stored order. The text
    of a point is made once for each node, before it is joined to the references; a way
    without node list has an empty one.
    """
    chosen, ways = request_ways(entities, requests)
    wanted = ways.select(F.explode("node_refs").alias("node_id")).union(requests.select("node_id"))
    points = (latest_points(entities, wanted)
              .select("node_id", _point_text(F.col("lat"), F.col("lon")).alias("text")).checkpoint())
    refs = ways.select("way_id", F.posexplode_outer("node_refs").alias("idx", "node_id"))
    refs = salted_left_join(refs, points, ["node_id"], [F.col("way_id"), F.col("idx")])
    lines_ = (refs.groupBy("way_id")
              .agg(F.count_if(F.col("idx").isNotNull() & F.col("text").isNull()).alias("n_missing"),
                   F.sort_array(F.collect_list(F.when(F.col("idx").isNotNull(),
                                                      F.struct("idx", "text")))).alias("pts"))
              .select("way_id", "n_missing",
                      F.concat(F.lit("["), F.array_join(F.transform("pts", lambda p: p["text"]), ","),
                               F.lit("]")).alias("polyline")))
    per_request = (chosen.join(lines_, "way_id")
                   .groupBy("request_id")
                   .agg(F.bool_or(F.coalesce(F.array_contains("node_refs", F.col("junction_id")), F.lit(False))).alias("on_ways"),
                        F.sum("n_missing").alias("n_missing"),
                        F.sort_array(F.collect_list(F.struct("stored_at", "way_id", F.col("polyline").alias("text"))))
                        .alias("ways")))
    joined = (requests.select("request_id", "node_id", "point_var", "ways_var")
              .join(per_request, "request_id", "left")
              .join(points, "node_id", "left"))
    status = (F.when(F.col("ways").isNull(), F.lit("no_ways"))
              .when(~F.col("on_ways"), F.lit("junction_off_ways"))
              .when(F.col("n_missing") > 0, F.lit("missing_node"))
              .otherwise(F.lit("ok")))
    layer = F.concat(
        F.lit("var "), F.col("point_var"), F.lit(" = "), F.col("text"),
        F.lit("\nvar "), F.col("ways_var"), F.lit(" = [\n   "),
        F.array_join(F.transform("ways", lambda w: w["text"]), ",\n   "),
        F.lit("\n]"))
    return joined.select("request_id", status.alias("status"),
                         F.when(status == "ok", layer).alias("layer"))


def write_request_layers(layers: DataFrame, path: str) -> None:
    """One layer text per request, in folders `request_id=<id>`."""
    (layers.where(F.col("layer").isNotNull()).select("request_id", "layer")
     .write.mode("errorifexists").partitionBy("request_id").text(path))


# Reference SQL (DuckDB dialect) over a view `osm_entities`, used to test the exports.
# Six decimals: the shortest decimal form of the double, rounded half away from zero.
_SIX = "CAST(CAST(ROUND(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 20)), 6) AS DECIMAL(38, 6)) AS VARCHAR)"

BBOX_LAYER_SQL = """
WITH b AS (
  SELECT source, block_id,
         '[' || """ + _SIX.format(x="min(lat)") + " || ',' || " + _SIX.format(x="min(lon)") + """
         || ',' || """ + _SIX.format(x="max(lat)") + " || ',' || " + _SIX.format(x="max(lon)") + """
         || ']' AS t
  FROM osm_entities WHERE entity_type = 'node' GROUP BY source, block_id)
SELECT count(*) AS n_boxes,
       'var bboxes = [' || coalesce(string_agg(t, ',' ORDER BY source, block_id), '') || ']' AS layer
FROM b
"""

_PCT = ("CASE WHEN {d} = 0 THEN 'NaN' ELSE CAST(CAST({n} AS DOUBLE) * 100 / {d} AS VARCHAR) END")

CENSUS_REPORT_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE entity_type = 'node') AS nodes,
         count(*) FILTER (WHERE entity_type = 'way') AS ways,
         count(*) FILTER (WHERE entity_type = 'relation') AS relations,
         count(*) FILTER (WHERE entity_type IN ('node', 'way', 'relation')) AS entities,
         (SELECT count(*) FROM (
            SELECT node_id FROM (SELECT unnest(node_refs) AS node_id FROM osm_entities
                                 WHERE entity_type = 'way')
            GROUP BY node_id HAVING count(*) > 2)) AS intersections
  FROM osm_entities)
SELECT 'Total entities: ' || entities || chr(10) || 'Error: 0' || chr(10)
       || 'Nodes: ' || nodes || ' => ' || """ + _PCT.format(n="nodes", d="entities") + """ || '% of entities' || chr(10)
       || 'Ways: ' || ways || ' => ' || """ + _PCT.format(n="ways", d="entities") + """ || '% of entities' || chr(10)
       || 'Relations: ' || relations || ' => ' || """ + _PCT.format(n="relations", d="entities") + """
       || '% of entities' || chr(10)
       || 'Intersections: ' || intersections || ' => ' || """ + _PCT.format(n="intersections", d="nodes") + """
       || '% of nodes' AS report
FROM c
"""

INTEGRITY_REPORT_SQL = """
WITH defined AS (SELECT DISTINCT id AS node_id FROM osm_entities WHERE entity_type = 'node'),
used AS (SELECT DISTINCT unnest(node_refs) AS node_id FROM osm_entities WHERE entity_type = 'way')
SELECT 'Total nodes ids: ' || (SELECT count(*) FROM defined) || chr(10) || 'Error: 0' || chr(10)
       || 'Nodes used in ways: ' || (SELECT count(*) FROM used) || chr(10)
       || 'Nodes used in ways but not found: '
       || (SELECT count(*) FROM used WHERE node_id NOT IN (SELECT node_id FROM defined)) AS report
"""

"""Integrity checks: unique ids, existing nodes and storage order.

Most checks reduce to one aggregation keyed by an id. Where two sets are
compared (ids defined as nodes against ids used by ways) both sides are read
in a single scan and tagged, then combined by one `groupBy`, which replaces a
distinct-distinct-anti-join chain by a single shuffle with map-side
combining. The ordering checks compare each reference with the first stored
copy of its node in the same file; this is an equi-join on (source, node id)
plus a comparison of stored positions, so it never needs a global sort or a
running set kept in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapaudit.operators.model import NODE, WAY, of_kind, relation_members
from mapaudit.operators.skew import salted_left_join

# Message of the uniqueness gate; N is the number of ids carried by more than one row.
NON_UNIQUE_MESSAGE = "Found {n} non unique Ids"
# Verdict texts of the ordering check, with the offending node and way ids.
ORDER_VIOLATION_MESSAGE = "Node {node_id} not found at the moment, but used in the way {way_id}"
ORDER_OK_MESSAGE = "All nodes found before to be used."


def duplicate_ids(entities: DataFrame) -> DataFrame:
    """Ids carried by more than one row, whatever their kind."""
    return (entities.groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def duplicate_ids_per_type(entities: DataFrame) -> DataFrame:
    """(kind, id) pairs carried by more than one row."""
    return (entities.groupBy("entity_type", "id").agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def duplicate_id_count(entities: DataFrame) -> DataFrame:
    """Number of ids that are not unique (ids, not surplus rows)."""
    return duplicate_ids(entities).agg(F.count(F.lit(1)).alias("duplicate_ids"))


def unique_id_check(entities: DataFrame, strict: bool = False) -> DataFrame:
    """Quality gate over `duplicate_id_count`.

    Returns one row `(duplicate_ids, passed)`. In strict mode the plan raises
    `Found N non unique Ids` when any id repeats; the check sits in a filter
    after the global aggregate so it runs even if the caller only counts rows.
    """
    checked = duplicate_id_count(entities).withColumn("passed", F.col("duplicate_ids") == 0)
    if strict:
        message = F.format_string(NON_UNIQUE_MESSAGE.replace("{n}", "%d"), F.col("duplicate_ids"))
        checked = checked.where(F.when(F.col("passed"), F.lit(True))
                                .otherwise(F.raise_error(message).cast("boolean")))
    return checked


def node_usage(entities: DataFrame) -> DataFrame:
    """Per node id: whether a node row defines it and whether a way uses it.

    Node rows and way references are tagged in one pass over the table and
    combined by one aggregation on the id.
    """
    tagged = (entities.where(F.col("entity_type").isin(NODE, WAY))
              .select(F.explode(
                  F.when(F.col("entity_type") == NODE,
                         F.array(F.struct(F.col("id").alias("node_id"),
                                          F.lit(True).alias("defined"))))
                  .otherwise(F.transform("node_refs", lambda r: F.struct(
                      r.alias("node_id"), F.lit(False).alias("defined")))))
                  .alias("t"))
              .select("t.node_id", "t.defined"))
    return (tagged.groupBy("node_id")
            .agg(F.bool_or("defined").alias("defined"),
                 F.bool_or(~F.col("defined")).alias("used")))


def decoded_node_usage(decoded: DataFrame) -> DataFrame:
    """`node_usage` of decoded files plus an `errors` count per key.

    Rows of blocks that did not decode (no kind) land on a null node id, so
    the error count comes out of the same aggregation.
    """
    node = F.array(F.struct(F.col("id").alias("node_id"), F.lit(True).alias("defined"),
                            F.lit(False).alias("err")))
    refs = F.transform(F.coalesce(F.col("node_refs"), F.array().cast("array<bigint>")),
                       lambda r: F.struct(r.alias("node_id"), F.lit(False).alias("defined"),
                                          F.lit(False).alias("err")))
    bad = F.array(F.struct(F.lit(None).cast("bigint").alias("node_id"),
                           F.lit(False).alias("defined"), F.lit(True).alias("err")))
    tag = (F.when(F.col("entity_type") == NODE, node)
           .when(F.col("entity_type") == WAY, refs)
           .when(F.col("entity_type").isNull(), bad))
    return (decoded.select(F.explode(tag).alias("t"))
            .groupBy("t.node_id")
            .agg(F.bool_or(F.col("t.defined")).alias("defined"),
                 F.bool_or(~F.col("t.defined") & ~F.col("t.err")).alias("used"),
                 F.count_if("t.err").alias("errors")))


def missing_nodes(entities: DataFrame) -> DataFrame:
    """Node ids used by ways and defined by no node row in any file."""
    return node_usage(entities).where(F.col("used") & ~F.col("defined")).select("node_id")


def reference_integrity(entities: DataFrame) -> DataFrame:
    """Distinct node ids defined, used by ways, and used but not defined."""
    return node_usage(entities).agg(
        F.count_if("defined").alias("nodes"),
        F.count_if("used").alias("nodes_used_in_ways"),
        F.count_if(F.col("used") & ~F.col("defined")).alias("nodes_not_found"))


def distinct_node_counts(entities: DataFrame) -> DataFrame:
    """Distinct node ids defined and distinct node ids used by ways."""
    return node_usage(entities).agg(F.count_if("defined").alias("nodes_defined"),
                                    F.count_if("used").alias("nodes_used"))


def conflicting_node_copies(entities: DataFrame) -> DataFrame:
    """Node ids stored more than once at different coordinates.

    A first aggregation keeps, per id, the row count and the range of each
    coordinate (plain numbers, so it is a map-side-combined hash aggregation);
    an id conflicts when a range is not a single value or only some copies
    carry a coordinate. Only those few ids are then grouped by position.
    """
    nodes = of_kind(entities, NODE).select(F.col("id").alias("node_id"), "lat", "lon")
    n = F.col("n_copies")
    stats = (nodes.groupBy("node_id")
             .agg(F.count(F.lit(1)).alias("n_copies"),
                  F.min("lat").alias("lo_lat"), F.max("lat").alias("hi_lat"),
                  F.min("lon").alias("lo_lon"), F.max("lon").alias("hi_lon"),
                  F.count("lat").alias("n_lat"), F.count("lon").alias("n_lon")))
    differs = ((F.col("lo_lat") != F.col("hi_lat")) | (F.col("lo_lon") != F.col("hi_lon"))
               | ((F.col("n_lat") > 0) & (F.col("n_lat") < n))
               | ((F.col("n_lon") > 0) & (F.col("n_lon") < n)))
    candidates = stats.where(differs).select("node_id", "n_copies")
    positions = (nodes.join(candidates.select("node_id"), "node_id", "left_semi")
                 .groupBy("node_id", "lat", "lon").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("node_id").agg(F.count(F.lit(1)).alias("n_positions")))
    return (candidates.join(positions, "node_id")
            .where(F.col("n_positions") >= 2)
            .select("node_id", "n_copies", "n_positions"))


def missing_relation_members(entities: DataFrame) -> DataFrame:
    """Relation members that refer to entities stored nowhere, by member kind."""
    members = (relation_members(entities)
               .select("member_type", "member_id", "relation_id").distinct())
    stored = entities.select(F.col("entity_type").alias("member_type"),
                             F.col("id").alias("member_id"))
    return (members.join(stored, ["member_type", "member_id"], "left_anti")
            .groupBy("member_type", "member_id")
            .agg(F.count(F.lit(1)).alias("n_relations")))


def _stored_at(block_id: str = "block_id", pos: str = "pos"):
    return F.struct(F.col(block_id).alias("block_id"), F.col(pos).alias("pos"))


def forward_references(entities: DataFrame) -> DataFrame:
    """Way references to a node that is not stored earlier in the same file.

    `reason` is `late` when the file stores the node after the way, else
    `missing` (another file may still hold it). Each reference is joined
    with the first stored copy of its node in the file, so the check is an
    equi-join plus a comparison of stored positions; references to hub nodes
    are salted over several tasks (see `mapaudit.operators.skew`).
    """
    first_copy = (of_kind(entities, NODE)
                  .groupBy("source", F.col("id").alias("node_id"))
                  .agg(F.min(_stored_at()).alias("first_at")))
    refs = (of_kind(entities, WAY)
            .select("source", F.col("id").alias("way_id"), "block_id", "pos",
                    F.posexplode("node_refs").alias("idx", "node_id")))
    joined = salted_left_join(refs, first_copy, ["source", "node_id"],
                              [F.col("way_id"), F.col("block_id"), F.col("pos"), F.col("idx")])
    return (joined.where(F.col("first_at").isNull() | (F.col("first_at") > _stored_at()))
            .select("source", "way_id", "block_id", "pos", "idx", "node_id",
                    F.when(F.col("first_at").isNull(), F.lit("missing"))
                    .otherwise(F.lit("late")).alias("reason")))


def ordering_events(entities: DataFrame) -> DataFrame:
    """Per stored node row and per way reference: (source, node_id, node_at, ref_at).

    Node rows carry their stored position in `node_at`; references carry the
    way's position, the list position and the way id in `ref_at`. Other entities
    give a row with neither, so every file is there. One pass makes all of them.
    """
    is_node, is_way = F.col("entity_type") == NODE, F.col("entity_type") == WAY
    node_ids = F.when(is_node, F.array("id")).when(is_way, F.col("node_refs"))
    return (entities.select("source", "entity_type", "block_id", "pos", F.col("id").alias("way_id"),
                            F.posexplode_outer(node_ids).alias("idx", "node_id"))
            .select("source", "node_id", F.when(is_node, _stored_at()).alias("node_at"),
                    F.when(is_way & F.col("idx").isNotNull(),
                           F.struct("block_id", "pos", "idx", "way_id")).alias("ref_at")))


def first_positions(events: DataFrame) -> DataFrame:
    """Per (file, node id): first stored copy and earliest reference, as running minimums."""
    return (events.groupBy("source", "node_id")
            .agg(F.min("node_at").alias("node_at"), F.min("ref_at").alias("ref_at")))


def _file_violations(positions: DataFrame) -> DataFrame:
    """Per file, its earliest violation as `first` (ref_at, node_id), null if it has none.

    Only a key's earliest reference can be the file's first violation: if it
    comes after the node's first copy, every later reference does too.
    """
    way_at = F.struct(F.col("ref_at.block_id").alias("block_id"), F.col("ref_at.pos").alias("pos"))
    violating = (F.col("ref_at").isNotNull()
                 & (F.col("node_at").isNull() | (F.col("node_at") > way_at)))
    return (positions.groupBy("source")
            .agg(F.min(F.when(violating, F.struct("ref_at", "node_id"))).alias("first")))


def first_violations(positions: DataFrame) -> DataFrame:
    """Per file with one, the earliest reference whose node is not stored before its way."""
    return (_file_violations(positions).where(F.col("first").isNotNull())
            .select("source", F.col("first.ref_at.way_id").alias("way_id"),
                    F.col("first.node_id").alias("node_id")))


def first_forward_reference(entities: DataFrame) -> DataFrame:
    """Per file, the earliest stored way using a node not stored before it.

    The node is the way's first offending reference in list order. Instead
    of joining references with nodes, one aggregation per (file, node id)
    keeps the first stored copy and the earliest reference, combined on the
    map side, so a hub node costs one partial row per task and no join is
    needed.
    """
    return first_violations(first_positions(ordering_events(entities)))


def ordering_message(node_id, way_id):
    """The ordering verdict for one file; ids null means the file is in order."""
    return (F.when(way_id.isNull(), F.lit(ORDER_OK_MESSAGE))
            .otherwise(F.format_string(
                ORDER_VIOLATION_MESSAGE.replace("{node_id}", "%d").replace("{way_id}", "%d"),
                node_id, way_id)))


def ordering_report(entities: DataFrame) -> DataFrame:
    """For every file, the verdict on whether nodes precede the ways using them."""
    message = ordering_message(F.col("first.node_id"), F.col("first.ref_at.way_id"))
    return (_file_violations(first_positions(ordering_events(entities)))
            .select("source", message.alias("message")))


def ordering_violation_counts(entities: DataFrame) -> DataFrame:
    """Per file, references to late and to missing nodes and ways affected."""
    per_way = (forward_references(entities)
               .groupBy("source", "block_id", "pos")
               .agg(F.count_if(F.col("reason") == "late").alias("late"),
                    F.count_if(F.col("reason") == "missing").alias("missing")))
    per_file = (per_way.groupBy("source")
                .agg(F.sum("late").alias("late_refs"), F.sum("missing").alias("missing_refs"),
                     F.count(F.lit(1)).alias("ways_affected")))
    sources = entities.select("source").distinct()
    return (sources.join(per_file, "source", "left")
            .select("source",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("late_refs", "missing_refs", "ways_affected")]))



# Reference SQL (DuckDB dialect) over a view `osm_entities`, used to test the operators.
DUPLICATE_IDS_SQL = """
SELECT id, count(*) AS n_rows FROM osm_entities GROUP BY id HAVING count(*) > 1
"""

DUPLICATE_IDS_PER_TYPE_SQL = """
SELECT entity_type, id, count(*) AS n_rows FROM osm_entities
GROUP BY entity_type, id HAVING count(*) > 1
"""

DUPLICATE_ID_COUNT_SQL = """
SELECT count(*) AS duplicate_ids
FROM (SELECT id FROM osm_entities GROUP BY id HAVING count(*) > 1)
"""

UNIQUE_ID_CHECK_SQL = """
SELECT count(*) AS duplicate_ids, count(*) = 0 AS passed
FROM (SELECT id FROM osm_entities GROUP BY id HAVING count(*) > 1)
"""

_USAGE_SQL = """
WITH defined AS (SELECT DISTINCT id AS node_id FROM osm_entities WHERE entity_type = 'node'),
used AS (SELECT DISTINCT unnest(node_refs) AS node_id FROM osm_entities WHERE entity_type = 'way')
"""

MISSING_NODES_SQL = _USAGE_SQL + """
SELECT node_id FROM used WHERE node_id NOT IN (SELECT node_id FROM defined)
"""

MISSING_ID_LINES_SQL = _USAGE_SQL + """
SELECT CAST(node_id AS VARCHAR) AS line FROM used
WHERE node_id NOT IN (SELECT node_id FROM defined)
"""

REFERENCE_INTEGRITY_SQL = _USAGE_SQL + """
SELECT (SELECT count(*) FROM defined) AS nodes,
       (SELECT count(*) FROM used) AS nodes_used_in_ways,
       (SELECT count(*) FROM used WHERE node_id NOT IN (SELECT node_id FROM defined))
         AS nodes_not_found
"""

DISTINCT_NODE_COUNTS_SQL = _USAGE_SQL + """
SELECT (SELECT count(*) FROM defined) AS nodes_defined, (SELECT count(*) FROM used) AS nodes_used
"""

CONFLICTING_NODE_COPIES_SQL = """
SELECT id AS node_id, count(*) AS n_copies, count(DISTINCT (lat, lon)) AS n_positions
FROM osm_entities WHERE entity_type = 'node'
GROUP BY id HAVING count(DISTINCT (lat, lon)) >= 2
"""

MISSING_RELATION_MEMBERS_SQL = """
WITH m AS (
  SELECT DISTINCT id AS relation_id, u.m.member_type AS member_type, u.m.member_id AS member_id
  FROM (SELECT id, unnest(members) AS m FROM osm_entities WHERE entity_type = 'relation') u)
SELECT member_type, member_id, count(*) AS n_relations
FROM m
WHERE NOT EXISTS (SELECT 1 FROM osm_entities e
                  WHERE e.entity_type = m.member_type AND e.id = m.member_id)
GROUP BY member_type, member_id
"""

FORWARD_REFERENCES_SQL = """
WITH first_copy AS (
  SELECT source, id AS node_id, block_id AS fb, pos AS fp FROM (
    SELECT source, id, block_id, pos,
           row_number() OVER (PARTITION BY source, id ORDER BY block_id, pos) AS rn
    FROM osm_entities WHERE entity_type = 'node') WHERE rn = 1),
refs AS (
  SELECT source, id AS way_id, block_id, pos,
         CAST(generate_subscripts(node_refs, 1) - 1 AS INTEGER) AS idx, unnest(node_refs) AS node_id
  FROM osm_entities WHERE entity_type = 'way')
SELECT r.source, r.way_id, r.block_id, r.pos, r.idx, r.node_id,
       CASE WHEN f.fb IS NULL THEN 'missing' ELSE 'late' END AS reason
FROM refs r LEFT JOIN first_copy f ON f.source = r.source AND f.node_id = r.node_id
WHERE f.fb IS NULL OR f.fb > r.block_id OR (f.fb = r.block_id AND f.fp > r.pos)
"""

FIRST_FORWARD_REFERENCE_SQL = """
SELECT source, way_id, node_id FROM (
  SELECT source, way_id, node_id,
         row_number() OVER (PARTITION BY source ORDER BY block_id, pos, idx) AS rn
  FROM (""" + FORWARD_REFERENCES_SQL + """)) WHERE rn = 1
"""

ORDERING_REPORT_SQL = """
SELECT s.source,
       CASE WHEN f.way_id IS NULL THEN 'All nodes found before to be used.'
            ELSE 'Node ' || CAST(f.node_id AS VARCHAR) || ' not found at the moment, but used in the way '
                 || CAST(f.way_id AS VARCHAR) END AS message
FROM (SELECT DISTINCT source FROM osm_entities) s
LEFT JOIN (""" + FIRST_FORWARD_REFERENCE_SQL + """) f ON f.source = s.source
"""

ORDERING_VIOLATION_COUNTS_SQL = """
WITH v AS (""" + FORWARD_REFERENCES_SQL + """),
per_file AS (
  SELECT source, count(*) FILTER (WHERE reason = 'late') AS late_refs,
         count(*) FILTER (WHERE reason = 'missing') AS missing_refs,
         count(DISTINCT (block_id, pos)) AS ways_affected
  FROM v GROUP BY source)
SELECT s.source, coalesce(late_refs, 0) AS late_refs, coalesce(missing_refs, 0) AS missing_refs,
       coalesce(ways_affected, 0) AS ways_affected
FROM (SELECT DISTINCT source FROM osm_entities) s LEFT JOIN per_file p ON p.source = s.source
"""


def approx_distinct_node_counts(entities: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimates of `distinct_node_counts` from HyperLogLog sketches.

    Each task folds its ids into two fixed-size sketches (2^lg_config_k
    registers, 64 KiB at the default) and only the sketches are merged, so
    no id is shuffled. Copies and repeated rows do not change a sketch, and
    the estimate depends only on the set of ids, not on order or partitioning. At the default size the relative
    standard error is about 0.4%, well inside 2%; small sets are counted
    exactly.
    """
    tagged = (entities.where(F.col("entity_type").isin(NODE, WAY))
              .select(F.explode(
                  F.when(F.col("entity_type") == NODE,
                         F.array(F.struct(F.col("id").alias("node_id"),
                                          F.lit(True).alias("defined"))))
                  .otherwise(F.transform("node_refs", lambda r: F.struct(
                      r.alias("node_id"), F.lit(False).alias("defined")))))
                  .alias("t")))
    defined = F.when(F.col("t.defined"), F.col("t.node_id"))
    used = F.when(~F.col("t.defined"), F.col("t.node_id"))
    sketches = tagged.agg(F.hll_sketch_agg(defined, lg_config_k).alias("d"),
                          F.hll_sketch_agg(used, lg_config_k).alias("u"))
    # A union makes the estimate read the registers only (maxima, so independent of
    # row order, partitioning and copies) instead of an insertion-order estimator.
    def estimate(sketch):
        return F.hll_sketch_estimate(F.hll_union(sketch, sketch)).cast("double")
    return sketches.select(estimate("d").alias("nodes_defined"), estimate("u").alias("nodes_used"))

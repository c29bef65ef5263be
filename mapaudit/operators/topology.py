"""How ways meet: reference counts, endpoint status and junctions.

A reference is one element of a way's `node_refs`: repeats inside a list and
copies of a way row all count, so a closed way references its first node
twice. Relations never contribute.

Every operator is one `groupBy("node_id")` over the unnested references, so
Spark combines partial counts on the map side before the shuffle; a hub node
that a third of all ways pass through costs one partial row per task, not one
row per reference. Only the operators whose output is a list of way ids
(`node_way_lists`, `midway_junctions`) carry the ids through the shuffle, and
they need them in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapaudit.operators.model import WAY, is_end, of_kind


def referenced_node_ids(entities: DataFrame) -> DataFrame:
    """The bare node id of every reference; the cheapest input for counting."""
    return of_kind(entities, WAY).select(F.explode("node_refs").alias("node_id"))


def _flagged_refs(entities: DataFrame) -> DataFrame:
    return (of_kind(entities, WAY)
            .select(F.col("id").alias("way_id"), F.size("node_refs").alias("_n"),
                    F.posexplode("node_refs").alias("idx", "node_id"))
            .select("way_id", "node_id",
                    is_end(F.col("idx"), F.col("_n")).alias("is_end")))


def intersection_nodes(entities: DataFrame, min_refs: int = 3) -> DataFrame:
    """Nodes with at least `min_refs` references (counted, not distinct ways)."""
    return (referenced_node_ids(entities)
            .groupBy("node_id").agg(F.count(F.lit(1)).alias("n_refs"))
            .where(F.col("n_refs") >= min_refs))


def shared_way_nodes(entities: DataFrame) -> DataFrame:
    """Nodes referenced at least twice: crossings, shared ends, closed ways."""
    return intersection_nodes(entities, min_refs=2)


def junction_endpoint_status(entities: DataFrame) -> DataFrame:
    """For every referenced node, whether all of its references are way ends."""
    return (_flagged_refs(entities)
            .groupBy("node_id")
            .agg(F.count(F.lit(1)).alias("n_refs"), F.bool_and("is_end").alias("all_ends")))


def node_way_lists(entities: DataFrame, min_refs: int = 3) -> DataFrame:
    """Nodes with at least `min_refs` references and the way id of each one.

    The list keeps one entry per reference, ascending, so its length is
    `n_refs`.
    """
    return (of_kind(entities, WAY)
            .select(F.col("id").alias("way_id"), F.explode("node_refs").alias("node_id"))
            .groupBy("node_id")
            .agg(F.count(F.lit(1)).alias("n_refs"),
                 F.collect_list("way_id").alias("way_ids"))
            .where(F.col("n_refs") >= min_refs)
            .select("node_id", "n_refs", F.sort_array("way_ids").alias("way_ids")))


def midway_junctions(entities: DataFrame, min_refs: int = 3) -> DataFrame:
    """Nodes where ways meet other than only at their ends.

    A node qualifies with at least `min_refs` references of which at least
    one is mid-way. The result lists the way id of every reference,
    ascending, repeats kept. Count, endpoint test and list come out of one
    aggregation, so the references are shuffled once.
    """
    return (_flagged_refs(entities)
            .groupBy("node_id")
            .agg(F.count(F.lit(1)).alias("n_refs"),
                 F.bool_and("is_end").alias("all_ends"),
                 F.collect_list("way_id").alias("way_ids"))
            .where((F.col("n_refs") >= min_refs) & ~F.col("all_ends"))
            .select("node_id", F.sort_array("way_ids").alias("way_ids")))


def junction_way_sets(entities: DataFrame, min_refs: int = 3) -> DataFrame:
    """Mid-way junctions with the distinct ids of the ways through them."""
    return (_flagged_refs(entities)
            .groupBy("node_id")
            .agg(F.count(F.lit(1)).alias("n_refs"), F.bool_and("is_end").alias("all_ends"),
                 F.collect_set("way_id").alias("way_ids"))
            .where((F.col("n_refs") >= min_refs) & ~F.col("all_ends"))
            .select("node_id", "way_ids"))


def junction_line(node_id, way_ids):
    """`node,way,way,...` in plain digits, as written by the junction export."""
    return F.concat_ws(",", node_id.cast("string"),
                       F.transform(way_ids, lambda w: w.cast("string")))


# Reference SQL (DuckDB dialect) over a view `osm_entities`, used to test the operators.
_REFS_SQL = """
WITH refs AS (
  SELECT id AS way_id, len(node_refs) AS n,
         generate_subscripts(node_refs, 1) - 1 AS idx, unnest(node_refs) AS node_id
  FROM osm_entities WHERE entity_type = 'way')
"""

INTERSECTION_NODES_SQL = _REFS_SQL + """
SELECT node_id, count(*) AS n_refs FROM refs GROUP BY node_id HAVING count(*) >= 3
"""

SHARED_WAY_NODES_SQL = _REFS_SQL + """
SELECT node_id, count(*) AS n_refs FROM refs GROUP BY node_id HAVING count(*) >= 2
"""

JUNCTION_ENDPOINT_STATUS_SQL = _REFS_SQL + """
SELECT node_id, count(*) AS n_refs, bool_and(idx = 0 OR idx = n - 1) AS all_ends
FROM refs GROUP BY node_id
"""

NODE_WAY_LISTS_SQL = _REFS_SQL + """
SELECT node_id, count(*) AS n_refs, list_sort(list(way_id)) AS way_ids
FROM refs GROUP BY node_id HAVING count(*) > 2
"""

MIDWAY_JUNCTIONS_SQL = _REFS_SQL + """
SELECT node_id, list_sort(list(way_id)) AS way_ids
FROM refs GROUP BY node_id
HAVING count(*) > 2 AND NOT bool_and(idx = 0 OR idx = n - 1)
"""

JUNCTION_LINES_SQL = _REFS_SQL + """
SELECT node_id,
       CAST(node_id AS VARCHAR) || ',' || array_to_string(list_sort(list(way_id)), ',') AS line
FROM refs GROUP BY node_id
HAVING count(*) > 2 AND NOT bool_and(idx = 0 OR idx = n - 1)
"""

"""The entity table and its basic projections and unnestings.

An entity row carries `source` (extract file), `block_id` (storage block in
the file), `pos` (position in the block), `entity_type` (`node`, `way` or
`relation`) and `id`. Nodes add `lat`/`lon`, ways add the ordered
`node_refs`, relations add `members` (or bare `member_ids` when decoded from
files). Stored order inside a file is `(block_id, pos)`. Rows that agree on
`(source, block_id, pos)` are copies of one stored entity (a block delivered
twice), so every operator here keeps the input's multiplicity and never
treats `id` as a key.

Everything is a column expression: the unnesting operators are `explode` /
`posexplode`, which run inside whole-stage code generation and never leave
the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NODE, WAY, RELATION = "node", "way", "relation"
KINDS = (NODE, WAY, RELATION)
ROW_KEY = ("source", "block_id", "pos")


def of_kind(entities: DataFrame, kind: str) -> DataFrame:
    return entities.where(F.col("entity_type") == kind)


def entities_of_type(entities: DataFrame, kinds: Iterable[str] = (NODE, WAY)) -> DataFrame:
    """Entities whose kind is one of `kinds`, with their stored position."""
    return (entities.where(F.col("entity_type").isin(list(kinds)))
            .select("id", "entity_type", "source", "block_id", "pos"))


def node_points(entities: DataFrame) -> DataFrame:
    """Every stored node row as (id, lat, lon), copies included."""
    return of_kind(entities, NODE).select("id", "lat", "lon")


def way_node_refs(entities: DataFrame) -> DataFrame:
    """One row per element of each way's node list, order and repeats kept."""
    return (of_kind(entities, WAY)
            .select(F.col("id").alias("way_id"), *ROW_KEY,
                    F.posexplode("node_refs").alias("idx", "node_id")))


def is_end(idx: Column, n_refs: Column) -> Column:
    """A reference is an end when it is the first or the last of its list."""
    return (idx == 0) | (idx == n_refs - 1)


def way_endpoint_flags(entities: DataFrame) -> DataFrame:
    """Way references flagged as way ends or mid-way, by position only."""
    return (of_kind(entities, WAY)
            .select(F.col("id").alias("way_id"), *ROW_KEY,
                    F.size("node_refs").alias("_n"),
                    F.posexplode("node_refs").alias("idx", "node_id"))
            .select("way_id", *ROW_KEY, "idx", "node_id",
                    is_end(F.col("idx"), F.col("_n")).alias("is_end")))


def relation_members(entities: DataFrame) -> DataFrame:
    """One row per member of each relation, with its kind and role."""
    return (of_kind(entities, RELATION)
            .select(F.col("id").alias("relation_id"), *ROW_KEY,
                    F.posexplode("members").alias("idx", "m"))
            .select("relation_id", *ROW_KEY, "idx",
                    F.col("m.member_id").alias("member_id"),
                    F.col("m.member_type").alias("member_type"),
                    F.col("m.role").alias("role")))


def ref_count(node_refs: Column) -> Column:
    """Length of a node list, a missing list counting as empty."""
    return F.coalesce(F.size(node_refs), F.lit(0))


def degenerate_ways(entities: DataFrame) -> DataFrame:
    """Way rows with fewer than two node references, which draw no line."""
    return (of_kind(entities, WAY)
            .select(F.col("id").alias("way_id"), *ROW_KEY,
                    ref_count(F.col("node_refs")).alias("n_refs"))
            .where(F.col("n_refs") < 2))


# Reference SQL (DuckDB dialect) over a view `osm_entities`, used to test the operators.
ENTITIES_OF_TYPE_SQL = """
SELECT id, entity_type, source, block_id, pos
FROM osm_entities WHERE entity_type IN ('node', 'way')
"""

NODE_POINTS_SQL = """
SELECT id, lat, lon FROM osm_entities WHERE entity_type = 'node'
"""

WAY_NODE_REFS_SQL = """
SELECT id AS way_id, source, block_id, pos,
       CAST(generate_subscripts(node_refs, 1) - 1 AS INTEGER) AS idx,
       unnest(node_refs) AS node_id
FROM osm_entities WHERE entity_type = 'way'
"""

WAY_ENDPOINT_FLAGS_SQL = """
SELECT way_id, source, block_id, pos, idx, node_id, (idx = 0 OR idx = n - 1) AS is_end
FROM (SELECT id AS way_id, source, block_id, pos, len(node_refs) AS n,
             CAST(generate_subscripts(node_refs, 1) - 1 AS INTEGER) AS idx,
             unnest(node_refs) AS node_id
      FROM osm_entities WHERE entity_type = 'way')
"""

RELATION_MEMBERS_SQL = """
SELECT relation_id, source, block_id, pos, idx, m.member_id AS member_id,
       m.member_type AS member_type, m.role AS role
FROM (SELECT id AS relation_id, source, block_id, pos,
             CAST(generate_subscripts(members, 1) - 1 AS INTEGER) AS idx, unnest(members) AS m
      FROM osm_entities WHERE entity_type = 'relation')
"""

DEGENERATE_WAYS_SQL = """
SELECT id AS way_id, source, block_id, pos, CAST(coalesce(len(node_refs), 0) AS INTEGER) AS n_refs
FROM osm_entities WHERE entity_type = 'way' AND coalesce(len(node_refs), 0) < 2
"""

"""One clean map out of many extract files, and smaller maps cut out of it.

Files overlap and repeat entities; of all rows with the same kind and id, the one stored
last in (source, block_id, pos) order counts, as a whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapaudit.operators.geometry import latest_points, latest_ways
from mapaudit.operators.model import KINDS, NODE, RELATION, ROW_KEY, WAY, of_kind
from mapaudit.operators.numbering import numbered
from mapaudit.operators.skew import salted_left_join

#: Columns of an entity that say nothing about where it was stored.
ENTITY_COLUMNS = ("source", "lat", "lon", "node_refs", "members", "tags", "version", "changeset", "uid",
                  "user_name", "edited_at")


def latest_entities(entities: DataFrame, columns: tuple[str, ...] = ENTITY_COLUMNS) -> DataFrame:
    """One row for each kind and id, with all `columns` of the row stored last."""
    return (entities.groupBy("entity_type", "id")
            .agg(F.max_by(F.struct(*columns), F.struct(*ROW_KEY)).alias("row"))
            .select("entity_type", "id", "row.*"))


def merge_extracts(entities: DataFrame) -> DataFrame:
    """Every entity once, numbered by `seq`: nodes, then ways, then relations, by ascending id.

    The rows come sorted by `seq` over all tasks, so written files are in that order.
    """
    kind = reduce(lambda found, k: found.when(F.col("entity_type") == k, KINDS.index(k)), KINDS[1:],
                  F.when(F.col("entity_type") == KINDS[0], 0))
    merged = numbered(latest_entities(entities).withColumn("kind", kind), ["kind", "id"])
    return merged.select(F.col("position").alias("seq"), "entity_type", "id", *ENTITY_COLUMNS)


def area_extract(entities: DataFrame, south: float, west: float, north: float, east: float) -> DataFrame:
    """The entities of a rectangle, limits included, with ways that cross its border whole.

    Kept are nodes inside, ways with a node inside and all their nodes, and relations with
    one of these as a direct member. What is kept is decided on ids; whole rows are only
    read for kept ids.
    """
    points = latest_points(entities).checkpoint()
    inside = points.where(F.col("lat").between(south, north) & F.col("lon").between(west, east)).select("node_id")
    refs = latest_ways(entities).select("way_id", F.explode(F.array_distinct("node_refs")).alias("node_id")).checkpoint()
    ways = refs.join(inside, "node_id", "left_semi").select("way_id").distinct().checkpoint()
    of_ways = refs.join(ways, "way_id", "left_semi").select("node_id")
    nodes = inside.union(points.select("node_id").join(of_ways, "node_id", "left_semi")).distinct()
    kept = (nodes.select(F.lit(NODE).alias("entity_type"), F.col("node_id").alias("id"))
            .union(ways.select(F.lit(WAY), "way_id"))).checkpoint()
    members = (latest_entities(of_kind(entities, RELATION), ("members",))
               .select(F.col("id").alias("relation_id"), F.explode("members").alias("m"))
               .select("relation_id", F.col("m.member_type").alias("entity_type"), F.col("m.member_id").alias("id")))
    relations = members.join(kept, ["entity_type", "id"], "left_semi").select(F.lit(RELATION), "relation_id").distinct()
    return latest_entities(entities.join(kept.union(relations), ["entity_type", "id"], "left_semi"))


def _reached_relations(members: DataFrame, relations: DataFrame) -> DataFrame:
    """(relation_id, reached): each relation with itself and all relations below it.

    Each pass follows only what the last one found anew, so relations that contain each
    other end it as well.
    """
    inner = (members.where(F.col("member_type") == RELATION)
             .select(F.col("relation_id").alias("reached"), F.col("member_id").alias("next")).distinct())
    known = found = relations.select("relation_id", F.col("relation_id").alias("reached")).checkpoint()
    while True:
        found = (found.join(inner, "reached").select("relation_id", F.col("next").alias("reached")).distinct()
                 .join(known, ["relation_id", "reached"], "left_anti").checkpoint())
        if found.isEmpty():
            return known
        known = known.union(found)


def relation_extents(entities: DataFrame) -> DataFrame:
    """The box around all nodes that each relation reaches through ways and nested relations.

    `complete` tells whether everything reached is stored, and all nodes have a position.
    """
    relations = latest_entities(of_kind(entities, RELATION), ("members",)).withColumnRenamed("id", "relation_id").checkpoint()
    members = (relations.select("relation_id", F.explode("members").alias("m"))
               .select("relation_id", F.col("m.member_type").alias("member_type"), F.col("m.member_id").alias("member_id")))
    reached = _reached_relations(members, relations)
    stored = relations.select(F.col("relation_id").alias("reached"), F.lit(True).alias("stored"))
    nested = reached.join(stored, "reached", "left").select("relation_id", "stored")
    direct = (members.where(F.col("member_type") != RELATION).withColumnRenamed("relation_id", "reached")
              .join(reached, "reached").select("relation_id", "member_type", "member_id").distinct().checkpoint())
    way_members = direct.where(F.col("member_type") == WAY).select("relation_id", F.col("member_id").alias("way_id"))
    ways = (way_members.join(latest_ways(entities, way_members).withColumn("stored", F.lit(True)), "way_id", "left")
            .checkpoint())
    nodes = (ways.select("relation_id", F.explode("node_refs").alias("node_id"))
             .union(direct.where(F.col("member_type") == NODE).select("relation_id", "member_id")).distinct())
    points = latest_points(entities).where("lat is not null and lon is not null")
    placed = salted_left_join(nodes, points, ["node_id"], [F.col("relation_id")])
    parts = (placed.select("relation_id", "lat", "lon", F.col("lat").isNotNull().alias("stored"))
             .unionByName(nested.unionByName(ways.select("relation_id", "stored")), allowMissingColumns=True))
    return (parts.groupBy("relation_id")
            .agg(F.count("lat").alias("n_nodes"), F.min("lat").alias("min_lat"), F.min("lon").alias("min_lon"),
                 F.max("lat").alias("max_lat"), F.max("lon").alias("max_lon"),
                 (F.count_if(F.coalesce("stored", F.lit(False))) == F.count("*")).alias("complete")))

"""The street network that ways form: which ways hang together, and its edges.

Ways meet in the nodes that they share. A hub node may lie on a third of all ways, so
nothing here pairs the ways of a node or gathers them in one row: ways link to the
smallest way at each of their nodes, and node facts are joined to references with hot nodes
spread over tasks. Only the last stored copy of a way or node counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapaudit.operators.components import connected_components
from mapaudit.operators.geometry import latest_points, latest_ways
from mapaudit.operators.skew import salted_left_join

EARTH_RADIUS_M = 6371008.8


def connected_way_networks(entities: DataFrame) -> DataFrame:
    """The network of each way: (way_id, network_id, n_ways), named after its smallest way.

    Ways that share a node belong together, over any number of steps; the node need not
    be stored. A way that shares none is a network of its own.
    """
    ways = latest_ways(entities).checkpoint()
    refs = ways.select("way_id", F.explode(F.array_distinct("node_refs")).alias("node_id"))
    first = refs.groupBy("node_id").agg(F.min("way_id").alias("first_way"))
    links = salted_left_join(refs, first, ["node_id"], [F.col("way_id")]).select("way_id", "first_way")
    networks = connected_components(links)
    named = (ways.select("way_id").join(networks.withColumnRenamed("node", "way_id"), "way_id", "left")
             .select("way_id", F.coalesce("component", "way_id").alias("network_id")).checkpoint())
    sizes = named.groupBy("network_id").agg(F.count("*").alias("n_ways"))
    # One network usually holds most ways.
    return salted_left_join(named, sizes, ["network_id"], [F.col("way_id")]).select("way_id", "network_id", "n_ways")


def without_repeats(node_refs: Column) -> Column:
    """A node list with runs of equal neighbours reduced to one."""
    return F.filter(node_refs, lambda node, i: (i == 0) | ~node.eqNullSafe(F.get(node_refs, i - 1)))


def great_circle_m(lat: Column, lon: Column, to_lat: Column, to_lon: Column) -> Column:
    """Metres between two points on a sphere, by the haversine formula."""
    lat, lon, to_lat, to_lon = (F.radians(angle) for angle in (lat, lon, to_lat, to_lon))
    half = F.pow(F.sin((to_lat - lat) / 2), 2) + F.cos(lat) * F.cos(to_lat) * F.pow(F.sin((to_lon - lon) / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))


def way_network_edges(entities: DataFrame) -> DataFrame:
    """Stretches of ways between the nodes where ways meet or end, with their lengths.

    A node is a vertex if it ends a way or is listed more than once, by one way or
    several. A stretch has no length if one of its nodes has no known position.
    """
    lists = latest_ways(entities).select("way_id", without_repeats(F.col("node_refs")).alias("nodes"))
    refs = lists.where(F.size("nodes") > 1).select("way_id", F.posexplode("nodes").alias("idx", "node_id"))
    # Lists of one node give no edge, but make the node a vertex where others pass it. A node
    # that ends one way and is passed by another is listed twice, so counting finds it too.
    listed = lists.select(F.explode("nodes").alias("node_id"))
    nodes = (listed.groupBy("node_id").agg((F.count("*") > 1).alias("is_shared"))
             .join(latest_points(entities), "node_id", "left"))
    placed = salted_left_join(refs, nodes, ["node_id"], [F.col("way_id"), F.col("idx")])
    along = Window.partitionBy("way_id").orderBy("idx")
    begins_edge = F.when(F.col("node_id").isNotNull(), (F.col("idx") == 0) | F.col("is_shared"))
    steps = placed.select(
        "way_id", "idx", "node_id", F.lead("node_id").over(along).alias("to_node"),
        (F.sum(begins_edge.cast("int")).over(along) - 1).cast("int").alias("edge_idx"), F.lead("idx").over(along).alias("next_idx"),
        great_circle_m(F.col("lat"), F.col("lon"), F.lead("lat").over(along), F.lead("lon").over(along)).alias("metres"))
    return (steps.where(F.col("next_idx").isNotNull()).groupBy("way_id", "edge_idx")
            .agg(F.min_by("node_id", "idx").alias("from_node"), F.max_by("to_node", "idx").alias("to_node"),
                 (F.count("*") + 1).cast("int").alias("n_points"),
                 F.when(F.count("metres") == F.count("*"), F.sum("metres")).alias("length_m")))

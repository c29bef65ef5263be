"""Roads of the clean map: crossings without a node, and what is within walking distance."""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapaudit.operators.areas import on_grid, side
from mapaudit.operators.networks import great_circle_m

CELL = 1 << 14         # side of a cell for crossings, in units of 1e-7 degrees
TILE_DEGREES = 0.02    # side of a tile for walks
METRES_A_DEGREE = 111_000  # of latitude, rounded down so that a margin in degrees is wide enough


def road_segments(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """Neighbouring nodes of each road that are both stored, with their positions."""
    refs = (ways.where(F.col("highway").isNotNull())
            .select("way_id", F.coalesce("layer", F.lit(0)).alias("layer"), F.posexplode("node_refs").alias("seg", "node_id"))
            .join(nodes.select("node_id", "lat", "lon"), "node_id"))
    along = Window.partitionBy("way_id").orderBy("seg")
    return (refs.select("way_id", "layer", "seg", "node_id", "lat", "lon", F.lead("seg").over(along).alias("next"),
                        *[F.lead(c).over(along).alias(f"to_{c}") for c in ("node_id", "lat", "lon")])
            .where(F.col("next") == F.col("seg") + 1).drop("next"))


def crossing_ways_without_node(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """Segments of different roads on one level that cross between their ends.

    Each segment is entered in the grid cells that it runs through, not in all cells around
    it, so long roads cost their length; only segments in one cell are compared.
    """
    segments = road_segments(nodes, ways).select(
        "way_id", "seg", "layer", on_grid("lon").alias("x1"), on_grid("lat").alias("y1"),
        on_grid("to_lon").alias("x2"), on_grid("to_lat").alias("y2"))
    west, east = F.least("x1", "x2"), F.greatest("x1", "x2")
    columns = segments.select("*", F.explode(F.sequence(F.floor(west / CELL), F.floor(east / CELL))).alias("column"))

    def height(x):  # of the segment at x, which may be off by less than one unit
        y = F.col("y1") + (F.col("y2") - F.col("y1")) * F.try_divide(x - F.col("x1"), F.col("x2") - F.col("x1"))
        return y

    enter, leave = height(F.greatest(west, F.col("column") * CELL)), height(F.least(east, (F.col("column") + 1) * CELL))
    low = F.coalesce(F.least(enter, leave), F.least("y1", "y2")) - 1
    high = F.coalesce(F.greatest(enter, leave), F.greatest("y1", "y2")) + 1
    cells = columns.select("*", F.explode(F.sequence(F.floor(low / CELL), F.floor(high / CELL))).alias("row"))
    corners = ("x1", "y1", "x2", "y2")
    a = cells.select("column", "row", "layer", F.col("way_id").alias("way_a"), F.col("seg").alias("seg_a"), *[F.col(c).alias(f"a_{c}") for c in corners])
    b = cells.select("column", "row", "layer", F.col("way_id").alias("way_b"), F.col("seg").alias("seg_b"), *[F.col(c).alias(f"b_{c}") for c in corners])
    from_a = [F.signum(side(F.col(f"b_x{i}"), F.col(f"b_y{i}"), "a_")) for i in (1, 2)]
    from_b = [side(F.col(f"a_x{i}"), F.col(f"a_y{i}"), "b_") for i in (1, 2)]
    along_a = from_b[0].cast("double") / (from_b[0] - from_b[1]).cast("double")
    return (a.join(b, ["column", "row", "layer"]).where("way_a < way_b")
            .where(from_a[0] * from_a[1] < 0).where(F.signum(from_b[0]) * F.signum(from_b[1]) < 0)
            .select("way_a", "seg_a", "way_b", "seg_b",
                    ((F.col("a_y1") + along_a * (F.col("a_y2") - F.col("a_y1"))) / 10_000_000).alias("lat"),
                    ((F.col("a_x1") + along_a * (F.col("a_x2") - F.col("a_x1"))) / 10_000_000).alias("lon"))
            .dropDuplicates(["way_a", "seg_a", "way_b", "seg_b"]))


def _shortest(edges: dict[int, list[tuple[int, float]]], start: int, limit: float) -> dict[int, float]:
    """Distances from a start to all nodes within the limit (Dijkstra's algorithm)."""
    done: dict[int, float] = {}
    open_ = [(0.0, start)]
    while open_:
        distance, node = heapq.heappop(open_)
        if node not in done:
            done[node] = distance
            for other, metres in edges.get(node, ()):
                if other not in done and distance + metres <= limit:
                    heapq.heappush(open_, (distance + metres, other))
    return done


def nodes_within_distance(nodes: DataFrame, ways: DataFrame, starts: DataFrame, metres: float = 1000) -> DataFrame:
    """Street nodes within a walk of `metres` of each start: (start_id, node_id, distance_m).

    `starts` has the node_id of each start. No point of a walk is farther from its start than
    the walk is long, so the map is dealt into small tiles, each with the road segments within
    that distance around it. All walks from a tile's starts lie in its rows, whose number
    depends on how dense the streets are, not on the size of the map.
    """
    tiles_around = round(360 / TILE_DEGREES)
    margin = metres / METRES_A_DEGREE

    def tile(degrees):
        return F.floor(degrees / TILE_DEGREES)

    def eastwards(column):
        return F.pmod(column, F.lit(tiles_around))  # tiles go on across the date line

    begins = (nodes.join(starts.select("node_id").distinct(), "node_id", "left_semi")
              .select(tile(F.col("lat")).alias("north"), eastwards(tile(F.col("lon"))).alias("east"), F.col("node_id").alias("a")))
    segments = road_segments(nodes, ways)
    wide = F.least(margin / F.greatest(F.cos(F.radians(F.abs("lat") + margin)), F.lit(1e-9)), F.lit(179.9))
    around = (segments.select(F.col("node_id").alias("a"), F.col("to_node_id").alias("b"), "lat", "lon",
                              great_circle_m(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon")).alias("metres"))
              .where(F.col("metres") <= metres)
              .select("*", F.explode(F.sequence(tile(F.col("lat") - margin), tile(F.col("lat") + margin))).alias("north"))
              .select("north", F.explode(F.sequence(tile(F.col("lon") - wide), tile(F.col("lon") + wide))).alias("east"), "a", "b", "metres")
              .withColumn("east", eastwards(F.col("east"))))
    needed = around.join(begins.select("north", "east").distinct(), ["north", "east"], "left_semi")

    def walks(rows: pd.DataFrame) -> pd.DataFrame:
        edges: dict[int, list[tuple[int, float]]] = {}
        is_start = rows["metres"].isna()
        for a, b, length in rows.loc[~is_start, ["a", "b", "metres"]].astype({"b": "int64"}).itertuples(index=False):
            edges.setdefault(a, []).append((b, length))
            edges.setdefault(b, []).append((a, length))
        found = [(start, node, distance) for start in rows.loc[is_start, "a"]
                 for node, distance in _shortest(edges, start, metres).items()]
        return pd.DataFrame(found, columns=["start_id", "node_id", "distance_m"])

    return (needed.unionByName(begins, allowMissingColumns=True).groupBy("north", "east")
            .applyInPandas(walks, "start_id bigint, node_id bigint, distance_m double"))

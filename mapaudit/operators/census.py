"""Entity counts by kind and intersection counts, in one pass.

The census needs two different groupings of the same rows: a count per kind
and a count of references per node. Instead of scanning the table twice, each
entity row is turned into tagged keys (one key for its kind, plus one key per
node reference of a way) and a single `groupBy` counts them, with map-side
combining. A final global aggregate reads one row per key. Per-file variants
add `source` to the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapaudit.operators.model import KINDS, NODE, RELATION, WAY

_REF = "ref"
_ERROR = "error"


def tagged_key_counts(entities: DataFrame, *by: str) -> DataFrame:
    """Counts per census key `(tag, node_id)`: one key per kind, one per referenced node.

    Rows of blocks that did not decode (no kind) count under the tag `error`.
    Works on streaming DataFrames too, where it is the state of the census.
    """
    return _tagged_keys(entities, *by)


def census_from_key_counts(counts: DataFrame, min_refs: int = 3) -> DataFrame:
    """The census, with errors, from `(tag, node_id, n)` key counts."""
    errors = F.coalesce(F.sum(F.when(F.col("tag") == _ERROR, F.col("n"))), F.lit(0))
    return counts.agg(errors.alias("errors"), *_census_aggs(min_refs))


def _tagged_keys(entities: DataFrame, *by: str) -> DataFrame:
    # A decoded row without a kind is an undecodable block; it is counted as an error.
    kind_key = F.array(F.struct(F.coalesce(F.col("entity_type"), F.lit(_ERROR)).alias("tag"),
                                F.lit(None).cast("bigint").alias("node_id")))
    ref_keys = F.transform(F.coalesce(F.col("node_refs"), F.array().cast("array<bigint>")),
                           lambda r: F.struct(F.lit(_REF).alias("tag"), r.alias("node_id")))
    keys = F.when(F.col("entity_type") == WAY, F.concat(kind_key, ref_keys)).otherwise(kind_key)
    return (entities.select(*by, F.explode(keys).alias("k"))
            .groupBy(*by, F.col("k.tag").alias("tag"), F.col("k.node_id").alias("node_id"))
            .agg(F.count(F.lit(1)).alias("n")))


def _kind_total(kind: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("tag") == kind, F.col("n"))), F.lit(0)).alias(kind + "s")


def _census_aggs(min_refs: int) -> list[Column]:
    return [_kind_total(NODE), _kind_total(WAY), _kind_total(RELATION),
            F.coalesce(F.sum(F.when(F.col("tag").isin(*KINDS), F.col("n"))), F.lit(0))
            .alias("entities"),
            F.count_if((F.col("tag") == _REF) & (F.col("n") >= min_refs)).alias("intersections")]


def dataset_census(entities: DataFrame, min_refs: int = 3) -> DataFrame:
    """Rows of each kind, all entities, and nodes with at least `min_refs` references."""
    return _tagged_keys(entities).agg(*_census_aggs(min_refs))


def decoded_census(decoded: DataFrame, min_refs: int = 3) -> DataFrame:
    """The census of decoded files, with `errors` = blocks that did not decode.

    `decoded` holds entity rows plus one row without a kind per bad block, as
    the file scans return them, so errors and counts come from one pass.
    """
    return census_from_key_counts(_tagged_keys(decoded), min_refs)


def census_by_source(entities: DataFrame, min_refs: int = 3) -> DataFrame:
    """The census of each extract file; intersections count that file's ways only."""
    return _tagged_keys(entities, "source").groupBy("source").agg(*_census_aggs(min_refs))


def entity_counts(entities: DataFrame) -> DataFrame:
    """Rows in total and of each kind."""
    t = F.col("entity_type")
    return entities.agg(F.count(F.lit(1)).alias("entities"),
                        F.count_if(t == NODE).alias("nodes"),
                        F.count_if(t == WAY).alias("ways"),
                        F.count_if(t == RELATION).alias("relations"))


def percentage(part: Column, total: Column) -> Column:
    """part x 100 / total as an unrounded double; null when total is 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), total.cast("double"))


def census_percentages(census: DataFrame) -> DataFrame:
    """Each kind as a share of entities and intersections as a share of nodes."""
    e = F.col("entities")
    return census.select(percentage(F.col("nodes"), e).alias("node_pct"),
                         percentage(F.col("ways"), e).alias("way_pct"),
                         percentage(F.col("relations"), e).alias("relation_pct"),
                         percentage(F.col("intersections"), F.col("nodes")).alias("intersection_pct"))


# Reference SQL (DuckDB dialect) over a view `osm_entities`, used to test the operators.
ENTITY_COUNTS_SQL = """
SELECT count(*) AS entities,
       count(*) FILTER (WHERE entity_type = 'node') AS nodes,
       count(*) FILTER (WHERE entity_type = 'way') AS ways,
       count(*) FILTER (WHERE entity_type = 'relation') AS relations
FROM osm_entities
"""

DATASET_CENSUS_SQL = """
SELECT count(*) FILTER (WHERE entity_type = 'node') AS nodes,
       count(*) FILTER (WHERE entity_type = 'way') AS ways,
       count(*) FILTER (WHERE entity_type = 'relation') AS relations,
       count(*) FILTER (WHERE entity_type IN ('node', 'way', 'relation')) AS entities,
       (SELECT count(*) FROM (
          SELECT node_id FROM (SELECT unnest(node_refs) AS node_id FROM osm_entities
                               WHERE entity_type = 'way')
          GROUP BY node_id HAVING count(*) > 2)) AS intersections
FROM osm_entities
"""

CENSUS_BY_SOURCE_SQL = """
WITH kinds AS (
  SELECT source, count(*) FILTER (WHERE entity_type = 'node') AS nodes,
         count(*) FILTER (WHERE entity_type = 'way') AS ways,
         count(*) FILTER (WHERE entity_type = 'relation') AS relations,
         count(*) FILTER (WHERE entity_type IN ('node', 'way', 'relation')) AS entities
  FROM osm_entities GROUP BY source),
hubs AS (
  SELECT source, count(*) AS intersections FROM (
    SELECT source, node_id FROM (SELECT source, unnest(node_refs) AS node_id FROM osm_entities
                                 WHERE entity_type = 'way')
    GROUP BY source, node_id HAVING count(*) > 2) GROUP BY source)
SELECT k.source, nodes, ways, relations, entities, coalesce(intersections, 0) AS intersections
FROM kinds k LEFT JOIN hubs h ON h.source = k.source
"""

CENSUS_PERCENTAGES_SQL = """
SELECT CASE WHEN entities = 0 THEN NULL ELSE CAST(nodes AS DOUBLE) * 100 / entities END AS node_pct,
       CASE WHEN entities = 0 THEN NULL ELSE CAST(ways AS DOUBLE) * 100 / entities END AS way_pct,
       CASE WHEN entities = 0 THEN NULL ELSE CAST(relations AS DOUBLE) * 100 / entities END
         AS relation_pct,
       CASE WHEN nodes = 0 THEN NULL ELSE CAST(intersections AS DOUBLE) * 100 / nodes END
         AS intersection_pct
FROM (""" + DATASET_CENSUS_SQL + """)
"""

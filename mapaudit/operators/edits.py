"""Who edits the map and how, and bringing a stored map up to date with later edits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapaudit.operators.merging import latest_entities
from mapaudit.operators.model import NODE, RELATION, WAY
from mapaudit.operators.skew import salted_left_join

ANONYMOUS = 0
SESSION_GAP_MINUTES = 60
EDITS_PER_TASK = 500_000
DELETE = "delete"


def edit_sessions(entities: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Each editor's edits, grouped so that a session's edits follow within `gap_minutes`.

    Copies of an edit count once; anonymous edits, and those without editor or time, are left
    out. Edits are first grouped within each day, so that one very active editor is many
    groups. Most sessions end in the day they began and are counted there. Only those that may
    run on over midnight are joined and counted again. The number of tasks follows the
    number of edits, so a task's memory does not grow with the map.
    """
    edits = (entities.where(F.col("uid").isNotNull() & (F.col("uid") != ANONYMOUS) & F.col("edited_at").isNotNull())
             .select("uid", "edited_at", "entity_type", "id", "changeset", F.to_date("edited_at").alias("day")))
    tasks = edits.count() // EDITS_PER_TASK + 1
    gap_micros = gap_minutes * 60_000_000
    by_time = Window.partitionBy("uid", "day").orderBy("edited_at", "entity_type", "id")
    part, editor = Window.partitionBy("uid", "day", "part"), Window.partitionBy("uid").orderBy("part")
    counts = ["n_edits", "n_entities", "n_changesets"]

    def apart(before: Column, time: str):
        gap = F.unix_micros(time) - F.unix_micros(before)
        return gap.isNull() | (gap > gap_micros)

    def on_day(time: str, micros: int):
        return F.to_date(F.timestamp_micros(F.unix_micros(time) + micros)) == F.col("day")

    edit, by_changeset = F.struct("edited_at", "entity_type", "id"), part.orderBy(F.col("changeset").asc_nulls_last())
    edits = (edits.repartition(tasks, "uid", "day")
             .withColumns({"begins": apart(F.lag("edited_at").over(by_time), "edited_at"),
                           "is_copy": edit.eqNullSafe(F.lag(edit).over(by_time))})
             .withColumn("part", F.max(F.when(F.col("begins"), F.col("edited_at"))).over(by_time))
             # The highest rank is the number of distinct values.
             .withColumn("entity_rank", F.dense_rank().over(part.orderBy("entity_type", "id")))
             .withColumn("changeset_rank", F.when(F.col("changeset").isNotNull(), F.dense_rank().over(by_changeset)))
             .withColumns({"part_end": F.max("edited_at").over(part), "n_edits": F.count_if(~F.col("is_copy")).over(part),
                           "n_entities": F.max("entity_rank").over(part),
                           "n_changesets": F.coalesce(F.max("changeset_rank").over(part), F.lit(0))})
             .withColumn("whole", on_day("part", -gap_micros) & on_day("part_end", gap_micros))
             .where("begins or not whole").checkpoint())
    whole = edits.where("whole").select("uid", F.col("part").alias("session_start"), F.col("part_end").alias("session_end"), *counts)
    edits = edits.where("not whole")
    parts = (edits.where("begins").select("uid", "part", "part_end").repartition(tasks, "uid")
             .withColumn("begins", F.when(apart(F.lag("part_end").over(editor), "part"), F.col("part")))
             .select("uid", "part", F.max("begins").over(editor).alias("session_start")))
    edits = (edits.repartition(tasks, "uid", "part").join(parts.repartition(tasks, "uid", "part"), ["uid", "part"])
             .select("uid", "session_start", "edited_at", "entity_type", "id", "changeset"))
    # Each entity and each changeset of a session becomes one row, so the session itself only adds up.
    entity = ["uid", "session_start", "entity_type", "id"]
    by_entity = (edits.repartition(tasks, *entity).groupBy(*entity)
                 .agg(F.max("edited_at").alias("session_end"), F.count_distinct("edited_at").alias("n_edits"))
                 .select("uid", "session_start", "session_end", "n_edits", F.lit(1).alias("n_entities"), F.lit(0).alias("n_changesets")))
    by_changeset = (edits.where(F.col("changeset").isNotNull()).select("uid", "session_start", "changeset")
                    .repartition(tasks, "uid", "session_start", "changeset").distinct()
                    .select("uid", "session_start", F.lit(None).alias("session_end"), F.lit(0).alias("n_edits"),
                            F.lit(0).alias("n_entities"), F.lit(1).alias("n_changesets")))
    return whole.union(by_entity.union(by_changeset).groupBy("uid", "session_start")
                       .agg(F.max("session_end").alias("session_end"), *[F.sum(n).alias(n) for n in counts]))


def tag_usage(entities: DataFrame) -> DataFrame:
    """How many nodes, ways and relations have each tag, and how many have its key at all.

    Keys and values are compared as stored; a null value is a value, a tag without key is none.
    """
    tagged = (latest_entities(entities, ("tags",))
              .select("entity_type", F.array_distinct(F.filter("tags", lambda tag: tag["key"].isNotNull())).alias("tags"))
              .checkpoint())
    values = (tagged.select("entity_type", F.explode("tags").alias("tag"))
              .groupBy(F.col("tag.key").alias("key"), F.col("tag.value").alias("value"))
              .agg(*[F.count_if(F.col("entity_type") == kind).alias(name)
                     for kind, name in ((NODE, "n_nodes"), (WAY, "n_ways"), (RELATION, "n_relations"))]))
    keys = (tagged.select(F.explode(F.array_distinct(F.transform("tags", lambda tag: tag["key"]))).alias("key"))
            .groupBy("key").agg(F.count("*").alias("n_with_key")))
    # A key such as `name` has very many values.
    return (salted_left_join(values, keys, ["key"], [F.col("value")])
            .select("key", "value", "n_nodes", "n_ways", "n_relations", "n_with_key"))


def apply_map_changes(nodes: DataFrame, ways: DataFrame, changes: DataFrame) -> DataFrame:
    """The map after all changes, which may come in any order and more than once.

    Of everything known of an entity, the highest version counts; at equal versions a
    change beats the stored map, and a later change an earlier one.
    """
    stored = (nodes.select(F.lit(NODE).alias("entity_type"), F.col("node_id").alias("id"), "version", "lat", "lon")
              .unionByName(ways.select(F.lit(WAY).alias("entity_type"), F.col("way_id").alias("id"), "version", "node_refs"),
                           allowMissingColumns=True))
    changed = changes.select("entity_type", F.col("entity_id").alias("id"), "version", "lat", "lon", "node_refs",
                             "change_id", "action")
    state = F.struct("version", "lat", "lon", "node_refs", "action")
    return (stored.unionByName(changed, allowMissingColumns=True).groupBy("entity_type", "id")
            .agg(F.max_by(state, F.struct("version", "change_id")).alias("state"))  # a null change_id sorts first
            .where(~F.col("state.action").eqNullSafe(F.lit(DELETE)))
            .select("entity_type", "id", "state.version", "state.lat", "state.lon", "state.node_refs"))

"""Merkle tree over the rows of a table, with an inclusion proof for every row.

Rows of one group are the leaves of the group's tree, in order. Every `fan_out`
consecutive nodes are hashed into one until a single node, the subroot, remains; the
subroots, ordered by group, are hashed the same way into the root. A row's proof holds
its siblings on every level: whoever has the row, the proof and the root can tell
whether the row is the one that was signed.

Proofs are built by pointer jumping. Every node starts with its own siblings and a pointer
to its parent. In each pass over the table a node appends the siblings that its pointer's
node holds and takes over that node's pointer, so the distance covered doubles. The
leaves of one run differ only in their lowest siblings, so they travel inside
their parent's row and are taken apart at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapaudit.operators.numbering import numbered
from mapaudit.operators.skew import salted_left_join

FAN_OUT = 16
ADDED = ("subroot", "root", "proof")
_TOP = ""  # the tree over all subroots; the names of groups' trees are never empty
_PROOF = "array<struct<left:string,right:string,subroot:string>>"


def digest(*parts: Column | str) -> Column:
    """SHA-256 of the joined parts, in lower-case hexadecimal."""
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A value with its length in bytes, so that joined fields can't be shifted; null gives `-`."""
    value = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings give."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def siblings(proof: Column) -> Column:
    """All sibling digests of a proof as one text, from the leaf up, left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda node: node["digest"]), "")


def _step(place: Column, subroot: Column) -> Column:
    """The siblings around the node at a place of `members`; `subroot` if the node is one."""
    return F.struct(_joined(F.slice("members", F.lit(1), place)).alias("left"),
                    _joined(F.slice("members", place + 2, F.size("members"))).alias("right"),
                    subroot.cast("string").alias("subroot"))


def _runs(nodes: DataFrame, fan_out: int, carried: str) -> DataFrame:
    """Runs of consecutive nodes of each tree, with the number of runs of the tree as `total`."""
    return (nodes.groupBy("tree", F.expr(f"at div {fan_out}").alias("at"), F.col("total").alias("below"))
            .agg(F.sort_array(F.collect_list(F.struct("at", "digest", carried))).alias("members"))
            .withColumn("total", F.expr(f"(below + {fan_out - 1}) div {fan_out}")))


def _grow(nodes: DataFrame, fan_out: int) -> tuple[DataFrame, DataFrame | None, int]:
    """Hash the nodes of each tree level by level until one remains.

    Returns the last node of every tree, the links from nodes to their parents as
    (node, up, path), path being the start of a proof, and the number of levels.
    """
    tops, links, level = nodes.where("total = 1"), None, 0
    size = nodes.agg(F.max("total")).first()[0] or 0
    while size > 1:
        level, size = level + 1, -(-size // fan_out)
        runs = (_runs(nodes.where("total > 1"), fan_out, "node")
                .withColumn("digest", digest(_joined(F.col("members"))))
                .withColumn("up", F.struct("tree", F.lit(level).alias("level"), "at")).checkpoint())
        subroot = F.when(F.col("tree") == _TOP, F.col("member.digest"))
        below = (runs.select("up", "members", "tree", F.posexplode("members").alias("place", "member"))
                 .select("member.node", "up", F.array(_step(F.col("place"), subroot)).alias("path")))
        links = below if links is None else links.union(below)
        nodes = runs.select("tree", "at", "total", "digest", F.col("up").alias("node"))
        tops = tops.union(nodes.where("total = 1"))
    return tops, links, level


def _to_root(links: DataFrame, levels: int) -> DataFrame:
    """Double the distance that each path covers until all end at the root: (node, path)."""
    links = links.checkpoint()
    covered = 1
    while covered < levels:
        ahead = links.select(F.col("node").alias("up"), F.col("up").alias("further"), F.col("path").alias("rest"))
        # Many nodes point to few high ones, and none points on from the root.
        moved = (salted_left_join(links.where("up is not null"), ahead, ["up"], [F.col("node")])
                 .select("node", F.col("further").alias("up"),
                         F.concat("path", F.coalesce("rest", F.array().cast(_PROOF))).alias("path")))
        links = moved.union(links.where("up is null")).checkpoint()
        covered *= 2
    return links.select("node", "path")


def prove(leaves: DataFrame, group: str, order: str, fan_out: int = FAN_OUT) -> DataFrame:
    """Add subroot, root and proof to each row of `leaves`, which has its digest as `leaf`.

    A leaf's place is its rank by `order` in its `group`; a null comes first in both, and
    rows of equal rank are ordered by their digest. A tree of one leaf has it as its
    subroot, and a single group's subroot is the root. An empty table gives no rows. The
    proof is an array of steps (left, right, subroot), from the leaf up: the joined digests
    of the siblings on both sides, and the node's own digest where it is a subroot.
    Columns of `leaves` that have the names of added ones are replaced.
    """
    row = F.struct(*[F.col(name) for name in leaves.columns if name not in ADDED]).alias("row")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))  # "-" sorts before "="
    ranked = numbered(leaves.select(tree.alias("tree"), F.col(order).alias("rank"), F.col("leaf").alias("digest"), row),
                      ["rank", "digest"], within=["tree"])
    carriers = (_runs(ranked.withColumnRenamed("position", "at"), fan_out, "row")
                .withColumn("digest", F.when(F.col("below") == 1, F.col("members")[0]["digest"])
                            .otherwise(digest(_joined(F.col("members")))))
                .withColumn("node", F.struct("tree", F.lit(0).alias("level"), "at")).checkpoint())
    subroots, links, levels = _grow(carriers.select("tree", "at", "total", "digest", "node"), fan_out)
    tops = numbered(subroots.select(F.col("tree").alias("of"), "digest", "node"), ["of"]).select(
        F.lit(_TOP).alias("tree"), F.col("position").alias("at"), "total", "digest", "node")
    last, upper, more = _grow(tops, fan_out)
    root = last.first()
    parts = [part for part in (links, upper) if part is not None]
    paths = _to_root(parts[0] if len(parts) == 1 else parts[0].union(parts[1]), levels + more) if parts else None
    if paths is not None:
        carriers = carriers.join(paths, "node", "left")
    else:
        carriers = carriers.withColumn("path", F.lit(None).cast(_PROOF))
    own = F.when(F.col("below") > 1, F.array(_step(F.col("place"), F.lit(None))))
    none = F.array().cast(_PROOF)
    proof = F.concat(F.coalesce(own, none), F.coalesce("path", none))
    root = F.lit(root["digest"] if root else None).cast("string")
    return (carriers.select("members", "below", "path", F.posexplode("members").alias("place", "member"))
            .select("member.row.*", root.alias("root"), proof.alias("proof"))
            .withColumn("subroot", F.coalesce(
                F.get(F.filter("proof", lambda step: step["subroot"].isNotNull()), F.lit(0))["subroot"], "root")))

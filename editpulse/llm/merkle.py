"""A hash tree over a document table, with a proof for each document.

Whoever holds the root can check any single document against it: hashing the document together with
the digests in its proof gives the root again only if neither was changed. Each language has a tree
of its own, so one language can be published or checked alone; the roots of these trees are the
leaves of a last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editpulse.llm.tables import stored

FAN_OUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Number of the tree over the roots of all languages; theirs count from 0.
TOP = -1

_PATH = "array<struct<before: string, after: string>>"


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a document's fields, each with its length in bytes, so that no two documents are written alike.

    ``changed`` gives fields (by name) that are taken from another expression than their own column.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def with_proofs(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, leaf, subroot (of the language), root and siblings for each row; ``keep`` names columns to carry along.

    ``siblings`` has one entry for each level from the leaf up to the root: the digests before and after
    the node among those hashed together with it, as text. See :func:`fold`.

    Nodes of all levels first know the siblings up to their parent. Joining the table with itself
    doubles the distance that each node sees, so a tree of n levels takes log2(n) joins. Leaves are the
    most rows by far; they join last, to the finished path of their parent.

    Leaves go by doc_id; rows that repeat one by their digest. A null language comes first. Without
    documents there is no row.
    """
    carried = F.struct("doc_id", *keep).alias("carried")
    digests = stored(docs.select("lang", "doc_id", leaf_digest().alias("leaf"), carried), "digests")
    runs = stored(_runs(_placed(digests)), "runs")
    n_trees, largest = runs.agg(F.count_distinct("tree"), F.coalesce(F.max("nodes"), F.lit(0))).first()

    segments, subroots, level, height = [], [], runs.select("tree", "node", "pos", "nodes", "digest"), 1
    while largest > 1:
        subroots.append(level.where("nodes = 1"))
        level, height, largest = _next_level(level.where("nodes > 1"), height, segments), height + 1, -(-largest // FAN_OUT)
    roots = level
    for finished in subroots:
        roots = roots.unionByName(finished)
    roots = stored(roots, "roots")

    level = roots.select(F.lit(TOP).alias("tree"), "node", F.col("tree").cast("long").alias("pos"), F.lit(n_trees).cast("long").alias("nodes"), "digest")
    while n_trees > 1:
        level, height, n_trees = _next_level(level, height, segments), height + 1, -(-n_trees // FAN_OUT)
    top = level.select("node.*", "digest").first()

    leaves = runs.join(roots.select("tree", F.col("digest").alias("subroot")), "tree")
    if segments:
        leaves = leaves.join(_paths_to_root(segments, top), "node", "left")
    else:
        leaves = leaves.withColumn("path", F.lit(None).cast(_PATH))
    leaves = leaves.select("leaves", "subroot", "path", F.posexplode("leaves").alias("i", "own"))
    siblings = F.when(F.col("own.alone"), F.array().cast(_PATH)).otherwise(F.array(_siblings("leaves.leaf")))
    return leaves.select(
        "own.carried.doc_id",
        "own.leaf",
        "subroot",
        F.lit(top and top.digest).cast("string").alias("root"),
        F.concat(siblings, F.coalesce("path", F.array().cast(_PATH))).alias("siblings"),
        *[F.col(f"own.carried.{name}") for name in keep],
    )


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a document's digest and its siblings on every level."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_digest(siblings: Column) -> Column:
    """SHA-256 of all digests in a proof, from the leaf's level to the root's, left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` with the number of their language's tree, their position in it and its number of leaves.

    Rows are sorted in ranges over all tasks. Only the size of each range is put in order in one place,
    so that no task holds a language.
    """
    order = [F.col("lang").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("leaf")]
    dealt = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt = dealt.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33))
    dealt = stored(dealt, "leaves")
    language = Window.partitionBy("lang")
    earlier = language.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("lang", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    parts = parts.select(
        F.col("lang").alias("language"),
        F.col("part").alias("range"),
        (F.dense_rank().over(Window.orderBy(F.col("lang").asc_nulls_first())) - 1).alias("tree"),
        (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(language).alias("n"),
    )
    same = F.col("lang").eqNullSafe(F.col("language")) & (F.col("part") == F.col("range"))
    return dealt.join(parts, same).select("tree", (F.col("at") + F.col("shift")).alias("pos"), "n", "leaf", "carried")


def _runs(leaves: DataFrame) -> DataFrame:
    """The nodes above the leaves, each with its leaves. A language's only leaf is a node itself."""
    leaf = F.struct("pos", "leaf", (F.col("n") == 1).alias("alone"), "carried")
    run = [F.array_sort(F.collect_list(leaf)).alias("leaves"), F.first("n").alias("n")]
    grouped = leaves.groupBy("tree", F.expr(f"pos div {FAN_OUT}").alias("pos")).agg(*run)
    digest = F.when(F.col("n") == 1, F.col("leaves")[0]["leaf"]).otherwise(F.sha2(F.array_join("leaves.leaf", ""), 256))
    return grouped.select("tree", _node(1), "pos", F.ceil(F.col("n") / FAN_OUT).alias("nodes"), digest.alias("digest"), "leaves")


def _node(height: int) -> Column:
    """Identity of a node over all trees."""
    return F.struct(F.col("tree").cast("int").alias("tree"), F.lit(height).alias("height"), F.col("pos").cast("long").alias("pos")).alias("node")


def _siblings(digests: str) -> Column:
    """The digests before and after the one at position i, as text."""
    return F.expr(f"struct(array_join(slice({digests}, 1, i), '') AS before, array_join(slice({digests}, i + 2, {FAN_OUT}), '') AS after)")


def _next_level(level: DataFrame, height: int, segments: list[DataFrame]) -> DataFrame:
    """The parents of the nodes of one level; the way from each node to its parent goes to ``segments``."""
    run = [F.array_sort(F.collect_list(F.struct("pos", "digest", "node"))).alias("children"), F.ceil(F.first("nodes") / FAN_OUT).alias("nodes")]
    parents = level.groupBy("tree", F.expr(f"pos div {FAN_OUT}").alias("pos")).agg(*run)
    digest = F.sha2(F.array_join("children.digest", ""), 256).alias("digest")
    parents = stored(parents.select("tree", _node(height + 1), "pos", "nodes", digest, "children"), "level")
    ways = parents.select(F.col("node").alias("up"), "children", F.posexplode("children").alias("i", "child"))
    segments.append(ways.select(F.col("child.node").alias("node"), "up", F.array(_siblings("children.digest")).cast(_PATH).alias("path")))
    return parents.drop("children")


def _paths_to_root(segments: list[DataFrame], top) -> DataFrame:
    """(node, path) with the siblings on all levels from each node up to the root."""
    seen = segments[0]
    for more in segments[1:]:
        seen = seen.unionByName(more)
    at_root = F.col("up") == F.struct(F.lit(top.tree).cast("int").alias("tree"), F.lit(top.height).alias("height"), F.lit(top.pos).cast("long").alias("pos"))
    seen, distance = stored(seen, "paths"), 1
    while distance < len(segments):
        further = seen.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("more"))
        on = seen.where(~at_root).join(further, "up").select("node", F.col("next").alias("up"), F.concat("path", "more").alias("path"))
        seen, distance = stored(on.unionByName(seen.where(at_root)), "paths"), 2 * distance
    return seen.select("node", "path")

"""Link messages through the passages they quote, and order them as conversations without quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editpulse.llm.tables import stored

_MARKS = r"^(?:[ ]?>)+"


def split_passages(messages: DataFrame) -> DataFrame:
    """``messages`` (conv_id, turn, role, text) with ``passages``: (level, body), in order.

    A line's level is the number of > signs before it. A passage is a run of lines of one level
    without an empty line. Each step passes through ``inline`` so that Spark computes it once.
    """
    lines = messages.selectExpr("conv_id", "turn", "role", "inline(array(struct(split(coalesce(text, ''), '\\n') AS lines)))")
    level = f"length(replace(regexp_extract(x, '{_MARKS}', 0), ' ', ''))"
    body = f"trim(BOTH ' \\r\\t' FROM regexp_replace(x, '{_MARKS}', ''))"
    marked = lines.selectExpr("conv_id", "turn", "role", f"inline(array(struct(transform(lines, x -> struct({level} AS level, {body} AS body)) AS lines)))")
    new = "i = 0 OR lines[i].level <> lines[i - 1].level OR (lines[i].body = '') <> (lines[i - 1].body = '')"
    starts = marked.selectExpr("conv_id", "turn", "role", "lines", f"inline(array(struct(filter(sequence(0, size(lines) - 1), i -> {new}) AS starts)))")
    run = "slice(lines, s + 1, coalesce(get(starts, k + 1), size(lines)) - s)"
    passages = f"transform(starts, (s, k) -> struct(lines[s].level AS level, array_join({run}.body, '\\n') AS body))"
    return starts.selectExpr("conv_id", "turn", "role", f"inline(array(struct({passages} AS passages)))")


def link_quotations(messages: DataFrame) -> DataFrame:
    """conv_id, turn, role, parent_turn, root_turn, depth, n_quotes and text for each message.

    ``messages`` has conv_id, turn (position in the order of sending), role and text with quotes. A
    quoted passage belongs to the latest earlier message of the same conv_id that wrote it, whatever its case
    and spacing. The message with the passage quoted at the lowest level, the latest if there are
    several, is the parent. Sorted by conv_id, root_turn, depth and turn, every message comes after
    the one it answers. ``text`` has no quotes. Messages without a quote that can be found start a
    conversation of their own, as do those with a null conv_id or turn; null texts are empty. Messages that
    repeat a conv_id and turn stay rows of their own and share the parent that their quotes lead to.
    """
    split = stored(split_passages(messages), "passages")
    digest = F.sha2(F.lower(F.regexp_replace("body", r"\s+", " ")), 256).alias("digest")
    passages = split.select("conv_id", "turn", F.inline("passages")).where("body <> ''").select("conv_id", "turn", "level", digest)
    passages = passages.where("conv_id IS NOT NULL AND turn IS NOT NULL")
    uses = passages.groupBy("conv_id", "digest", "turn").agg(
        F.bool_or(F.col("level") == 0).alias("written"), F.min(F.when(F.col("level") > 0, F.col("level"))).alias("level")
    )
    earlier = Window.partitionBy("conv_id", "digest").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    quoted = uses.withColumn("original", F.max(F.when(F.col("written"), F.col("turn"))).over(earlier)).where("level > 0 AND original IS NOT NULL")
    nearest = F.min_by("original", F.struct("level", -F.col("original"))).alias("parent_turn")
    parents = quoted.groupBy("conv_id", "turn").agg(nearest)
    placed = _depths(stored(parents, "parents"))

    own = F.expr("array_join(transform(filter(passages, p -> p.level = 0), p -> p.body), '\\n')")
    text = F.trim(F.regexp_replace(own, r"^\n+|\n+$", ""))
    n_quotes = F.expr("size(filter(passages, p -> p.level > 0 AND p.body <> ''))").cast("long")
    return (
        split.select("conv_id", "turn", "role", n_quotes.alias("n_quotes"), text.alias("text"))
        .join(placed, ["conv_id", "turn"], "left")
        .select(
            "conv_id", "turn", "role", "parent_turn", F.coalesce("root_turn", "turn").alias("root_turn"),
            F.coalesce("depth", F.lit(0)).cast("long").alias("depth"), "n_quotes", "text",
        )
    )


def _depths(parents: DataFrame) -> DataFrame:
    """``parents`` with the first message of each chain and the distance to it.

    Each round doubles how far a message sees, so long chains take few rounds. Messages that see the
    first one already are left alone.
    """
    seen = parents.select("*", F.col("parent_turn").alias("root_turn"), F.lit(1).alias("depth"), F.lit(True).alias("moved"))
    while True:
        further = seen.select("conv_id", F.col("turn").alias("root_turn"), F.col("root_turn").alias("next"), F.col("depth").alias("more"))
        joined = seen.where("moved").join(further, ["conv_id", "root_turn"], "left")
        on = joined.select(
            "conv_id", "turn", "parent_turn", F.coalesce("next", "root_turn").alias("root_turn"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("moved"),
        )
        seen = stored(on.unionByName(seen.where("NOT moved")), "depths")
        if seen.where("moved").isEmpty():
            return seen.drop("moved")

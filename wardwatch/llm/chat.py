"""Conversations out of reply trees, formatted as one text each.

Messages that answer each other form trees. The branches of a tree (its paths
from the root to a leaf) are ranked by the mean score of their messages, and
each chosen branch becomes one conversation.

A turn is written ``[INST]role[/INST]text</s>``. Inside roles and texts a
backslash escapes the character after it: other backslashes, and what would
otherwise complete a control string. So the output can be taken apart again
without loss. The loss mask covers the texts of the assistant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardwatch.session import scratch_root

LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` without any control string: ``</s>`` becomes ``<\\/s>``, ``[INST]`` becomes ``[\\INST]``."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), r"(<(?=/s>)|\[(?=/?INST\]))", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _parents(messages: DataFrame) -> DataFrame:
    """One row per message: who it answers, if that message exists, and sums for one step up."""
    ids = messages.select(F.col("tree").alias("t"), F.col("node").alias("n"))
    found = messages.join(ids, messages["tree"].eqNullSafe(F.col("t")) & (messages["parent"] == F.col("n")), "left")
    return found.select("tree", "node", F.col("n").alias("up"), F.lit(1).cast("long").alias("steps"), F.coalesce("score", F.lit(0.0)).cast("double").alias("total"))


def best_branches(messages: DataFrame, folder: str, top: int = 1) -> DataFrame:
    """``tree``, ``rank``, ``place`` and ``node`` of the ``top`` branches of every tree.

    Each self-join doubles how far up every message looks: after k joins it
    knows its ancestor 2^k steps up and the score of the messages between. Going
    through the same tables again from the chosen leaves lists their branches,
    so a branch of n messages takes about 2 log2(n) joins over bare numbers.

    Branches are ranked by mean score, then by leaf. A message whose parent is
    missing starts a tree of its own branches; messages that answer each other
    in a circle have no root and belong to no branch.
    """
    spark = messages.sparkSession
    _parents(messages).write.parquet(f"{folder}/up-0")
    levels = [spark.read.parquet(f"{folder}/up-0")]
    most = levels[0].count()
    while 1 << (len(levels) - 1) <= most and not levels[-1].where("up IS NOT NULL").isEmpty():
        # Messages that have reached their root need no further look.
        here, above = levels[-1].where("up IS NOT NULL").alias("here"), levels[-1].alias("above")
        step = here.join(above, F.col("here.tree").eqNullSafe(F.col("above.tree")) & (F.col("here.up") == F.col("above.node")), "left")
        further = step.select(
            "here.tree", "here.node", "above.up",
            (F.col("here.steps") + F.coalesce("above.steps", F.lit(0))).alias("steps"),
            (F.col("here.total") + F.coalesce("above.total", F.lit(0.0))).alias("total"),
        )
        further.unionAll(levels[-1].where("up IS NULL")).write.parquet(f"{folder}/up-{len(levels)}")
        levels.append(spark.read.parquet(f"{folder}/up-{len(levels)}"))

    answered = levels[0].where("up IS NOT NULL").select(F.col("tree").alias("t"), F.col("up").alias("u")).distinct()
    leaves = levels[-1].where("up IS NULL").join(answered, F.col("tree").eqNullSafe(F.col("t")) & (F.col("node") == F.col("u")), "left_anti")
    order = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("steps")), "node")
    branches = leaves.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("tree", "rank", (F.col("steps") - 1).alias("place"), "node")
    for k in reversed(range(len(levels) - 1)):
        up = levels[k].select(F.col("tree").alias("t"), F.col("node").alias("n"), "up")
        further = branches.join(up, F.col("tree").eqNullSafe(F.col("t")) & (F.col("node") == F.col("n")))
        both = F.array(F.struct("place", "node"), F.struct((F.col("place") - (1 << k)).alias("place"), F.col("up").alias("node")))
        branches = further.select("tree", "rank", F.explode(both).alias("at")).select("tree", "rank", "at.*").where("node IS NOT NULL")
    return branches


def format_branches(messages: DataFrame, top: int = 1) -> DataFrame:
    """One row per chosen branch: ``tree``, ``rank``, ``formatted`` and its ``loss_mask``.

    ``messages`` has tree, node, parent, role, text and score. The mask lists
    start and end (code points, end exclusive) of each assistant text as it
    stands in the output. Null roles and texts are written as empty ones; of
    messages with the same tree and node one is kept; an empty table gives an
    empty result.
    """
    spark = messages.sparkSession
    folder = scratch_root(spark, "chat")
    content = F.struct("parent", "role", "text", "score")
    messages.where("node IS NOT NULL").groupBy("tree", "node").agg(F.min(content).alias("m")).select("tree", "node", "m.*").write.parquet(f"{folder}/messages")
    messages = spark.read.parquet(f"{folder}/messages")
    branches = best_branches(messages.select("tree", "node", "parent", "score"), folder, top)

    said = messages.select(F.col("tree").alias("t"), F.col("node").alias("n"), F.coalesce("role", F.lit("")).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("said"))
    turns = branches.join(said, F.col("tree").eqNullSafe(F.col("t")) & (F.col("node") == F.col("n")))
    head = F.concat(F.lit("[INST]"), escape(F.col("role")), F.lit("[/INST]"))
    whole = F.concat("head", "said", F.lit("</s>"))
    so_far = Window.partitionBy("tree", "rank").orderBy("place")
    placed = (
        turns.withColumn("head", head)
        .withColumn("turn", whole)
        .withColumn("end", F.sum(F.length("turn")).over(so_far) - len("</s>"))
        .withColumn("span", F.when(F.col("role") == LEARNED_ROLE, F.struct((F.col("end") - F.length("said")).alias("start"), "end")))
    )
    ordered = F.sort_array(F.collect_list(F.struct("place", "turn", "span")))
    return placed.groupBy("tree", "rank").agg(ordered.alias("turns")).select(
        "tree", "rank", F.array_join("turns.turn", "").alias("formatted"), F.array_compact("turns.span").alias("loss_mask")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    turns = F.split(formatted, "</s>")
    turns = F.slice(turns, F.lit(1), F.size(turns) - 1)

    def parts(turn: Column) -> Column:
        head = F.substring_index(turn, "[/INST]", 1)
        role = F.substr(head, F.lit(len("[INST]") + 1))
        return F.struct(unescape(role).alias("role"), unescape(F.substr(turn, F.length(head) + len("[/INST]") + 1)).alias("text"))

    return F.transform(turns, parts)


def masked_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss_mask, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def as_chains(turns: DataFrame) -> DataFrame:
    """Conversations stored turn by turn, as trees in which each turn answers the one before.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by number,
    null first, then by role and text; repeated rows are turns of their own.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order).cast("long")
    numbered = turns.select(F.col("conv_id").alias("tree"), node.alias("node"), "role", "text")
    parent = F.when(F.col("node") > 1, F.col("node") - 1)
    return numbered.select("tree", "node", parent.alias("parent"), "role", "text", F.lit(0.0).alias("score"))

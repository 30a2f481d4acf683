"""Pick the best branches of reply trees and format them as chats with a loss mask.

Everything here is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelcraft.llm.staging import stage

#: A turn is written as ``[INST]role[/INST]text</s>``; these strings and ``<s>`` mean something to a model.
_CONTROL = r"(?=/?s>|/?INST\])"
_TURN = r"(?s)\[INST\](.*?)\[/INST\](.*?)</s>"


def escape(text: Column) -> Column:
    """Put a backslash into every control string, after its first character; one more where some stand there."""
    return F.regexp_replace(text, r"([<\[]\\*)" + _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape` exactly."""
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _CONTROL, "$1")


def best_branches(replies: DataFrame, tree: str, node: str, parent: str, score: str, best: int = 1) -> DataFrame:
    """The ``best`` root-to-leaf paths of each tree by total score: ``(tree, branch, rank, depth, node)``.

    A branch is named by its leaf; of equal scores the smaller leaf wins. ``depth`` counts from 1 at
    the root. A reply whose parent is null or missing is a root. Of rows with the same tree
    and node one is used; null scores count 0. Replies in a circle belong to no path.

    Self-joins double the distance each time: knowing everyone's ancestor 2^k above gives
    that 2^(k+1) above, so the longest path sets only the logarithm of the number of joins,
    and each joins only the replies whose root isn't reached yet. Chosen leaves then collect their ancestors through
    the same tables.
    """
    rows = (replies.select(F.col(tree).alias("tree"), F.col(node).alias("node"), F.col(parent).alias("up"), F.coalesce(F.col(score), F.lit(0)).cast("double").alias("score"))
            .where("tree is not null and node is not null").groupBy("tree", "node").agg(F.min(F.struct("up", "score")).alias("r")).select("tree", "node", "r.*"))
    rows = stage(rows, "replies")
    above = rows.select("tree", F.col("node").alias("up"), F.lit(True).alias("there"))
    level = stage(rows.join(above, ["tree", "up"], "left").select("tree", "node", F.when(F.col("there"), F.col("up")).alias("up"), "score", F.lit(1).alias("depth")), "jumps")
    ended, jumps = level.where("up is null"), [level.where("up is not null")]
    left = jumps[0].count()
    while left:
        last = jumps[-1]
        upper = last.union(ended).select("tree", F.col("node").alias("up"), F.col("up").alias("_up"), F.col("score").alias("_score"), F.col("depth").alias("_depth"))
        level = stage(last.join(upper, ["tree", "up"]).select(
            "tree", "node", F.col("_up").alias("up"), (F.col("score") + F.col("_score")).alias("score"), (F.col("depth") + F.col("_depth")).alias("depth")), "jumps")
        ended = ended.union(level.where("up is null"))
        jumps.append(level.where("up is not null"))
        before, left = left, jumps[-1].count()
        if left == before:  # only circles are left
            break
    leaves = ended.join(jumps[0].select("tree", F.col("up").alias("node")).distinct(), ["tree", "node"], "left_anti")
    ranked = leaves.withColumn("rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "node"))).where(F.col("rank") <= best)
    paths = ranked.select("tree", F.col("node").alias("branch"), "rank", "node", "depth")
    for k, jump in enumerate(jumps[:-1]):
        paths = stage(paths.union(paths.join(jump.select("tree", "node", "up"), ["tree", "node"]).select("tree", "branch", "rank", F.col("up").alias("node"), F.col("depth") - (1 << k))), "paths")
    return paths


def format_branches(replies: DataFrame, paths: DataFrame, tree: str, node: str, role: str, text: str, learned: str = "assistant") -> DataFrame:
    """Each path as one text: ``(tree, branch, n_turns, formatted, spans)``.

    ``spans`` is the loss mask: start (from 0) and length, in code points of ``formatted``, of
    every text whose role is ``learned``. Null roles and texts are empty.
    """
    turns = replies.select(F.col(tree).alias("tree"), F.col(node).alias("node"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")).dropDuplicates(["tree", "node"])
    head = F.concat(F.lit("[INST]"), escape(F.col("role")), F.lit("[/INST]"))
    pieces = (paths.join(turns, ["tree", "node"]).withColumn("head", head).withColumn("body", escape(F.col("text")))
              .withColumn("piece", F.concat("head", "body", F.lit("</s>"))))
    so_far = F.sum(F.length("piece")).over(Window.partitionBy("tree", "branch").orderBy("depth"))
    span = F.when(F.col("role") == learned, F.struct((so_far - F.length("piece") + F.length("head")).cast("int").alias("start"), F.length("body").alias("length")))
    whole = pieces.withColumn("span", span).groupBy("tree", "branch").agg(F.array_sort(F.collect_list(F.struct("depth", "piece", "span"))).alias("turns"))
    return whole.select(F.col("tree").alias(tree), "branch", F.size("turns").cast("long").alias("n_turns"),
                        F.array_join("turns.piece", "").alias("formatted"), F.array_compact("turns.span").alias("spans"))


def turns_of(formatted: str) -> Column:
    """Read a formatted chat back: an array of ``(role, text)``."""
    part = lambda k: F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(k)), unescape)
    return F.transform(F.arrays_zip(part(1).alias("role"), part(2).alias("text")), lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text")))


def learned_texts(formatted: str, spans: str) -> Column:
    """What stands under the loss mask, one string per span."""
    return F.transform(spans, lambda s: unescape(F.substring(F.col(formatted), s["start"] + 1, s["length"])))


def as_replies(chats: DataFrame, chat: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Linear chats as reply trees: every row answers the one before it; rows of one turn follow each other by role and text."""
    order = Window.partitionBy(chat).orderBy(turn, role, text)
    return (chats.select(chat, turn, role, text).withColumn("reply", F.row_number().over(order))
            .withColumn("answers", F.when(F.col("reply") > 1, F.col("reply") - 1)).withColumn("score", F.lit(0.0)))

"""Conversations from trees of replies, formatted for training.

A message names the message that it answers. Self-joins double the distance known to each
message's ancestors, so a few rounds reach every root; a second pass over the same tables
lists the messages of every path from a root to a reply that nobody answered. Paths are
ranked within their tree by the mean score of their messages, and each chosen one
becomes a conversation of its own.

In a conversation every turn is ``<|role|>`` role ``<|text|>`` text ``<|end|>``. Strings that
this or other chat templates use as controls get a backslash after their first character
where a text holds them; those that already have backslashes there get one more. So no text
can forge a turn, and taking one backslash away restores every text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.lineage import pin

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"

#: Control strings of common chat templates; "<|" begins all those of the form <|name|>.
CONTROLS = ("<|", "<s>", "</s>", "<bos>", "<eos>", "<pad>", "<unk>", "<start_of_turn>", "<end_of_turn>",
            "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def _inside(backslash: str) -> str:
    """Matches ``backslash`` after the first character of a control string that may hold backslashes there."""
    rests = {}
    for control in CONTROLS:
        rests.setdefault(control[0], []).append(re.escape(control[1:]))
    return "|".join(rf"(?<={re.escape(first)}){backslash}(?=\\*(?:{'|'.join(rest)}))" for first, rest in rests.items())


def escape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_inside("")), F.lit(r"\\"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_inside(r"\\")), F.lit(""))


def read_turns(conversation: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    turns = F.split(conversation, re.escape(END))
    parts = F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda turn: F.split(turn, re.escape(TEXT)))
    return F.transform(parts, lambda part: F.struct(
        unescape(F.substring(part[0], len(ROLE) + 1, 2**31 - 1)).alias("role"), unescape(part[1]).alias("text")))


def reply_paths(messages: DataFrame) -> DataFrame:
    """(tree, leaf, id, height): the messages of every path from a root to an
    unanswered reply, ``height`` steps above it. ``messages`` are (tree, id, parent),
    unique in tree and id. A message whose parent is null or missing is a root. Parents
    that form a loop have no root, so no path leads through them."""
    above = pin(messages.join(messages.select("tree", F.col("id").alias("parent")), ["tree", "parent"])
                .select("tree", "id", F.col("parent").alias("up")))
    leaves = pin(messages.join(above.select("tree", F.col("up").alias("id")), ["tree", "id"], "left_anti"))
    most, steps = above.count(), []
    while True:
        left = above.count()
        if left == 0:
            break
        if 2 ** len(steps) > most:  # no path is this long: only loops are left
            leaves = leaves.join(above, ["tree", "id"], "left_anti")
            break
        steps.append(above)
        higher = above.select("tree", F.col("id").alias("up"), F.col("up").alias("top"))
        above = pin(above.join(higher, ["tree", "up"]).select("tree", "id", F.col("top").alias("up")))

    paths = leaves.select("tree", F.col("id").alias("leaf"), "id", F.lit(0).cast("long").alias("height"))
    for k, above in enumerate(steps):
        higher = paths.join(above, ["tree", "id"]).select("tree", "leaf", F.col("up").alias("id"), (F.col("height") + 2 ** k).alias("height"))
        paths = paths.union(pin(higher))
    return paths


def format_replies(messages: DataFrame, branches: int | None = None, learn: tuple[str, ...] = ("assistant",), tree_col: str = "tree",
                   id_col: str = "id", parent_col: str = "parent", score_col: str | None = "score", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """One row per chosen path: tree, leaf (its last message), rank, score and segments.

    ``segments`` is an array of (text, learn) that joined in order give the conversation;
    ``learn`` marks the texts of the roles in ``learn``, which a model is trained to write.
    ``rank`` orders a tree's paths by ``score``, the mean of their messages' scores, from the
    highest; paths without a score come last and ties go to the smaller last id.
    ``branches`` keeps that many paths of each tree; by default all.

    A null role or text is empty. Rows without a tree or an id are left out. Rows that
    repeat a tree and id are one message, with the smallest parent, score, role and text
    among them. Other columns are ignored; an empty table gives no rows.
    """
    score = F.col(score_col).cast("double") if score_col else F.lit(None).cast("double")
    rows = messages.select(
        F.col(tree_col).alias("tree"), F.col(id_col).alias("id"), F.col(parent_col).alias("parent"), score.alias("score"),
        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text")).filter("tree is not null and id is not null")
    links = pin(rows.groupBy("tree", "id").agg(F.min("parent").alias("parent"), F.min("score").alias("score")))
    paths = pin(reply_paths(links.select("tree", "id", "parent")))
    scores = paths.join(links.select("tree", "id", "score"), ["tree", "id"]).groupBy("tree", "leaf").agg(F.avg("score").alias("score"))
    ranked = scores.withColumn("rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc_nulls_last("score"), "leaf")))
    if branches is not None:
        ranked = ranked.filter(F.col("rank") <= branches)
        paths = paths.join(ranked.select("tree", "leaf"), ["tree", "leaf"], "left_semi")

    turn = F.struct((-F.col("height")).alias("place"), "role", "text")
    told = paths.join(rows.select("tree", "id", "role", "text"), ["tree", "id"]).groupBy("tree", "leaf").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    once = F.filter("turns", lambda turn, k: (k == 0) | (turn["place"] != F.get("turns", k - 1)["place"]))

    def segment(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learn"))

    no = F.lit(False)
    segments = F.flatten(F.transform(once, lambda turn: F.array(
        segment(F.concat(F.lit(ROLE), escape(turn["role"]), F.lit(TEXT)), no),
        segment(escape(turn["text"]), turn["role"].isin(*learn)), segment(F.lit(END), no))))
    return told.join(ranked, ["tree", "leaf"]).select(
        F.col("tree").alias(tree_col), "leaf", "rank", "score", segments.alias("segments"))

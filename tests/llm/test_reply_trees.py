"""Paths of reply trees, their ranks and the template's escapes."""

import random

from pyspark.sql import functions as F

from almoner.llm import reply_trees

SCHEMA = "tree long, id long, parent long, score double, role string, text string, leaf string, turns int"


def _told(row):
    return [(s.text, s.learn) for s in row.segments[1::3]]


def test_every_path_becomes_a_ranked_conversation(spark):
    # Made-up chat turns: a tree with three ends, a chain, a reply to a deleted message, a loop, and rows without ids.
    rows = [(1, 1, None, None, "user", "ask"), (1, 2, 1, 0.2, "assistant", "poor"), (1, 3, 1, 0.9, "assistant", "good"),
            (1, 4, 3, 0.1, "user", "thanks"), (1, 5, 3, 0.7, None, None), (1, 5, 3, 0.7, None, None),
            (2, 9, 8, None, "assistant", ""), (3, 1, 2, 1.0, "user", "loop"), (3, 2, 1, 1.0, "user", "loop"), (3, 3, 2, 1.0, "user", "below a loop"),
            (None, 1, None, 1.0, "user", "x"), (4, None, None, 1.0, "user", "x")]
    rows += [(5, k, k - 1, 0.0, "user", str(k)) for k in range(70)]
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    found = {(r.tree, r.leaf): r for r in reply_trees.format_replies(table).collect()}
    assert {k: r.rank for k, r in found.items()} == {(1, 5): 1, (1, 4): 2, (1, 2): 3, (2, 9): 1, (5, 69): 1}
    assert _told(found[1, 5]) == [("ask", False), ("good", True), ("", False)]
    assert _told(found[1, 2]) == [("ask", False), ("poor", True)] and found[1, 2].score == 0.2
    assert _told(found[5, 69]) == [(str(k), False) for k in range(70)]
    best = reply_trees.format_replies(table, branches=1, learn=("user",)).filter("tree = 1").collect()
    assert [r.leaf for r in best] == [5] and _told(best[0])[0] == ("ask", True)
    assert reply_trees.format_replies(table.limit(0)).count() == 0


def test_escaped_texts_come_back(spark):
    pick = random.Random(4)
    pieces = [*reply_trees.CONTROLS, "<", "\\", "|", "[", "/s>", "INST]", "end|>", "text|>", "a", "\n", "$1", reply_trees.END, reply_trees.TEXT]
    texts = ["".join(pick.choice(pieces) for _ in range(pick.randrange(12))) for _ in range(3000)]
    escaped = reply_trees.escape(F.col("text"))
    whole = F.concat(F.lit(reply_trees.ROLE), escaped, F.lit(reply_trees.TEXT), escaped, F.lit(reply_trees.END))
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", escaped.alias("escaped"), reply_trees.read_turns(F.concat(whole, whole)).alias("turns")).collect()
    for r in rows:
        assert [tuple(t) for t in r.turns] == [(r.text, r.text)] * 2
        assert not any(control in r.escaped for control in reply_trees.CONTROLS)

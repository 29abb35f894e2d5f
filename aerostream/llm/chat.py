"""Format conversations for training: reply trees, branch choice, and a reversible template.

A conversation is a tree of messages.  Pointer jumping (each message asks its
ancestor for that one's ancestor) gives every message its depth and the score
of its branch in log2(depth) self-joins.  The best leaves of each tree are
chosen, their ancestors looked up, and each path becomes one text.

A turn is written as ``<|role|>``, a line feed, the text and ``</s>`` with a line
feed.  In roles and texts a backslash is doubled, and one is put into every
control string, so the turns can be read back exactly.  ``loss`` lists where the
assistant's texts lie, in characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostream.llm.tables import stored

END = "</s>\n"
#: Control strings of common chat templates start with one of these pairs of parts; the backslash goes between them.
CONTROL = r"([<\[|])(?=[|>]|/?s>|/?INST\]|</?SYS>>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def chosen_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the best paths from root to leaf: ``tree, path, depth, role, text``.

    ``messages`` has ``tree, node, parent, role, text, score``.  A message whose
    parent is null or missing is a root.  Paths are ranked by the sum of their
    scores (null: 0), then by depth, then by the smaller leaf.  Messages in a
    circle have no root and are left out.  Messages whose tree is null are one
    tree.
    """
    messages = messages.withColumn("tree", F.struct("tree"))  # equal in joins even where the value is null
    nodes = stored(messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score")))
    known = nodes.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    step = nodes.join(known, ["tree", "parent"], "left").select(
        "tree", "node", F.when(F.col("known"), F.col("parent")).alias("up"), F.lit(1).alias("depth"), "score")
    size = nodes.count()
    reach = 1
    while True:
        step = stored(step)
        rising = step.where("up IS NOT NULL")  # messages that have reached their root are not joined again
        if rising.isEmpty() or reach > size:
            break
        above = step.select("tree", F.col("node").alias("up"), F.col("up").alias("_up"), F.col("depth").alias("_depth"), F.col("score").alias("_score"))
        step = step.where("up IS NULL").unionByName(rising.join(above, ["tree", "up"]).select(
            "tree", "node", F.col("_up").alias("up"), (F.col("depth") + F.col("_depth")).alias("depth"),
            (F.col("score") + F.col("_score")).alias("score")))
        reach *= 2
    leaves = step.where("up IS NULL").join(nodes.select("tree", F.col("parent").alias("node")), ["tree", "node"], "left_anti")
    best = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("depth"), "node")
    path = leaves.withColumn("path", F.row_number().over(best)).where(F.col("path") <= branches)

    # Upwards again: a path of depth d is found in log2(d) steps, each doubling the messages known of it.
    links = nodes.join(known, ["tree", "parent"]).select("tree", "node", F.col("parent").alias("up"))
    on_path = path.select("tree", "path", "node", F.col("depth").cast("long").alias("depth"))
    jump = 1
    deepest = path.agg(F.max("depth")).first()[0] or 0
    while jump < deepest:
        links = stored(links)
        above = on_path.join(links, ["tree", "node"]).select("tree", "path", F.col("up").alias("node"), (F.col("depth") - jump).alias("depth"))
        on_path = stored(on_path.union(above))
        far = links.select("tree", F.col("node").alias("up"), F.col("up").alias("_up"))
        links = links.join(far, ["tree", "up"]).select("tree", "node", F.col("_up").alias("up"))
        jump *= 2
    return on_path.join(messages.select("tree", "node", "role", "text"), ["tree", "node"]).select("tree.tree", "path", "depth", "role", "text")


def format_paths(paths: DataFrame) -> DataFrame:
    """One text per path: ``tree, path, formatted, loss``; ``loss`` has ``start`` and ``length`` of each assistant text."""
    turn = F.struct("depth", F.coalesce(escaped(F.col("role")), F.lit("")).alias("role"), F.coalesce(escaped(F.col("text")), F.lit("")).alias("text"))
    turns = paths.groupBy("tree", "path").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    head = lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"))
    texts = F.transform("turns", lambda t: F.concat(head(t), t["text"], F.lit(END)))
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,length:long>>").alias("loss"))
    span = lambda a, t: F.struct((a["at"] + F.char_length(head(t))).alias("start"), F.char_length(t["text"]).cast("long").alias("length"))
    merge = lambda a, t: F.struct(
        (a["at"] + F.char_length(head(t)) + F.char_length(t["text"]) + len(END)).alias("at"),
        F.when(t["role"] == "assistant", F.concat(a["loss"], F.array(span(a, t)))).otherwise(a["loss"]).alias("loss"))
    return turns.select("tree", "path", F.array_join(texts, "").alias("formatted"), F.aggregate("turns", begin, merge)["loss"].alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of every turn in a formatted text."""
    parts = F.filter(F.split(formatted, END), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescaped(F.substring_index(F.substring(p, 3, 2**31 - 1), "|>\n", 1)).alias("role"),
        unescaped(F.substring(p, F.instr(p, "|>\n") + 3, F.lit(2**31 - 1))).alias("text")))


def as_threads(conversations: DataFrame) -> DataFrame:
    """Rows of ``conv_id, turn, role, text`` as reply trees in which each turn answers the one before.

    Null turns come first; turns that are equal go by role and text, repeated rows included.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    rows = conversations.select(F.col("conv_id").alias("tree"), place.cast("long").alias("node"), "role", "text")
    return rows.withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1)).withColumn("score", F.lit(1.0))


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and describe what can be read back from the texts.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``;
    the first digest covers role, line feed, text, line feed of each turn, the
    second all text under the loss mask.  Null roles and texts count as empty.
    """
    done = format_paths(chosen_paths(stored(as_threads(conversations))))
    turns = read_turns(F.col("formatted"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    masked = F.array_join(F.transform("loss", lambda m: unescaped(F.substring(F.col("formatted"), (m["start"] + 1).cast("int"), m["length"].cast("int")))), "")
    return done.withColumn("turns", turns).withColumn("masked", masked).select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("masked").cast("long").alias("loss_chars"), F.sha2("masked", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))

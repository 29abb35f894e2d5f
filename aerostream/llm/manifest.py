"""A Merkle manifest of a dataset: one digest for all records, and for each record the proof that it belongs.

The records of a group, in order, are the leaves of a tree in which every
``FAN`` consecutive nodes have one parent; the groups' roots are the leaves of a
last tree of the same kind.  A record's place in its group, written in base
``FAN``, is its path.  Blocks of ``FAN ** DIGITS`` leaves are rolled up together:
one after the other the digits leave the grouping key, and what remains nests the
nodes below.  A block is one row of bounded size, so its proofs are unfolded from
the row itself.  Only the rows that stand for whole blocks meet those above them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostream.llm.places import placed
from aerostream.llm.tables import stored

FAN = 16
DIGITS = 3
BLOCK = FAN ** DIGITS
NO_STEPS = "CAST(array() AS array<struct<left: string, right: string>>)"


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of texts written one after the other."""
    return F.sha2(F.concat(*parts), 256)


def record_digest(*values: Column) -> Column:
    """Digest of a record: each value as its length in bytes, a colon and the value; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of a proof."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _blocks(nodes: DataFrame) -> DataFrame:
    """Roll nodes ``tree, place, members, hash, value`` up to one row per block: ``tree, block, members, hash, below``."""
    digit = lambda i: F.floor(F.col("place") / FAN ** i) % FAN
    rows = nodes.select("tree", "members", F.floor(F.col("place") / BLOCK).alias("block"), *[digit(i).alias(f"d{i}") for i in range(DIGITS)],
                        F.col("hash"), F.col("value").alias("below"))
    rows = rows.repartition("tree", "block")  # serves all of the groupings below
    for i in range(DIGITS):
        key = ["tree", "members", "block", *[f"d{j}" for j in range(i + 1, DIGITS)]]
        rows = rows.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct(f"d{i}", "hash", "below"))).alias("below"))
        # A node that is alone on its level is the root already.
        above = F.when(F.col("members") > FAN ** i, F.sha2(F.array_join("below.hash", ""), 256)).otherwise(F.col("below")[0]["hash"])
        rows = rows.withColumn("hash", above)
    return rows


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of all levels of the trees, lowest first; in the last, each tree is a single block."""
    levels = []
    while True:
        levels.append(stored(_blocks(nodes)))
        if levels[-1].where(F.col("members") > BLOCK).isEmpty():
            return levels
        nodes = levels[-1].select("tree", F.col("block").alias("place"), F.ceil(F.col("members") / BLOCK).alias("members"), "hash",
                                  F.lit(None).cast("int").alias("value"))


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves' ``tree, place, value, hash, proof`` and the other columns of ``above``, which has each tree's ``proof``."""
    above = above.withColumn("block", F.lit(0).cast("long"))
    carried = [c for c in above.columns if c not in ("tree", "block", "proof")]
    for blocks in reversed(levels):
        rows = blocks.select("tree", "block", "members", "below").join(above, ["tree", "block"])
        rows = rows.withColumnRenamed("block", "place")
        for i in reversed(range(DIGITS)):
            hashes = F.col("below.hash")
            step = F.struct(F.array_join(F.slice(hashes, F.lit(1), F.col("at")), "").alias("left"),
                            F.array_join(F.slice(hashes, F.col("at") + 2, F.lit(FAN)), "").alias("right"))
            rows = rows.select("tree", "place", "members", "proof", "below", *carried, F.posexplode("below").alias("at", "node")).select(
                "tree", "members", (F.col("place") * FAN + F.col("at")).alias("place"), *carried, F.col("node.hash").alias("hash"),
                F.when(F.col("members") > FAN ** i, F.concat(F.array(step), "proof")).otherwise(F.col("proof")).alias("proof"),
                F.col("node.below").alias("below"))
        above = rows.select("tree", F.col("place").alias("block"), "proof", *carried, "hash", "below")
        if blocks is not levels[0]:
            above = above.drop("hash", "below")
    return above.withColumnsRenamed({"block": "place", "below": "value"})


def manifest(records: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """All records with ``subroot`` (their group's root), ``root`` and ``proof``.

    ``leaf`` names the column with each record's digest, see :func:`record_digest`;
    every column of ``records`` is kept and travels through the blocks, so pass
    few and small ones.  Groups follow each other by the bytes of their names,
    null first; records of a group by ``order``, null first, then by leaf.  A proof lists the siblings
    on each level, lowest first, as joined digests to the ``left`` and ``right``; :func:`folded` leads from a leaf to the
    root.  Repeated rows are leaves of their own.  No rows give no rows.
    """
    name = F.col(group).cast("string")
    leaves = records.select(F.when(name.isNull(), "").otherwise(F.concat(F.lit("="), name)).alias("tree"), F.col(order).alias("key"),
                            F.col(leaf).alias("hash"), F.struct(*records.columns).alias("value"))
    levels = _climb(placed(leaves, "tree", ["key", "hash"]).drop("key"))
    groups = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("value"), "hash")
    top = _climb(placed(groups, "tree", ["value"]))
    roots = top[-1].select("tree", F.col("hash").alias("root"), F.expr(NO_STEPS).alias("proof"))
    subroots = stored(_descend(top, roots)).select(F.col("value").alias("tree"), F.col("hash").alias("subroot"), "root", "proof")
    return _descend(levels, subroots).select("value.*", "subroot", "root", "proof")

"""Mix documents of several sources to target weights by weighted fair queueing.

Every source queues its documents in a seeded order, up to ``max_epochs``
times over.  A copy's virtual finish time is the number of words its source
has sent by then, divided by the source's target.  All copies of all sources
are taken in the order of that time until the word budget (the size of the
whole input) is reached, so each source comes near its target.

Running sums never gather a source or the corpus in one task: rows are dealt
into about sqrt(n) ranges of the order, the ranges are summed, and only the
sums and the rows inside one range are sorted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostream.llm.tables import packed, stored, table

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Each source's share of all words, in proportion to its weight but at most ``max_epochs`` times its size.

    ``sizes`` has one row per source (``source``, ``source_size``).  Sources in
    code point order, null last, take the weights in turn.  What a full source
    leaves goes to the others by weight: with sources sorted by the level at
    which they fill up, the first k are full exactly if the level that the
    rest would share is not below theirs.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = F.col("source_size") * max_epochs
    ranked = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
              .withColumn("fills_at", cap / F.col("weight")))
    up_to = Window.orderBy("fills_at", "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(up_to), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(up_to), F.lit(0.0))
    # The level rises while sources fill up; the first source that stays open shows the final one.
    level = ranked.withColumn("level", left / open_weight)
    still_open = F.when(F.col("fills_at") >= F.col("level"), F.struct(-F.col("fills_at"), F.col("level").alias("level")))
    final = F.max(still_open).over(everything)["level"]
    return level.select("source", "source_size", F.least(cap.cast("double"), F.col("weight") * final).alias("target"))


def running_sum(rows: DataFrame, group: list[str], position: Column, order: list[str], value: str, ranges: int,
                name: str) -> DataFrame:
    """Add the sum of ``value`` over all rows of the group up to this one.

    ``position`` numbers the ranges from 0; it must not fall along ``order``.
    Rows that agree in ``order`` get the same sum, so reruns agree too.
    """
    rows = rows.withColumn("_range", position)
    ahead = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = (rows.groupBy(*group, "_range").agg(F.sum(value).alias("_sum"))
            .withColumn("_before", F.coalesce(F.sum("_sum").over(ahead), F.lit(0))).drop("_sum"))
    inside = F.sum(value).over(Window.partitionBy(*group, "_range").orderBy(*order))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in [*group, "_range"]]
    joined = rows.withColumn("_inside", inside).alias("r").join(sums.alias("s"), same)
    return joined.select("r.*", (F.col("_inside") + F.col("_before")).alias(name)).drop("_range", "_inside")


def mix(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
        seed: int = 17) -> DataFrame:
    """One row per document: ``doc_id, source, size, source_size, target, copies, taken``.

    ``documents`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  Null or empty text has size 0 and is never taken.  A null source
    is a source of its own.  Repeated rows are documents of their own.  No rows
    give no rows.
    """
    sized = documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                             F.xxhash64(F.lit(seed), "doc_id", "text").alias("_order"))
    sized = stored(sized)
    per_source = stored(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs))
    n, total = sized.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = int(n ** 0.5) + 1
    by_hash = F.floor((F.col("_order") / 2.0**64 + 0.5) * ranges)
    queued = running_sum(sized, ["source"], by_hash, ["_order", "doc_id", "size"], "size", ranges, "_sent")
    # Sources are few beside documents; adaptive execution broadcasts them if they are small.
    queued = queued.alias("q").join(per_source.alias("p"), F.col("q.source").eqNullSafe(F.col("p.source")), "left")
    queued = stored(queued.select("q.*", "source_size", "target"))

    finish = (F.col("_sent") + F.col("epoch") * F.col("source_size")) / F.col("target")
    copies = (queued.where("size > 0 AND target > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
              .select("size", finish.alias("finish")))
    # The times run to max_epochs * size / target; those that matter end near 1.
    slice_ = F.least(F.floor(F.col("finish") * ranges), F.lit(2 * ranges))
    slices = copies.groupBy(slice_.alias("slice")).agg(F.sum("size").alias("words"))
    reached = slices.withColumn("sent", F.sum("words").over(Window.orderBy("slice")))
    border = reached.where(F.col("sent") > total).agg(F.min("slice"), F.min_by(F.col("sent") - F.col("words"), "slice")).first()
    cutoff = float("inf")
    if border[0] is not None:
        in_slice = copies.where(slice_ == border[0]).groupBy("finish").agg(F.sum("size").alias("size"))
        sent = F.sum("size").over(Window.orderBy("finish")) + border[1]
        last = in_slice.withColumn("sent", sent).where(F.col("sent") <= total).agg(F.max("finish")).first()[0]
        cutoff = last if last is not None else border[0] / ranges
        strictly = last is None
    else:
        strictly = False
    epochs = F.sequence(F.lit(0), F.lit(max_epochs - 1))
    taken_at = lambda e: (F.col("_sent") + e * F.col("source_size")) / F.col("target")
    within = (lambda e: taken_at(e) < cutoff) if strictly else (lambda e: taken_at(e) <= cutoff)
    count = F.when((F.col("size") > 0) & (F.col("target") > 0), F.size(F.filter(epochs, within))).otherwise(0)
    return (queued.withColumn("copies", count)
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken"), "_order"))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents of the mix with all their columns, each as often as the mix takes it from its source."""
    plan = mix(documents, **options).where("copies > 0").select("doc_id", "source", "_order", "copies").distinct().alias("plan")
    seed = options.get("seed", 17)
    keyed = packed(documents, doc_id=F.col("doc_id"), source=F.col("source"), _order=F.xxhash64(F.lit(seed), "doc_id", "text")).alias("all")
    same = [F.col(f"all.{c}").eqNullSafe(F.col(f"plan.{c}")) for c in ("_order", "doc_id", "source")]
    return keyed.join(plan, same).select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mix_by_source_weight(spark: SparkSession, folder: str) -> DataFrame:
    """How often the training mix takes each document, and its source's size and target in words."""
    return mix(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")

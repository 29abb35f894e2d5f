"""Group documents that share most of their word shingles: an exact Jaccard join.

Sets are joined through a matrix of tokens and groups.

1. One pass counts all shingles in a table of fixed size, which tells frequent
   shingles from rare ones.  Texts with equal sets become one set.
2. Two sets can only be similar if they share one of the first
   ``size - ceil(threshold * size) + 1`` shingles of each, in an order that puts
   frequent ones last.  These are the tokens; those of a single set drop out.
3. Every set is compared with a few others that share most of its tokens.  Those
   that are similar form the first groups.
4. Groups are divided into parts of similar set sizes.  The matrix holds each
   token once per part, so a part of many near copies is one entry.  A set asks
   the parts of other groups that hold its tokens.  The number of its tokens in
   the part's union bounds the overlap with any member; only parts that could reach
   the threshold are opened.

To compare, the texts of a part and of the sets that ask it meet in one task,
which counts the common shingles of whole sets and returns links alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostream.llm.components import components
from aerostream.llm.tables import hash_bits, packed, stored, table
from aerostream.llm.words import SPACED, run_hashes, shingles, words

SHINGLE = 5
PERCENT = 75
COUNTERS = 1 << 18
LEADERS = 8
#: Hundredths of a set's shingles that it should share with one it meets first.
ENOUGH = 5
#: Smaller sets look for these with all of their tokens.
WHOLE = 256
#: About so many sets make a part of a group, and so many at most ask it in one task.
PART = 32
ASKING = 256


def _sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, limits of the rows and sorted distinct shingles of each row, for some rows at a time."""
    for part in words(texts, SPACED):
        sizes = np.diff(part.limits)
        runs = np.where(sizes >= SHINGLE, sizes - SHINGLE + 1, sizes > 0)
        row = np.repeat(np.arange(len(sizes)), runs)
        at = np.arange(len(row)) - np.repeat(np.cumsum(runs) - runs, runs) + part.limits[row]
        tokens = np.zeros(len(row), np.uint64)
        long = sizes[row] >= SHINGLE
        tokens[long] = shingles(part.hashes, SHINGLE)[at[long]]
        tokens[~long] = run_hashes(part.hashes, at[~long], part.limits[row[~long] + 1])
        order = np.lexsort((tokens, row))
        row, tokens = row[order], tokens[order]
        first = np.ones(len(row), bool)
        first[1:] = (row[1:] != row[:-1]) | (tokens[1:] != tokens[:-1])
        row, tokens = row[first], tokens[first]
        yield part.first_row, np.searchsorted(row, np.arange(len(sizes) + 1)), tokens


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for _, _, tokens in _sets(batch["text"]):
            counts += np.bincount((tokens & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
    used = np.flatnonzero(counts)
    yield pa.record_batch({"counter": used, "n": counts[used]})


def _frequency_classes(texts: DataFrame) -> np.ndarray:
    """For each counter 0 if its shingles are rare, else higher with their number.

    Every counter holds about the same number of rare shingles; what stands
    well above that comes from frequent ones.
    """
    rows = texts.select("text").mapInArrow(_count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    counts = np.zeros(COUNTERS)
    counts[rows["counter"].astype(int)] = rows["n"]
    usual = np.median(counts)
    above = np.maximum(0, counts - usual - 4 * np.sqrt(usual) - 8)
    return np.ceil(np.log2(above + 1)).astype(np.uint8)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and identity of each text's set."""
    for batch in batches:
        for row, limits, tokens in _sets(batch["text"]):
            n = len(limits) - 1
            yield pa.record_batch({"doc_id": batch["doc_id"].slice(row, n), "text_hash": batch["text_hash"].slice(row, n), "n_shingles": np.diff(limits),
                                   "set_id": run_hashes(tokens, limits[:-1], limits[1:]).view(np.int64)})


def _first_tokens(classes):
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, limits, tokens in _sets(batch["text"]):
                sizes = np.diff(limits)
                of = np.repeat(np.arange(len(sizes)), sizes)
                order = np.lexsort((tokens, classes.value[(tokens & np.uint64(COUNTERS - 1)).astype(np.int64)], of))
                wanted = np.where(sizes > 0, sizes + (-PERCENT * sizes // 100) + 1, 0)
                kept = order[np.arange(len(order)) - limits[of] < wanted[of]]
                prefix = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(wanted)]), pa.int32()),
                                                  pa.array(tokens[kept].view(np.int64)))
                yield pa.record_batch({"set_id": run_hashes(tokens, limits[:-1], limits[1:]).view(np.int64), "prefix": prefix})
    return first


def _reachable(shared: Column, n: Column, m: Column) -> Column:
    """Whether sets of sizes n and m that share so many first tokens can reach the threshold.

    A common shingle that is not among the first tokens of both comes after the
    last of them in one set, where at most ``ceil(threshold * size) - 1`` are left.
    """
    left = F.ceil(F.greatest(n, m) * PERCENT / 100) - 1
    return (shared + left) * (100 + PERCENT) >= (n + m) * PERCENT


def _group_reachable(shared: Column, n: Column, least: Column, most: Column) -> Column:
    """Whether a set of size n can reach the threshold with any member of a group, whose sizes lie between least and most.

    Without rounding, the bound is weakest for the smallest or the largest member.
    """
    return F.greatest(*[(shared * 100 + F.greatest(n, m) * PERCENT) * (100 + PERCENT) - (n + m) * PERCENT * 100 for m in (least, most)]) >= 0


def _chosen(wanted):
    """The rows whose text may be wanted."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch["text_hash"].to_numpy() & (8 * len(wanted.value) - 1)
            yield batch.filter(pa.array((wanted.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1))
    return choose


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between asking sets and members; the members of a part come before the sets that ask it."""
    part, members, limits = None, np.zeros(0, np.uint64), []
    for batch in batches:
        keys = list(zip(batch["part"].to_pylist(), batch["share"].to_pylist(), strict=True))
        asks, ids = batch["asks"].to_pylist(), batch["set_id"].to_pylist()
        links = []
        for first, edges, tokens in _sets(batch["text"]):
            for i, (start, end) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True), first):
                if keys[i] != part:
                    part, held, names, members = keys[i], [], [], None
                own = tokens[start:end]
                if not asks[i]:
                    held.append(own)
                    names.append(ids[i])
                    continue
                if members is None:
                    members, limits = np.concatenate(held), np.cumsum([0, *map(len, held)])
                common = np.add.reduceat(own[np.minimum(np.searchsorted(own, members), len(own) - 1)] == members, limits[:-1], dtype=np.int64)
                union = len(own) + np.diff(limits) - common
                links += [(ids[i], names[k]) for k in np.flatnonzero(100 * common >= PERCENT * union)]
        yield pa.record_batch({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _linked(asks: DataFrame, members: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a, b`` between the sets ``set_id`` of ``asks`` and those of ``members`` with the same ``part``.

    A part has few members.  Many sets that ask one part are shared
    out to several tasks.
    """
    shares = asks.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / ASKING).alias("shares"))
    asking = asks.join(shares, "part").select("part", F.pmod(F.xxhash64("set_id"), "shares").alias("share"), "set_id", F.lit(True).alias("asks"))
    asked = members.join(shares, "part").select("part", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), "set_id",
                                                F.lit(False).alias("asks"))
    rows = stored(asking.union(asked).join(sets.select("set_id", "text_hash"), "set_id"))
    wanted = rows.select("text_hash").distinct()
    # A place for each text in eight, up to a bitmap of 64 MB; beyond that more texts are shuffled than needed.
    bits = min(29, max(20, (8 * wanted.count()).bit_length()))
    filter_ = texts.sparkSession.sparkContext.broadcast(hash_bits(wanted, bits))
    chosen = (texts.select("text_hash", "text").mapInArrow(_chosen(filter_), "text_hash long, text string")
              .groupBy("text_hash").agg(F.first("text").alias("text")))
    met = rows.join(chosen, "text_hash").select("part", "share", "asks", "set_id", "text")
    return met.repartition("part", "share").sortWithinPartitions("part", "share", "asks").mapInArrow(_compare, "a long, b long")


def _links(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``a, b`` between different sets that connect all sets which similar pairs connect."""
    context = texts.sparkSession.sparkContext
    classes = context.broadcast(_frequency_classes(texts))
    described = texts.select("text").mapInArrow(_first_tokens(classes), "set_id long, prefix array<long>")
    distinct = described.groupBy("set_id").agg(F.first("prefix").alias("prefix"))
    holders = Window.partitionBy("token")
    held = stored(distinct.select(F.explode("prefix").alias("token"), "set_id")
                  .withColumns({"low": F.min("set_id").over(holders), "high": F.max("set_id").over(holders)})
                  .where("low < high").select("token", "set_id"))
    sizes = sets.select("set_id", "n")

    # In each of several random orders, a set meets the first holder of most of its tokens.  This only
    # finds the first groups, so of large sets a part of the tokens will do.
    some = held.join(sizes, "set_id").withColumn("all", F.col("n") < WHOLE).where("all OR token & 7 = 0")
    ranks = [F.min(F.struct(F.xxhash64("set_id", F.lit(i)).alias("rank"), "set_id")).alias(f"lead{i}") for i in range(LEADERS)]
    leaders = some.groupBy("token").agg(*ranks).select("token", F.posexplode(F.array(*[f"lead{i}.set_id" for i in range(LEADERS)])).alias("order", "b"))
    met = (some.join(leaders, "token").where("set_id <> b").groupBy("set_id", "n", "all", "order", "b").count()
           .groupBy("set_id", "n", "all", "order").agg(F.max(F.struct("count", "b")).alias("most"))
           .where(F.col("most.count") * F.when(F.col("all"), 1).otherwise(8) * 100 >= F.col("n") * ENOUGH).select("set_id", F.col("most.b").alias("part")).distinct())
    met = stored(met)
    links = stored(_linked(met, met.select("part", F.col("part").alias("set_id")).distinct(), sets, texts))

    group = components(links).select(F.col("node").alias("set_id"), F.col("component").alias("grp"))
    members = (held.select("set_id").distinct().join(sizes, "set_id").join(group, "set_id", "left")
               .select("set_id", "n", F.coalesce("grp", "set_id").alias("grp"), F.floor(F.log2("n") * 8).alias("scale")))
    parts = members.groupBy("grp", "scale").agg(F.ceil(F.count(F.lit(1)) / PART).alias("parts"))
    members = members.join(parts, ["grp", "scale"]).withColumn("part", F.xxhash64("grp", "scale", F.pmod(F.xxhash64("set_id"), "parts")))
    members = members.select("set_id", "n", "grp", "part")
    members = stored(members.join(members.groupBy("grp").agg(F.count(F.lit(1)).alias("members")), "grp"))
    ranges = members.groupBy("part", "grp").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    matrix = stored(held.join(members, "set_id"))
    entries = matrix.groupBy("token", "part", F.col("grp").alias("g_grp"), F.col("members").alias("g_members")).agg(F.lit(1).alias("one")).drop("one")
    # Of two groups, the one with fewer members asks.
    asks = F.struct("members", "grp") < F.struct("g_members", "g_grp")
    counted = (matrix.drop("part").join(entries, "token").where(asks).groupBy("set_id", "n", "part").agg(F.count(F.lit(1)).alias("shared"))
               .join(ranges, "part").where((F.col("n") * 100 >= F.col("least") * PERCENT) & (F.col("most") * 100 >= F.col("n") * PERCENT)))
    may_link = F.when(F.col("least") == F.col("most"), _reachable(F.col("shared"), F.col("n"), F.col("least"))).otherwise(
        _group_reachable(F.col("shared"), F.col("n"), F.col("least"), F.col("most")))
    opened = stored(counted.where(may_link).select("part", "set_id"))
    return links.union(_linked(opened, members.select("part", "set_id"), sets, texts))


def _grouped(documents: DataFrame) -> DataFrame:
    """The answer of ``similar_documents`` with ``text_hash`` and ``grp``, which is null for texts without shingles."""
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    described = stored(texts.mapInArrow(_describe, f"doc_id {id_type}, text_hash long, n_shingles long, set_id long"))
    sets = stored(described.where("n_shingles > 0").groupBy("set_id").agg(F.first("n_shingles").alias("n"), F.min("text_hash").alias("text_hash")))
    linked = components(_links(texts, sets)).withColumnRenamed("node", "set_id")
    placed = described.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    placed = placed.join(linked, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    first = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    by_set = placed.join(first, "component").select("set_id", F.col("component").alias("grp"), "component_id")
    worded = F.col("n_shingles") > 0
    return described.join(by_set, "set_id", "left").select(
        "doc_id", "text_hash", "n_shingles", F.when(worded, F.col("grp")).alias("grp"),
        F.when(worded, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def similar_documents(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest ``doc_id`` that links lead to; documents
    link when their sets of ``SHINGLE``-word shingles have a Jaccard similarity
    of ``PERCENT`` hundredths or more.  A text with fewer words is one shingle.
    Null texts and texts without words have no shingles and link with nothing.
    Repeated rows stay, each with the same answer.
    """
    return _grouped(documents).select("doc_id", "n_shingles", "component_id")


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """One document of each group of similar texts, with all its columns: the one with the smallest ``doc_id``.

    Of several texts with this id, the one with the smallest hash stays, and of
    rows that repeat both a single one.  Texts without words all stay.
    """
    key = F.struct("doc_id", "text_hash")
    alone = F.when(F.col("grp").isNull(), key)
    kept = (_grouped(documents).groupBy("grp", alone.alias("alone"))
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), key.alias("key"))).alias("least"))
            .select(F.col("least.key").alias("key"), F.col("grp").isNotNull().alias("worded")))
    rows = packed(documents, key=F.struct("doc_id", F.xxhash64("text").alias("text_hash"))).join(kept, "key")
    rows = rows.withColumn("number", F.when(~F.col("worded"), F.monotonically_increasing_id()))
    return rows.groupBy("key", "number").agg(F.min_by("row", F.xxhash64("row")).alias("row")).select("row.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_documents(table(spark, folder, "documents"))

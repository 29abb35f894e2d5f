"""Small shared steps: reading tables, stable work copies, fixed-size filters."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostream.session import checkpoint_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed(rows: DataFrame, **keys: Column) -> DataFrame:
    """Every row as one value ``row`` beside the given keys, so that no column of the rows can clash with a helper's.

    ``select("row.*")`` unpacks them.
    """
    return rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), *[key.alias(name) for name, key in keys.items()])


def stored(df: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder, so later steps and retries reread them."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def hash_bits(hashes: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of ``2**bits`` places, eight to a byte, with the places of all hashes set.

    ``hashes`` has one long column.
    """
    (name,) = hashes.columns
    place = F.col(name).bitwiseAND((1 << bits) - 1)
    bucket = F.shiftright(place, 15)
    maps = hashes.groupBy(bucket.alias("bucket")).agg(
        F.expr(f"bitmap_construct_agg({name} & 32767)").alias("bits")).collect()  # at most 2**(bits - 15) rows of 4 KB
    full = np.zeros((1 << (bits - 15), 4096), np.uint8)
    for row in maps:
        full[row.bucket] = np.frombuffer(row.bits, np.uint8)
    return full.ravel()


def hash_filter(hashes: DataFrame, bits: int = 22) -> np.ndarray:
    """Like :func:`hash_bits`, with a byte for each place, which is quicker to ask.

    The filter has the same size for any number of hashes; when it fills up it
    lets more rows pass, never fewer.
    """
    return np.unpackbits(hash_bits(hashes, bits), bitorder="little").view(bool)


def passes(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which unsigned hashes may be among those of the filter."""
    return found[(hashes & np.uint64(len(found) - 1)).astype(np.int64)]

"""Cut a table into shards of bounded size by extendible hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import checkpointed

HASH_BITS = 63
KEY_BITS = 31
STEP_BITS = 12


def _prefix(bits: int | Column) -> Column:
    """The first ``bits`` bits of a row's hash."""
    return F.expr("hash").bitwiseAND(F.lit((1 << HASH_BITS) - 1)) if bits == HASH_BITS else F.shiftright("hash", HASH_BITS - bits)


def _directory(rows: DataFrame, known: int, bits: int, limit: int) -> DataFrame:
    """For each ``bits``-bit prefix, the shortest prefix of over ``known`` bits whose rows fit one shard.

    ``depth`` is null where not even the whole prefix is short enough.
    """
    cells = rows.groupBy(_prefix(bits).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_rows"))
    first = known + 1 if known else 0
    paths = cells.withColumn("depth", F.explode(F.sequence(F.lit(first), F.lit(bits)))).withColumn(
        "prefix", F.expr(f"shiftright(cell, {bits} - depth)"))
    buckets = paths.groupBy("depth", "prefix").agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n_rows").alias("shard_rows"))
    fits = (F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1) | (F.col("depth") == HASH_BITS)
    leaves = (paths.select("cell", "depth", "prefix").join(buckets.where(fits), ["depth", "prefix"]).groupBy("cell")
              .agg(F.min(F.struct("depth", "prefix", "shard_bytes")).alias("leaf")))
    return cells.select("cell").join(leaves, "cell", "left").select("cell", "leaf.*")


def shard_by_size(table: DataFrame, key: str, n_bytes: Column, limit: int) -> DataFrame:
    """Assign every row of ``table`` to a shard of at most ``limit`` bytes.

    A shard holds the rows whose hashes start with the same bits. One shard
    is enough for a small table; while a shard is too large, it alone is
    split on its next bit. The first ``KEY_BITS`` bits come from the key, so
    rows with one key stay together; only a key that is too large by itself
    is split further, on bits that differ from row to row. A single row over
    the limit gets a shard of its own.

    Returns ``key``, ``n_bytes``, ``shard`` (its bits as text, empty for the
    only shard of a small table), and ``shard_bytes``. A null key is a key
    like any other, a null size counts as 0, and an empty table gives no rows.
    """
    low = HASH_BITS - KEY_BITS
    rows = table.select(
        F.col(key).alias("key"), F.coalesce(n_bytes.cast("long"), F.lit(0).cast("long")).alias("n_bytes"),
        (F.shiftleft(F.xxhash64(key).bitwiseAND(F.lit((1 << KEY_BITS) - 1)), low)
         + F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit((1 << low) - 1))).alias("hash")).transform(checkpointed)
    known, placed, left = 0, [], rows
    while True:
        bits = min(known + STEP_BITS, HASH_BITS)
        directory = _directory(left, known, bits, limit).transform(checkpointed)
        placed.append((bits, directory.where("depth IS NOT NULL")))
        full = directory.where("depth IS NULL").select("cell")
        if full.isEmpty():
            break
        left, known = left.withColumn("cell", _prefix(bits)).join(full, "cell", "left_semi").drop("cell"), bits
    found = rows
    for n, (bits, directory) in enumerate(placed):
        found = found.withColumn("cell", _prefix(bits)).join(
            directory.select("cell", F.struct("depth", "prefix", "shard_bytes").alias(f"leaf{n}")), "cell", "left").drop("cell")
    return found.withColumn("leaf", F.coalesce(*[f"leaf{n}" for n in range(len(placed))])).select(
        F.col("key").alias(key), "n_bytes", F.expr("if(leaf.depth = 0, '', lpad(bin(leaf.prefix), leaf.depth, '0'))").alias("shard"),
        F.col("leaf.shard_bytes").alias("shard_bytes"))

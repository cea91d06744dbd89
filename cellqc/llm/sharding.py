"""Shuffled shards by a two-pass external shuffle.

Pass one scatters the records: a record's key alone picks its shard (the shard
with the highest seeded hash of key and shard number, so that one more shard
only takes records into itself), and a second seeded hash picks one of the
shard's buckets, of which there are enough for each to fit in memory. Pass two
puts each bucket into a random order by a Fisher-Yates shuffle and writes it.

Keys must be unique and not null. Records may hold nulls in any other column.
Records with equal content but different keys are independent of each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellqc.session import WorkTables

BUCKET_BYTES = 32 << 20


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard with the greatest hash for this key (rendezvous hashing)."""
    draws = F.array(*[F.struct(F.xxhash64(F.lit(seed), key, F.lit(s)).alias("draw"), F.lit(s).alias("shard")) for s in range(shards)])
    return F.array_max(draws).getField("shard")


def shuffle_into_shards(
    df: DataFrame, key: str, size: Column, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Write all records in shuffled order and return them from the written table.

    Returns ``record`` (a struct with the columns of ``df``, whose names can
    therefore be anything), ``shard`` and ``slot``, the record's place in its
    shard, gapless from 0. ``size`` is a record's size in bytes. An empty table
    gives an empty result. The order depends on keys and seed only, so a
    recomputed task writes the same rows again.
    """
    tables = WorkTables(df.sparkSession, "shards")
    total = df.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, -(-int(total) // (shards * bucket_bytes)))
    scattered = df.select(
        shard_of(F.col(key), shards, seed).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed), F.lit("bucket"), F.col(key)), F.lit(buckets)).alias("bucket"),
        F.struct(F.col(key).alias("_key"), F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("record")).alias("item"),
    ).repartition(shards * buckets, "shard", "bucket")
    written = tables.write(
        scattered.groupBy("shard", "bucket")
        .agg(F.array_sort(F.collect_list("item")).alias("items"))
        .select("shard", "bucket", F.posexplode(F.shuffle("items", seed)).alias("place", "item"))
        .select("shard", "bucket", "place", "item.record")
    )
    counts = written.groupBy("shard", "bucket").count()
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return written.join(starts, ["shard", "bucket"]).select(
        "record", F.col("shard").cast("int").alias("shard"), (F.col("start") + F.col("place")).alias("slot")
    )

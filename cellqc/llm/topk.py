"""Exact top-k inner-product search by distributed histogram selection.

Vectors become integers (each component times a scale, rounded down), so scores
are exact. Vectors and queries are packed into blocks; a task scores one block
of vectors against one block of queries as a matrix product. Each pass counts,
for every query, how many scores fall into each of 4096 equal bins of the range
that still holds its kth best score, and narrows the range to that bin, until
the range is a single value: the kth best score itself. A last pass keeps the
scores from there on up; ties go to the smaller id.

A block only reports the bins of its own k best scores: lower ones cannot hold
the kth best of all. Vectors that are null or hold null or non-finite components
take no part, neither do vectors of another length than their partner's. Equal
vectors are separate candidates. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellqc.session import WorkTables

BLOCK_ROWS = 4096
BINS = 4096
EXACT_FLOAT = 2**53


def usable_vectors(df: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and the integer ``vector`` of every row that takes part."""
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.where(F.col("vector").isNotNull() & finite).select(
        "id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector")
    )


def pack_blocks(vectors: DataFrame) -> DataFrame:
    """Blocks of up to 4096 vectors of one length; ``low`` travels along where it is a column."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, rows in batch.groupby(batch["vector"].map(len)):
                for at in range(0, len(rows), BLOCK_ROWS):
                    part = rows.iloc[at : at + BLOCK_ROWS]
                    matrix = np.stack(part["vector"].to_list()).astype(np.int64).reshape(len(part), dim)
                    yield pd.DataFrame({
                        "dim": [dim],
                        "ids": [part["id"].to_numpy(np.int64).tobytes()],
                        "matrix": [matrix.tobytes()],
                        "low": [part["low"].to_numpy(np.int64).tobytes()],
                        "reach": [float(np.abs(matrix).sum(axis=1, dtype=float).max())],
                        "peak": [float(np.abs(matrix).max(initial=0))],
                    })

    if "low" not in vectors.columns:
        vectors = vectors.withColumn("low", F.lit(0).cast("long"))
    return vectors.mapInPandas(pack, "dim int, ids binary, matrix binary, low binary, reach double, peak double")


def best_of_blocks(row: pd.Series, k: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each query of a pair of blocks: its id, its lower bound, and ids and scores of its k best vectors here."""
    exact = row["reach"] * row["query_peak"] < EXACT_FLOAT
    ids, query_ids, lows = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids", "query_low"))
    vectors, queries = (
        np.frombuffer(row[c], np.int64).reshape(-1, row["dim"]).astype(float if exact else np.int64)
        for c in ("matrix", "query_matrix")
    )
    order = np.argsort(ids)
    ids, scores = ids[order], (queries @ vectors[order].T).astype(np.int64)
    for query, low, line in zip(query_ids, lows, scores, strict=True):
        at = np.flatnonzero((ids != query) & (line >= low))
        if len(at) > k:
            kth = np.partition(line[at], len(at) - k)[len(at) - k]
            above = at[line[at] > kth]
            at = np.concatenate([above, at[line[at] == kth][: k - len(above)]])
        yield int(query), int(low), ids[at], line[at]


def _meet(vectors: DataFrame, queries: DataFrame, blocks: int) -> DataFrame:
    """The stated queries meet all vectors block by block."""
    packed = pack_blocks(queries.repartition(blocks))
    return vectors.drop("low").crossJoin(packed.drop("reach").select(*[F.col(c).alias(f"query_{c}") for c in ("dim", "ids", "matrix", "low", "peak")])).where("dim = query_dim")


def _narrow(met: DataFrame, k: int, width: int) -> DataFrame:
    """Each query's new lower bound: the start of the bin that holds its kth best score."""

    def count_bins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                found = [
                    pd.DataFrame({"id": query, "bin_low": low + np.minimum((scores - low) // width, BINS) * width})
                    for query, low, _, scores in best_of_blocks(row, k)
                ]
                yield pd.concat(found).value_counts().rename("n").reset_index()

    best_first = Window.partitionBy("id").orderBy(F.desc("bin_low"))
    counts = met.mapInPandas(count_bins, "id long, bin_low long, n long").groupBy("id", "bin_low").agg(F.sum("n").alias("n"))
    before = counts.withColumn("before", F.sum("n").over(best_first) - F.col("n"))
    return before.where(F.col("before") < k).groupBy("id").agg(F.min("bin_low").alias("low"))


def top_k(df: DataFrame, is_query: Column, k: int, id_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """The k best other vectors of every query row: ``query_id, rank, id, score``.

    Fewer than k candidates are all returned; an empty table gives no rows.
    """
    tables = WorkTables(df.sparkSession, "top-k")
    vectors = tables.write(pack_blocks(usable_vectors(df, id_col, vector_col, scale)))
    queries = tables.write(usable_vectors(df.where(is_query), id_col, vector_col, scale))
    blocks = max(1, -(-queries.count() // BLOCK_ROWS))
    limits = vectors.agg(F.max("reach"), F.max("peak")).first()
    reach = int((limits[0] or 0) * (limits[1] or 0)) + 1
    bounded, width = queries.withColumn("low", F.lit(-reach).cast("long")), 2 * reach + 1
    while width > 1:
        width = -(-width // BINS)
        lows = _narrow(_meet(vectors, bounded, blocks), k, width)
        bounded = tables.write(queries.join(lows, "id"))

    def keep_best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                for query, _, ids, scores in best_of_blocks(row, k):
                    yield pd.DataFrame({"query_id": query, "id": ids, "score": scores})

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    best = _meet(vectors, bounded, blocks).mapInPandas(keep_best, "query_id long, id long, score long")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")

"""Alignment of two tokenizers' tokens over the same text.

A is a byte-level BPE, B a sentence-piece model. Both encode a blank and the
text (B adds the blank itself). Where a token of A and one of B end at the same
byte, the two are linked and the text is cut; the tokens between two cuts form a
group. Strings of special tokens are ordinary text.

All documents of a batch are merged in lockstep: one state vector holds the two
token pointers of every document, and each step moves them all, writes down the
cuts met and drops documents that are through.

How good a link is depends on the whole corpus: on how often its pair of ids is
linked. The counts of frequent pairs, whose number is bounded, are sent to all
tasks; rare pairs have few rows each and are joined by a shuffle.

Null and empty texts have no tokens, nor have texts that one of the tokenizers
does not give back byte for byte. Repeated documents count each time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from cellqc.llm import bpe
from cellqc.session import WorkTables

FREQUENT = 100_000  # a pair with more than this fraction of all links is frequent, so there are fewer than that many
BATCH_CHARS = 4_000_000
ALIGNED = "n_a long, n_b long, n_groups long, groups string, a array<int>, b array<int>, links array<int>"


class Vocabulary:
    """The bytes of each token id, and the ids as they are written into an alignment."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.inside, self.before_b, self.last = (
            np.array([f"{i}{mark}" for i in range(len(tokens))], object) for mark in ",|;"
        )

    def text(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@cache
def byte_level(ranks: bytes) -> Vocabulary:
    encoding = bpe.encoding(ranks, bpe.SPLIT_PATTERN)
    return Vocabulary([encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)])


@cache
def pieces(model: bytes) -> tuple[object, Vocabulary]:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    names = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    tokens = [
        bytes([int(name[3:5], 16)]) if processor.is_byte(i) else name.replace("▁", " ").encode()
        for i, name in enumerate(names)
    ]
    return processor, Vocabulary(tokens)


def common_ends(a: list[np.ndarray], b: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each document the token numbers in A and in B that end at the same byte.

    ``a`` and ``b`` hold the ascending ends of its tokens; both end at the same byte.
    """
    if not a:
        return []
    ends_a, ends_b = np.concatenate(a), np.concatenate(b)
    first_a = np.cumsum([0, *map(len, a)])
    first_b = np.cumsum([0, *map(len, b)])
    at_a, at_b, stop = first_a[:-1].copy(), first_b[:-1].copy(), first_a[1:].copy()
    cuts_a, cuts_b = [], []
    while len(at_a):
        left, right = ends_a[at_a], ends_b[at_b]
        met = left == right
        cuts_a.append(at_a[met])
        cuts_b.append(at_b[met])
        at_a += left <= right
        at_b += right <= left
        running = at_a < stop
        if not running.all():
            at_a, at_b, stop = at_a[running], at_b[running], stop[running]
    links_a, links_b = np.sort(np.concatenate(cuts_a)), np.sort(np.concatenate(cuts_b))
    cut_at = np.searchsorted(links_a, first_a)
    return [
        (links_a[i:j] - first_a[d], links_b[i:j] - first_b[d]) for d, (i, j) in enumerate(zip(cut_at[:-1], cut_at[1:]))
    ]


def _written(a: Vocabulary, b: Vocabulary, ids_a: np.ndarray, ids_b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> str:
    """The groups as ``a1,a2|b1;a3|b2,b3``."""
    sizes_a, sizes_b = np.diff(cuts_a, prepend=-1), np.diff(cuts_b, prepend=-1)
    at_a = np.arange(len(ids_a)) + np.repeat(cuts_b + 1 - sizes_b, sizes_a)  # tokens of B in earlier groups
    at_b = np.arange(len(ids_b)) + np.repeat(cuts_a + 1, sizes_b)  # tokens of A up to this group
    out = np.empty(len(ids_a) + len(ids_b), object)
    out[at_a], out[at_b] = a.inside[ids_a], b.inside[ids_b]
    out[at_a[cuts_a]], out[at_b[cuts_b]] = a.before_b[ids_a[cuts_a]], b.last[ids_b[cuts_b]]
    return "".join(out.tolist())[:-1]


def aligned(texts: list[str], ranks: bytes, model: bytes) -> Iterator[tuple]:
    """The columns of ``ALIGNED`` for each text."""
    a, (processor, b) = byte_level(ranks), pieces(model)
    kept: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for i, text in enumerate(texts):
        ids_a, ids_b = bpe.encode_text(ranks, " " + text), processor.encode(text, num_threads=1)
        if text and a.text(ids_a.tolist()) == b.text(ids_b) == (" " + text).encode():
            kept[i] = ids_a, np.array(ids_b, np.int32)
    ends = [[v.lengths[ids].cumsum() for v, ids in zip((a, b), both, strict=True)] for both in kept.values()]
    cuts = dict(zip(kept, common_ends([e for e, _ in ends], [e for _, e in ends]), strict=True))
    for i in range(len(texts)):
        if i not in kept:
            yield 0, 0, 0, "", [], [], []
            continue
        (ids_a, ids_b), (cuts_a, cuts_b) = kept[i], cuts[i]
        linked, counts = np.unique((ids_a[cuts_a].astype(np.int64) << 32) | ids_b[cuts_b], return_counts=True)
        groups = _written(a, b, ids_a, ids_b, cuts_a, cuts_b)
        yield len(ids_a), len(ids_b), len(cuts_a), groups, linked >> 32, linked & 0xFFFFFFFF, counts


def _slices(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts of a few million characters together."""
    part, chars = [], 0
    for text in texts:
        if part and chars + len(text) > BATCH_CHARS:
            yield part
            part, chars = [], 0
        part.append(text)
        chars += len(text)
    if part:
        yield part


def align(text: Column, tokenizer_dir: str | None = None) -> Column:
    """Each text's alignment as a struct.

    It has the numbers of tokens and groups, the ``groups`` written out, and the
    distinct pairs of linked ids in ``a`` and ``b`` with their number of ``links``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = bpe.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))  # the ids of byte_bpe_50k.json
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    files = SparkSession.active().sparkContext.broadcast((ranks, model))  # their size does not depend on the data

    @pandas_udf(ALIGNED)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = ["n_a", "n_b", "n_groups", "groups", "a", "b", "links"]
        for texts in batches:
            rows = [row for part in _slices([t or "" for t in texts]) for row in aligned(part, *files.value)]
            yield pd.DataFrame(rows, columns=names)

    return run.asNondeterministic()(text)


def link_scores(pairs: DataFrame) -> DataFrame:
    """``id, n_links, n_best, count_sum`` from rows of ``id, a, b, links``; ``pairs`` is a stored table.

    A link's count is the number of links of its pair in all rows. ``n_best``
    counts the links whose pair is the most frequent one of its ``b``, ties
    included; ``count_sum`` adds the counts over all links.
    """
    tables = WorkTables(pairs.sparkSession, "pairs")
    counts = tables.write(pairs.groupBy("a", "b").agg(F.sum("links").alias("count")))
    highest = F.max("count").over(Window.partitionBy("b"))
    counts = tables.write(counts.withColumn("best", F.col("count") == highest))
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    often = F.col("count") * FREQUENT > total
    known = pairs.join(F.broadcast(counts.where(often)), ["a", "b"], "left")  # fewer than FREQUENT rows
    sums = [
        F.sum("links").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.col("count")).alias("count_sum"),
    ]
    frequent = known.where("count is not null").groupBy("id").agg(*sums)
    rare = known.where("count is null").drop("count", "best").join(counts.where(~often), ["a", "b"]).groupBy("id").agg(*sums)
    return frequent.unionAll(rare).groupBy("id").agg(*[F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")])

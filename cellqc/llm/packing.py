"""Packing tokenised documents into fixed-length sequences.

Documents become token ids with an end token; only documents longer than a
sequence are cut. Packing is hierarchical: every partition packs its pieces
best-fit, longest first, and gives out the sequences that are nearly full. The
others travel on as single items, fewer partitions than before pack them
together, and so on up the tree until one last small group is left. Only piece
numbers and lengths move; token ids stay where they are.

A null text is an empty one and gives the end token alone. Equal documents are
packed separately. An empty table gives no pieces.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import product
from string import ascii_lowercase, punctuation

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from cellqc.session import WorkTables

CAPACITY = 4096
NEARLY_FULL = 4  # free tokens up to which a sequence leaves the tree early
ITEMS_PER_GROUP = 20_000
KNOWN_WORDS = 1_000_000  # words a worker remembers before it starts anew
WORDS_TOGETHER = 2000
LETTERS_TOGETHER = 500_000  # length of the texts whose new words are encoded at once
MARKS = punctuation.replace("'", "")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _for_plain_words(spec: str):
    """The tokenizer without the steps that leave words of the letters a to z as they are; None if it changes them."""
    from tokenizers import Tokenizer, normalizers, pre_tokenizers

    tokenizer = Tokenizer.from_str(spec)
    words = [ascii_lowercase, *map("".join, product(ascii_lowercase, repeat=2))]
    text = " ".join(words)
    if tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str(text) != text:
        return None
    if tokenizer.pre_tokenizer is None or [w for w, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)] != words:
        return None
    tokenizer.normalizer, tokenizer.pre_tokenizer = normalizers.Sequence([]), pre_tokenizers.WhitespaceSplit()
    tokenizer.encode_special_tokens = True
    return tokenizer


class WordTokenizer:
    """Token ids as little-endian bytes, for tokenizers whose tokens never span white space.

    A text's ids are then those of its blank-separated words in turn, and each
    distinct word needs to be encoded only once. Words of letters are encoded
    many at a time, as one text, which is cut after the tokens that end a word.
    """

    def __init__(self, spec: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.encode_special_tokens = True
        self._letters = _for_plain_words(spec) or self._tokenizer
        self._known: dict[str, bytes] = {}
        normalizer = self._tokenizer.normalizer
        self._folds_case = normalizer is not None and normalizer.normalize_str("Aa") == "aa"
        size = self._tokenizer.get_vocab_size()
        self._ends_word = np.array([(self._tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        group, size = [], 0
        for text in texts:
            group.append(text.replace("\n", " ").split(" "))
            size += len(text)
            if size >= LETTERS_TOGETHER:
                yield from self._joined(group)
                group, size = [], 0
        yield from self._joined(group)

    def _joined(self, group: list[list[str]]) -> Iterator[bytes]:
        """The ids of each text's words; words that no text had before are encoded together."""
        known = self._known
        words = set().union(*group)
        new = words.difference(known)
        if len(known) + len(new) > KNOWN_WORDS:
            known.clear()
            new = words
        plain = {w for w in new if w.islower() and w.isalpha()}  # these have no parts
        others = {w: self._parts(w) for w in new - plain}
        known.update(self._encoded(plain.union(*others.values()).difference(known)))
        known.update((w, b"".join([known[p] for p in both])) for w, both in others.items() if w not in known)
        for text in group:
            yield b"".join(map(known.__getitem__, text))

    def _encoded(self, parts: set[str]) -> Iterator[tuple[str, bytes]]:
        ascii_words, plain, single = [], [], []
        for part in parts:
            if part.isascii() and part.isalpha() and part.islower():
                ascii_words.append(part)
            else:
                (plain if part.lower().isalpha() else single).append(part)
        for tokenizer, together in ((self._letters, ascii_words), (self._tokenizer, plain)):
            for at in range(0, len(together), WORDS_TOGETHER):
                words = together[at : at + WORDS_TOGETHER]
                [found] = tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
                ids = np.array(found.ids, "<u4")
                stops = ((np.flatnonzero(self._ends_word[ids]) + 1) * 4).tolist()
                if len(stops) != len(words):
                    single += words
                    continue
                data = ids.tobytes()
                yield from zip(words, map(data.__getitem__, map(slice, [0, *stops], stops)))
        found = self._tokenizer.encode_batch_fast(single, add_special_tokens=False)
        yield from ((p, array("I", e.ids).tobytes()) for p, e in zip(single, found, strict=True))

    def _parts(self, word: str) -> tuple[str, ...]:
        """A word and the punctuation after it: tokens do not span those either.

        If the tokenizer ignores case, ASCII words are given in lower case.
        A word whose lower case has marks besides letters and digits stays whole:
        a mark at its end belongs to the punctuation.
        """
        if self._folds_case and word.isascii():
            word = word.lower()
        if word.isalpha():
            return (word,)
        stem = word.rstrip(MARKS)
        return (stem, word[len(stem) :]) if len(stem) < len(word) and stem.isalnum() and stem.lower().isalnum() else (word,)


_tokenizers: dict[int, WordTokenizer] = {}


def token_bytes(text: Column, end_id: int, tokenizer_file: str | None = None) -> Column:
    """Each text's ids and the end token as little-endian unsigned 32-bit numbers."""
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as file:
        spec = SparkSession.active().sparkContext.broadcast(file.read())  # its size does not depend on the data
    end = np.array([end_id], "<u4").tobytes()

    @pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = _tokenizers.get(hash(spec.value))
        if tokenizer is None:
            tokenizer = _tokenizers[hash(spec.value)] = WordTokenizer(spec.value)
        for texts in batches:
            yield pd.Series([ids + end for ids in tokenizer.encode([t or "" for t in texts])], dtype=object)

    return encode.asNondeterministic()(text)


def cut_pieces(df: DataFrame, id_col: str, ids_col: str, capacity: int = CAPACITY) -> DataFrame:
    """``id, piece, start, length, ids``: a document of more than ``capacity`` tokens in several pieces."""
    tokens = F.octet_length(ids_col) / 4
    last = F.greatest(F.ceil(tokens / capacity) - 1, F.lit(0)).cast("int")
    rows = df.select(F.col(id_col).alias("id"), ids_col, F.explode(F.sequence(F.lit(0), last)).alias("piece"))
    ids = F.substring(F.col(ids_col), F.col("piece") * capacity * 4 + 1, F.lit(capacity * 4))
    return rows.select(
        "id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length(ids) / 4).cast("long").alias("length"),
        ids.alias("ids"),
    )


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: longest first, into the fullest bin with room, else a new one."""
    bins = np.empty(len(lengths), np.int64)
    free: list[tuple[int, int]] = []  # (room, bin), sorted
    made = 0
    for item in np.argsort(-lengths, kind="stable"):
        length = int(lengths[item])
        at = bisect_left(free, (length, -1))
        if at < len(free):
            room, chosen = free.pop(at)
        else:
            room, chosen, made = capacity, made, made + 1
        bins[item] = chosen
        if room > length:
            insort(free, (room - length, chosen))
    return bins


def _merge(items: DataFrame, groups: int, capacity: int, last: bool) -> DataFrame:
    """Pack the items of each group best-fit: ``item, bin, offset, total, done``."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "item"], ascending=[False, True], ignore_index=True)
        bins = best_fit(group["length"].to_numpy(), capacity)
        names = group.groupby(bins)["item"].min().to_numpy()  # an item lies in one bin, so its name is free
        totals = np.bincount(bins, group["length"]).astype(np.int64)
        group["bin"], group["total"] = names[bins], totals[bins]
        group["offset"] = group.groupby("bin")["length"].cumsum() - group["length"]
        group["done"] = (group["total"] >= capacity - NEARLY_FULL) | last
        return group[["item", "bin", "offset", "total", "done"]]

    dealt = items.withColumn("group", F.pmod(F.xxhash64("item"), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(run, "item long, bin long, offset long, total long, done boolean")


def pack(items: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``item`` and ``length`` rows to ``item, sequence_id, offset``: each item's sequence and its place there.

    Items are distinct longs; lengths lie between 1 and ``capacity``. Offsets
    run gapless from 0. The tree ends at a level of one group, or where items
    are so long that a level merges less than a tenth of them.
    """
    tables = WorkTables(items.sparkSession, "packing")
    zero = F.lit(0).cast("long")
    full = items.where(F.col("length") == capacity)
    finished = full.select("item", F.col("item").alias("sequence_id"), zero.alias("offset"))
    open_items = tables.write(items.where(F.col("length") < capacity).select("item", "length"))
    placed = open_items.select("item", F.col("item").alias("carrier"), zero.alias("offset"))
    left, stuck = open_items.count(), False
    while left:
        groups = -(-left // ITEMS_PER_GROUP)
        merged = tables.write(_merge(open_items, groups, capacity, last=groups == 1 or stuck))
        steps = merged.select(F.col("item").alias("carrier"), "bin", F.col("offset").alias("shift"), "done")
        moved = tables.write(
            placed.join(steps, "carrier").select("item", "bin", (F.col("offset") + F.col("shift")).alias("offset"), "done")
        )
        finished = finished.unionAll(moved.where("done").select("item", "bin", "offset"))
        placed = moved.where("not done").select("item", F.col("bin").alias("carrier"), "offset")
        open_items = merged.where("not done").groupBy(F.col("bin").alias("item")).agg(F.max("total").alias("length"))
        before, left = left, open_items.count()
        stuck = left > 0.9 * before
    return finished


def pack_documents(
    df: DataFrame, id_col: str, text_col: str, end_id: int = 1, capacity: int = CAPACITY, tokenizer_file: str | None = None
) -> DataFrame:
    """``id, piece, start, length, ids_crc32, sequence_id, offset`` for every piece of every document.

    ``ids_crc32`` is the checksum of the piece's little-endian ids, which
    ``token_bytes`` and ``cut_pieces`` give again for writing the sequences.
    """
    tables = WorkTables(df.sparkSession, "pieces")
    tokens = df.select(F.col(id_col).alias("id"), token_bytes(F.col(text_col), end_id, tokenizer_file).alias("ids"))
    pieces = cut_pieces(tokens, "id", "ids", capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    pieces = tables.write(pieces.withColumn("item", F.monotonically_increasing_id()))
    return pieces.join(pack(pieces, capacity), "item").drop("item")

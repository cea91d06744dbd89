"""Removal of passages that an earlier document has too, found by suffix sorting.

Every string of ``LENGTH`` bytes that also starts in a document with a smaller
id is removed, wherever it starts; matches never cross documents.

A suffix array over a whole corpus fits into no task, so suffixes that may begin
alike are brought together first. Each string of ``LENGTH`` bytes is keyed by
the smallest hash among its short grams: equal strings have equal keys, and
neighbouring strings mostly share one. Keys that only one document has drop out.
What is left, in fragments of text around each key, is dealt by key into blocks
of bounded size, and each block gets a suffix array by two-stage sorting: only
suffixes that are smaller than their successor are sorted directly, all others
follow from scanning the buckets of first bytes. Strings that match stand next
to each other there, with a common prefix of ``LENGTH`` bytes or more.

Before anything is shuffled, a batch of documents settles what it can: a
fragment that several of its documents have is sent once, for the smallest id,
and goes from the others. So a passage with a million copies is no hot spot. A
gram that stands in very many different contexts is none either: its strings are
dealt one by one, by their own hash.

Null texts are empty. Bytes are those of UTF-8, and what is left of a text may
begin or end inside a character. Equal texts lose all but their first copy if
they have at least ``LENGTH`` bytes. Ids are unique and not null.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from cellqc.session import WorkTables, arrow_batches

LENGTH = 50
GRAM = 16
RUN = 64  # strings in one fragment
SLICE = 1 << 20  # bytes hashed at a time
KEYS_PER_BLOCK = 400_000
FRAGMENTS_PER_BLOCK = 50_000
CROWDED = 1_000_000  # runs with one key that may meet in a block
MIXERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xBF58476D1CE4E5B9)
RUNS = "block int, keys array<long>, ids array<long>, starts array<int>, counts array<int>"
FRAGMENTS = "block int, ids array<long>, starts array<int>, counts array<int>, text binary"
MARKS = "id long, start int, count int, crowded boolean"


def string_keys(text: np.ndarray) -> np.ndarray:
    """The key of every string of ``LENGTH`` bytes: the smallest hash of a gram in it."""
    eight = np.ndarray((len(text) - 7,), "<u8", np.ascontiguousarray(text), strides=(1,))
    first, second, third = map(np.uint64, MIXERS)
    found = eight[: len(text) - GRAM + 1] * first
    found ^= eight[GRAM - 8 :] * second
    found ^= found >> np.uint64(32)
    found *= third
    width, span = LENGTH - GRAM + 1, 1
    while span * 2 <= width:
        found = np.minimum(found[:-span], found[span:])
        span *= 2
    return np.minimum(found[: len(found) - (width - span)], found[width - span :]).view(np.int64)


def keyed_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``text, start, count, key`` of the runs of neighbouring strings with one key."""
    found = []

    def hash_pieces(pieces: list[tuple[int, int, bytes]]) -> None:
        sizes = np.array([len(p) for _, _, p in pieces])
        ends = np.cumsum(sizes)
        piece = np.repeat(np.arange(len(pieces)), sizes - LENGTH + 1)
        begins = np.cumsum(sizes - LENGTH + 1) - (sizes - LENGTH + 1)
        inside = np.arange(len(piece)) - begins[piece]
        keys = string_keys(np.frombuffer(b"".join(p for _, _, p in pieces), np.uint8))[inside + (ends - sizes)[piece]]
        first = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (piece[1:] != piece[:-1])])
        sizes = np.diff(first, append=len(keys))
        parts = -(-sizes // RUN)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        counts = np.minimum(np.repeat(sizes, parts) - nth * RUN, RUN)
        at = np.repeat(first, parts) + nth * RUN
        docs, offsets = np.array([d for d, _, _ in pieces]), np.array([o for _, o, _ in pieces])
        found.append((docs[piece[at]], offsets[piece[at]] + inside[at], counts, keys[at]))

    waiting, size = [], 0
    for doc, text in enumerate(texts):
        for at in range(0, len(text) - LENGTH + 1, SLICE):
            waiting.append((doc, at, text[at : at + SLICE + LENGTH - 1]))
            size += len(waiting[-1][2])
            if size >= SLICE:
                hash_pieces(waiting)
                waiting, size = [], 0
    if waiting:
        hash_pieces(waiting)
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _block(keys: np.ndarray, blocks: int) -> np.ndarray:
    """Keys are smallest hashes, so they are small: another hash spreads them evenly."""
    spread = keys.view(np.uint64) * np.uint64(MIXERS[0])
    spread = (spread ^ (spread >> np.uint64(32))) * np.uint64(MIXERS[1])
    return (spread >> np.uint64(33)).astype(np.int64) * blocks >> 31


def _dealt(block: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    """One row for each block, with its values of each column as an array."""
    order = np.argsort(block, kind="stable")
    cuts = np.flatnonzero(np.diff(block[order])) + 1
    parts = {name: np.split(values[order], cuts) for name, values in columns.items()}
    return pd.DataFrame({"block": block[order][np.r_[0, cuts]], **parts})


def _ask(blocks: int):
    """Runs of each batch, dealt into blocks by key.

    Of a key that several documents of the batch have, one run is sent by key,
    with minus their number as its start. The runs themselves need no answer:
    they go to any block, with a negative count.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            doc, start, count, key = keyed_runs([(t or "").encode() for t in batch["text"]])
            if not len(key):
                continue
            ids = batch["id"].to_numpy()[doc]
            order = np.lexsort((ids, key))
            ids, start, count, key = ids[order], start[order], count[order], key[order]
            first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            sizes = np.diff(first, append=len(key))
            met = ids[first] != ids[first + sizes - 1]
            known = np.repeat(met, sizes)
            sent = first[met]
            block = np.where(known, ids % blocks, _block(key, blocks))
            yield _dealt(
                np.r_[block, _block(key[sent], blocks)].astype(np.int32),
                keys=np.r_[np.where(known, 0, key), key[sent]],
                ids=np.r_[ids, ids[sent]],
                starts=np.r_[start, -sizes[met]].astype(np.int32),
                counts=np.r_[np.where(known, -count, count), count[sent]].astype(np.int32),
            )

    return run


def _answer(crowded: int):
    """The runs of one block whose key several documents have; then, as ``id``, the keys with more than ``crowded`` runs."""

    def run(asked: pd.DataFrame) -> pd.DataFrame:
        key, ids, start, count = (np.concatenate(asked[c].tolist()) for c in ("keys", "ids", "starts", "counts"))
        known, open_ones = count < 0, np.flatnonzero(count >= 0)
        order = open_ones[np.lexsort((ids[open_ones], key[open_ones]))]
        wanted = many = np.zeros(0, np.int64)
        if len(order):
            k, i, s = key[order], ids[order], start[order].astype(np.int64)
            first = np.flatnonzero(np.r_[True, k[1:] != k[:-1]])
            sizes = np.diff(first, append=len(k))
            shared = (i[first] != i[first + sizes - 1]) | (np.minimum.reduceat(s, first) < 0)
            wanted = order[np.repeat(shared, sizes) & (s >= 0)]
            many = k[first][np.add.reduceat(np.where(s < 0, -s, 1), first) > crowded]
        none = np.zeros(len(many), np.int64)
        columns = {"id": (ids, many), "start": (start, none), "count": (np.abs(count), none)}
        found = pd.DataFrame({name: np.r_[c[known], c[wanted], more] for name, (c, more) in columns.items()})
        return found.assign(crowded=np.arange(len(found)) >= len(found) - len(many))

    return run


def _cut(blocks: int, crowded: np.ndarray):
    """The fragments of marked runs, dealt into blocks by key.

    A fragment that a smaller id in the batch has too is removed: it goes to any
    block, without text and with a negative count.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[bytes, int] = {}
            ids, starts, counts, fragments = [], [], [], []
            for row in batch.sort_values("id").itertuples(index=False):
                text = zlib.decompress(row.text)
                start, count = row.starts, row.counts
                if len(crowded):
                    firsts = np.frombuffer(b"".join([text[s : s + LENGTH] for s in start.tolist()]), np.uint8)
                    alone = np.isin(string_keys(firsts)[::LENGTH], crowded)
                    parts = np.where(alone, count, 1)
                    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                    start, count = np.repeat(start, parts) + nth, np.repeat(np.where(alone, 1, count), parts)
                for s, c in zip(start.tolist(), count.tolist(), strict=True):
                    fragment = text[s : s + c + LENGTH - 1]
                    new = seen.setdefault(fragment, row.id) == row.id
                    ids.append(row.id)
                    starts.append(s)
                    counts.append(c if new else -c)
                    fragments.append(fragment if new else b"")
            if not ids:
                continue
            count, texts = np.array(counts, np.int32), np.array(fragments, object)
            block = np.array(ids) % blocks
            new = np.flatnonzero(count > 0)
            keys = string_keys(np.frombuffer(b"".join([f[:LENGTH] for f in texts[new]]), np.uint8))[::LENGTH]
            for i in np.flatnonzero(np.isin(keys, crowded)):
                keys[i] = int.from_bytes(blake2b(texts[new[i]], digest_size=8).digest(), "little", signed=True)
            block[new] = _block(keys, blocks)
            found = _dealt(block.astype(np.int32), ids=np.array(ids), starts=np.array(starts, np.int32), counts=count, text=texts)
            found["text"] = [
                zlib.compress(b"".join([f + b"\xff" for f in part if f]), 1)  # 255 is in no UTF-8 text
                for part in found["text"]
            ]
            yield found

    return run


def suffix_order(text: np.ndarray, first: np.ndarray, last: np.ndarray, depth: int) -> np.ndarray:
    """The positions from each ``first`` to its ``last`` in the order of their suffixes, compared over ``depth`` bytes.

    Two-stage sorting: suffixes smaller than their successor are sorted
    directly. Each other suffix is one byte in front of a smaller suffix, so
    going through the buckets of first bytes in order meets it in its place.
    ``text`` ends in 0, as does every stretch of it after its last position.
    """
    ends = np.r_[np.flatnonzero(text[1:] != text[:-1]), len(text) - 1]  # of runs of one byte
    rising = np.r_[text[ends[:-1] + 1] > text[ends[:-1]], True]
    smaller = np.repeat(rising, np.diff(ends, prepend=-1))
    sorted_directly = np.flatnonzero(smaller)
    stop = sorted_directly[np.searchsorted(sorted_directly, last)]  # what the last position follows from
    edges = np.zeros(len(text) + 1, np.int8)
    edges[first] += 1
    edges[stop + 1] -= 1
    needed = np.cumsum(edges[:-1], dtype=np.int8) > 0
    larger = needed & ~smaller

    direct = np.flatnonzero(needed & smaller)
    padded = np.r_[text, np.zeros(depth, np.uint8)]
    strings = np.lib.stride_tricks.sliding_window_view(padded, depth)[direct].view(f"S{depth}").ravel()
    direct = direct[np.argsort(strings)]
    bounds = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []

    def settle(found: np.ndarray) -> None:
        order.append(found)
        before = found - 1
        before = before[larger[before]]
        by_byte = before[np.argsort(text[before], kind="stable")]
        for part in np.split(by_byte, np.flatnonzero(np.diff(text[by_byte])) + 1):
            if len(part):
                waiting[text[part[0]]].append(part)

    for byte in range(256):
        while waiting[byte]:  # again for runs of this byte
            found, waiting[byte] = np.concatenate(waiting[byte]), []
            settle(found)
        settle(direct[bounds[byte] : bounds[byte + 1]])
    return np.concatenate(order)


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int, step: int = 500_000) -> np.ndarray:
    """The length of each suffix's common prefix with the one before it, up to ``depth``; 0 for the first."""
    windows = np.lib.stride_tricks.sliding_window_view(np.r_[text, np.zeros(depth, np.uint8)], depth)
    found = [np.zeros(min(1, len(order)), np.int64)]
    for at in range(1, len(order), step):
        both = windows[order[at - 1 : at + step]]
        same = both[1:] == both[:-1]
        found.append(np.where(same.all(1), depth, same.argmin(1)))
    return np.concatenate(found)


def _match(cut: pd.DataFrame) -> pd.DataFrame:
    """The strings of one block that a smaller id has too, as runs."""
    ids, starts, counts = (np.concatenate(cut[c].tolist()).astype(np.int64) for c in ("ids", "starts", "counts"))
    gone, new = counts < 0, counts > 0
    removed = [(ids[gone], starts[gone], -counts[gone])]
    if new.any():
        text = np.frombuffer(b"".join(map(zlib.decompress, cut["text"])), np.uint8) + np.uint8(1)  # what separates fragments becomes 0
        removed.append(_repeats(text, ids[new], starts[new], counts[new]))
    found = map(np.concatenate, zip(*removed, strict=True))
    return pd.DataFrame(dict(zip(["id", "start", "count"], found, strict=True)))


def _repeats(text: np.ndarray, ids: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """``id, start, count`` of the strings in the fragments of ``text`` that a smaller id has too."""
    first = np.cumsum(counts + LENGTH) - (counts + LENGTH)
    order = suffix_order(text, first, first + counts - 1, LENGTH)
    owner = np.repeat(np.arange(len(counts)), counts + LENGTH)
    order = order[order - first[owner[order]] < counts[owner[order]]]
    new = np.flatnonzero(common_prefixes(text, order, LENGTH) < LENGTH)
    found = ids[owner[order]]
    smallest = np.repeat(np.minimum.reduceat(found, new), np.diff(new, append=len(order)))
    gone = np.sort(order[found > smallest])
    begins = np.flatnonzero(np.r_[True, np.diff(gone) != 1]) if len(gone) else gone
    at = gone[begins]
    return ids[owner[at]], starts[owner[at]] + at - first[owner[at]], np.diff(begins, append=len(gone))


def _merged(starts: np.ndarray | None, counts: np.ndarray | None) -> np.ndarray:
    """Maximal removed spans, as rows of start and end."""
    if starts is None:
        return np.zeros((0, 2), np.int64)
    order = np.argsort(starts)
    begin = starts[order].astype(np.int64)
    end = np.maximum.accumulate(begin + counts[order] + LENGTH - 1)
    new = np.flatnonzero(np.r_[True, begin[1:] > end[:-1]])
    return np.stack([begin[new], np.r_[end[new[1:] - 1], end[-1]]], axis=1)


def _without(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, starts, counts in batches:
        rows = []
        for text, s, c in zip(texts, starts, counts, strict=True):
            data, spans = zlib.decompress(text), _merged(s, c)
            stops = zip([0, *spans[:, 1].tolist()], [*spans[:, 0].tolist(), len(data)], strict=True)
            rows.append((len(data), b"".join([data[i:j] for i, j in stops]), spans[:, 0], spans[:, 1]))
        yield pd.DataFrame(rows, columns=["n_bytes", "kept", "starts", "ends"])


def _packed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: zlib.compress((text or "").encode(), 1), na_action=None)


def repeated_strings(docs: DataFrame, packed: DataFrame) -> DataFrame:
    """``id, start, count``: runs of starts of strings that a smaller id has too.

    ``docs`` has ``id`` and ``text``, ``packed`` the same texts compressed.
    """
    tables = WorkTables(docs.sparkSession, "passages")
    runs = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) * 2 // (LENGTH - GRAM)
    asked = docs.mapInPandas(_ask(1 + runs // KEYS_PER_BLOCK), RUNS)
    marks = tables.write(asked.groupBy("block").applyInPandas(_answer(CROWDED), MARKS))
    crowded = marks.where("crowded").select("id")  # at most one in CROWDED runs
    crowded = np.array([key for (key,) in crowded.collect()], np.int64)
    marks = marks.where("not crowded").groupBy("id")
    marks = marks.agg(F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts"))
    cut = packed.join(marks, "id").mapInPandas(_cut(1 + runs // 3 // FRAGMENTS_PER_BLOCK, crowded), FRAGMENTS)
    return tables.write(cut.groupBy("block").applyInPandas(_match, "id long, start int, count int"))


def drop_repeated_passages(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, n_bytes, kept`` and the removed spans' ``starts`` and ``ends`` for every row; other columns are left out."""
    docs = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    packed = docs.select("id", pandas_udf(_packed, "binary")("text").alias("text"))  # texts are shuffled twice
    with arrow_batches(df.sparkSession, 1000):
        runs = repeated_strings(docs, packed)
    runs = runs.groupBy("id").agg(F.collect_list("start").alias("s"), F.collect_list("count").alias("c"))
    without = pandas_udf(_without, "n_bytes long, kept binary, starts array<int>, ends array<int>")
    return packed.join(runs, "id", "left").select("id", without("text", "s", "c").alias("r")).select("id", "r.*")

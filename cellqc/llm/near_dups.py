"""Near-duplicate documents by weighted MinHash.

A document is the set of its runs of five words (lower case, punctuation left
out), each weighted by how often it occurs there and how rare it is in the corpus
(TF-IDF). Improved consistent weighted sampling draws ``BANDS * ROWS`` samples
such that two documents agree on one with the probability of their weighted
Jaccard similarity. Documents that agree on all samples of a band meet there and
are compared by the exact weighted Jaccard similarity; 0.8 or more links them,
and linked documents form a class.

Exact copies are set aside first and take the class of their first document. In
a band's bucket, members are first compared to one centre: the member that meets
most others over all its bands, which is the least edited copy. Most near copies
join its class. Where a bucket still holds several classes, every member is then
compared to all members of other classes, so that all documents that meet are
either in one class or known to differ. Blocks of members meet for this, which
reads a text once for each block and not for each pair.

Document frequencies are kept in a table of fixed size by shingle hash, less what
chance collisions add, so the weights that tasks share do not grow with the corpus.

Null texts count as empty, and empty texts are copies of each other. Documents of
fewer than five words have one shingle, documents without any word have none and
only match their exact copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellqc.operators.components import connected_components
from cellqc.session import WorkTables, small_side

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 10, 4
FREQUENCY_CELLS = 1 << 18
SLICE_CHARS = 1_000_000
CHUNK = 1 << 14  # shingles sampled at once, to stay in the processor's cache
BLOCK = 200  # members of a bucket that are compared to another block at once
COLUMNS = 1 << 12  # shingles in the table of a pair of blocks at once
UNIFORM = (np.arange(1 << 16) + 0.5) / (1 << 16)  # what 16 random bits stand for
MINUS_LOG = -np.log(UNIFORM).astype(np.float32)
GRID = np.linspace(0, 20, 1 << 18)
GAMMA = np.interp(UNIFORM, 1 - (1 + GRID) * np.exp(-GRID), GRID).astype(np.float32)  # quantiles of Gamma(2, 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pd.Series) -> Iterator[slice]:
    """Cut a batch where its texts add up to ``SLICE_CHARS``, which bounds the memory of what is made from them."""
    ends = texts.str.len().fillna(0).cumsum().to_numpy()
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + SLICE_CHARS, side="right")))
        yield slice(start, end)
        start = end


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Number of words of each text, and the hashes of all words in turn. Each distinct word is hashed once."""
    split = pc.utf8_split_whitespace(pc.utf8_lower(pa.array([t or "" for t in texts], pa.large_string())))
    flat = pc.dictionary_encode(pc.list_flatten(split))
    plain = pc.replace_substring_regex(flat.dictionary, r"[^\pL\pN]+", "")
    known = pd.util.hash_array(plain.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    place = flat.indices.to_numpy()
    is_word = pc.not_equal(plain, "").to_numpy(zero_copy_only=False).astype(bool)[place]
    text_of = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    return np.bincount(text_of[is_word], minlength=len(texts)), known[place[is_word]].astype(np.uint64)


def shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, hash and count of each distinct shingle, in document order."""
    lengths, hashes = word_hashes(texts)
    slots = np.where(lengths > 0, np.maximum(lengths, WORDS), 0)
    doc = np.repeat(np.arange(len(texts)), slots)
    place = np.arange(len(doc)) - np.repeat(np.cumsum(slots) - slots, slots)
    padded = np.zeros(len(doc) + WORDS, np.uint64)
    padded[np.flatnonzero(place < lengths[doc])] = hashes
    runs = np.zeros(len(doc), np.uint64)
    for i in range(WORDS):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + padded[i : i + len(doc)]
    whole = place <= slots[doc] - WORDS
    doc, runs = doc[whole], mix(runs[whole])
    bounds = np.r_[0, np.flatnonzero(np.diff(doc)) + 1, len(doc)]
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        runs[start:end].sort()
    new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (runs[1:] != runs[:-1])][: len(doc)])
    return doc[new], runs[new], np.diff(np.r_[new, len(doc)])


def cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(40)).astype(np.int64) % FREQUENCY_CELLS


def rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency by frequency cell, from all documents.

    It runs from 1 (in every document) to 2 (in a single one): a passage that a
    large group of copies shares stays most of each copy's weight.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(FREQUENCY_CELLS, np.int64)
        for batch in batches:
            for part in slices(batch["text"]):
                total += np.bincount(cells(shingles(batch["text"][part].tolist())[1]), minlength=FREQUENCY_CELLS)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"cell": used, "n": total[used]})

    counted = docs.select("text").mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(FREQUENCY_CELLS)
    counts[counted["cell"]] = counted["n"]
    usual = np.median(counts)
    documents = np.maximum(counts - usual - 4 * np.sqrt(usual + 1), 1)
    scale = np.log(max(docs.count(), 2))
    return (1 + np.maximum(scale - np.log(documents), 0) / scale).astype(np.float32)


def samples(doc: np.ndarray, hashes: np.ndarray, weights: np.ndarray, draws: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents present and their consistent weighted samples, a column for each draw.

    A draw gives each shingle r and c from Gamma(2, 1), and beta, uniform. With
    t = floor(log(weight) / r + beta), the shingle with the least c * exp(-r * (t
    - beta + 1)) is the sample, together with its t.
    """
    starts = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
    sizes = np.diff(np.r_[starts, len(doc)])
    row = np.repeat(np.arange(len(starts)), sizes)
    log_weight = np.log(weights)
    out = np.empty((len(starts), draws), np.uint64)
    for draw in range(draws):
        bits = hashes * np.uint64((2 * draw + 1) * 0x9E3779B97F4A7C15 % 2**64)
        bits ^= bits >> np.uint64(32)
        bits *= np.uint64(0xBF58476D1CE4E5B9)
        bits ^= bits >> np.uint64(29)
        parts = bits.view(np.uint16).reshape(-1, 4)
        r = np.take(GAMMA, parts[:, 0])
        beta = parts[:, 1].astype(np.float32) * np.float32(2**-16)
        c = np.take(MINUS_LOG, parts[:, 2]) + np.take(MINUS_LOG, parts[:, 3])
        t = np.floor(log_weight / r + beta)
        value = np.log(c) - r * (t - beta + 1)
        best = np.flatnonzero(value == np.repeat(np.minimum.reduceat(value, starts), sizes))[::-1]
        out[row[best], draw] = mix(hashes[best] + t[best].astype(np.int64).astype(np.uint64))
    return doc[starts], out


def band_keys(texts: list[str | None], idf: np.ndarray) -> list[list[int]]:
    """A key for each band of each text; none for texts without words."""
    doc, hashes, counts = shingles(texts)
    weights = counts.astype(np.float32) * idf[cells(hashes)]
    keys: list[list[int]] = [[] for _ in texts]
    bounds = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]]) if len(doc) else []
    at = 0
    while at < len(doc):
        end = np.searchsorted(bounds, at + CHUNK)
        end = bounds[end] if end < len(bounds) else len(doc)
        found, drawn = samples(doc[at:end], hashes[at:end], weights[at:end], BANDS * ROWS)
        bands = drawn.reshape(len(found), BANDS, ROWS)
        key = np.zeros((len(found), BANDS), np.uint64)
        for i in range(ROWS):
            key = mix(key + bands[:, :, i] + np.uint64(i))
        for d, k in zip(found, key.astype(np.int64), strict=True):
            keys[d] = k.tolist()
        at = end
    return keys


def similarities(left: list[str], right: list[str], idf: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts."""
    pairs = len(left)
    doc, hashes, counts = shingles([*left, *right])
    weights = counts * idf[cells(hashes)].astype(float)
    pair = doc % max(pairs, 1)
    order = np.lexsort((hashes, pair))
    pair, hashes, weights = pair[order], hashes[order], weights[order]
    same = np.flatnonzero((pair[1:] == pair[:-1]) & (hashes[1:] == hashes[:-1]))
    shared = np.bincount(pair[same], np.minimum(weights[same], weights[same + 1]), pairs)
    return shared / np.maximum(np.bincount(pair, weights, pairs) - shared, 1e-9)


def similarity_table(texts: pd.Series, left: np.ndarray, right: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each text at the places ``left`` to each other one at the places ``right``.

    The n-th occurrence of a shingle counts as a shingle of its own, so that what
    two texts share is a product of tables of zeros and ones.
    """
    docs, hashes, weights = [], [], []
    for part in slices(texts):
        doc, runs, counts = shingles(texts[part].tolist())
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        docs.append(np.repeat(doc + part.start, counts))
        hashes.append(mix(np.repeat(runs, counts) + nth.astype(np.uint64)))
        weights.append(np.repeat(idf[cells(runs)].astype(float), counts))
    doc, weight = np.concatenate(docs), np.concatenate(weights)
    total = np.bincount(doc, weight, len(texts))
    _, column, found = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    common = found > 1
    kept = common[column]
    doc, weight, column = doc[kept], weight[kept], (np.cumsum(common) - 1)[column[kept]]
    order = np.argsort(column)
    doc, weight, column = doc[order], weight[order], column[order]
    shared = np.zeros((len(left), len(right)))
    for start in range(0, int(common.sum()), COLUMNS):
        at = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        present, weighted = np.zeros((2, len(texts), COLUMNS))
        present[doc[at], column[at] - start] = 1
        weighted[doc[at], column[at] - start] = weight[at]
        shared += weighted[left] @ present[right].T
    return shared / np.maximum(total[left][:, None] + total[right] - shared, 1e-9)


def block_meetings(apart: DataFrame) -> DataFrame:
    """The pairs of blocks, ``first, second``, that each row ``band, key, id, class`` belongs to as part of ``block``.

    Only buckets of several classes count. The largest class of a bucket has
    blocks of its own, which meet those of the other members but not each other.
    """
    classes = apart.groupBy("band", "key", "class").agg(F.count("*").alias("n"))
    buckets = classes.groupBy("band", "key").agg(
        F.max(F.struct("n", "class")).alias("main"), F.sum("n").alias("size"), F.count("*").alias("classes")
    )
    buckets = buckets.where("classes > 1").select(
        "band",
        "key",
        F.col("main.class").alias("main"),
        F.ceil((F.col("size") - F.col("main.n")) / BLOCK).alias("others"),
        F.ceil(F.col("main.n") / BLOCK).alias("mains"),
    )
    spread = F.xxhash64("id")
    block = F.when(F.col("class") == F.col("main"), F.col("others") + F.pmod(spread, "mains")).otherwise(F.pmod(spread, "others"))
    met = F.expr("""
        transform(sequence(0, least(block, others - 1)), i -> struct(i as first, block as second))
        || if(block < others, transform(sequence(block + 1, others + mains - 1), i -> struct(block as first, i as second)), array())
    """)
    rows = apart.join(buckets, ["band", "key"]).withColumn("block", block)
    return rows.select("band", "key", "id", "class", "block", F.explode(met).alias("pair")).select("*", "pair.*").drop("pair")


def exact_copies(docs: DataFrame, tables: WorkTables) -> DataFrame:
    """``id, first`` for every document that repeats the text of one with a smaller id."""
    digests = tables.write(docs.select("id", F.md5("text").alias("digest")))
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    firsts = tables.write(firsts.drop("n"))
    return tables.write(digests.join(small_side(firsts), "digest").where("id != first").select("id", "first"))


def near_duplicates(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, class_id`` for every document; a class is named after its smallest id. Ids are unique and not null."""
    spark = df.sparkSession
    tables = WorkTables(spark, "near-duplicates")
    docs = df.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    copies = exact_copies(docs, tables)
    distinct = docs.join(small_side(copies), "id", "left_anti")
    idf = spark.sparkContext.broadcast(rarity(distinct))  # a number for each frequency cell

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch["text"]):
                keys = band_keys(batch["text"][part].tolist(), idf.value)
                yield pd.DataFrame({"id": batch["id"][part], "keys": keys})

    signed = distinct.mapInPandas(sign, "id long, keys array<long>")
    signed = tables.write(signed)
    bands = signed.select("id", F.posexplode("keys").alias("band", "key"))
    crowded = tables.write(bands.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1"))
    members = tables.write(bands.join(small_side(crowded), ["band", "key"]))
    popular = tables.write(members.groupBy("id").agg(F.sum("size").alias("met")))
    waiting = tables.write(members.drop("size").join(small_side(popular), "id"))
    texts = tables.write(distinct.join(small_side(popular.select("id")), "id", "left_semi"))

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in slices(batch["text_a"] + batch["text_b"]):
                part = batch.iloc[at]
                alike = similarities(part["text_a"].tolist(), part["text_b"].tolist(), idf.value) >= SIMILARITY
                yield part.loc[alike, ["a", "b"]]

    centre = waiting.groupBy("band", "key").agg(F.max(F.struct("met", (-F.col("id")).alias("minus"))).alias("top"))
    centre = tables.write(centre.select("band", "key", (-F.col("top.minus")).alias("centre")))
    compared = tables.write(waiting.join(small_side(centre), ["band", "key"]).where("id != centre"))
    pairs = tables.write(compared.select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct())
    pairs = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    pairs = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    links = tables.write(pairs.select("a", "b", "text_a", "text_b").mapInPandas(verify, "a long, b long"))
    classes = small_side(tables.write(connected_components(links)))

    def compare_blocks(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between two blocks, one for each member and class. Pairs that met in an earlier band are left to it."""
        left, right = (np.flatnonzero(rows["block"] == rows[side].iloc[0]) for side in ("first", "second"))
        ids, own, keys = rows["id"].to_numpy(), rows["class"].to_numpy(), np.stack(rows["keys"])
        new = own[left][:, None] != own[right]
        for band in range(rows["band"].iloc[0]):
            new &= keys[left, band][:, None] != keys[right, band]
        if not new.any():
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        a, b = np.nonzero(new & (similarity_table(rows["text"], left, right, idf.value) >= SIMILARITY))
        found = pd.DataFrame({"a": ids[left[a]], "b": ids[right[b]], "class": own[right[b]]})
        return found.drop_duplicates(["a", "class"])[["a", "b"]]

    apart = compared.join(classes, "id", "left").select("band", "key", "id", F.coalesce("component", "id").alias("class"))
    meetings = tables.write(block_meetings(tables.write(apart)))
    meetings = meetings.join(signed, "id").join(texts, "id")
    more = meetings.groupBy("band", "key", "first", "second").applyInPandas(compare_blocks, "a long, b long")
    classes = tables.write(connected_components(links.unionAll(tables.write(more))))
    linked = small_side(classes.select(F.col("id").alias("first"), F.col("component").alias("class_id")))
    firsts = docs.select("id").join(small_side(copies), "id", "left").select("id", F.coalesce("first", "id").alias("first"))
    return firsts.join(linked, "first", "left").select("id", F.coalesce("class_id", "first").alias("class_id"))

"""Merkle manifest, passage removal and tokenizer alignment against brute force, on rows built here."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellqc.llm import bpe, merkle, passages, token_alignment
from cellqc.session import arrow_batches

DOCS = "doc_id long, text string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def siblings(levels: list[list[str]], at: int) -> str:
    found = []
    for level in levels[:-1]:
        found.append(level[at ^ 1] if at ^ 1 < len(level) else "")
        at //= 2
    return "".join(found)


@pytest.mark.parametrize("bits", [2, 10])
def test_manifest_proofs_equal_plain_trees(spark, monkeypatch, bits):
    monkeypatch.setattr(merkle, "BITS", bits)  # few levels in a record make deep descents
    rng = random.Random(3)
    rows = [(3 * i, rng.choice([None, "", "é", "b"]) if i < 40 else "a", None if i % 5 == 0 else f"tä{i % 7}") for i in range(77)]
    rows += [(500, "alone", "x"), (0, "a", "same"), (0, "a", "same")]
    df = spark.createDataFrame(rows, "id long, tree string, digest string")  # names that the operator uses too
    leaf = merkle.row_digest(F.col("id"), F.col("tree"), F.col("digest"))
    manifest = merkle.build_manifest(df, "id", F.col("tree"), leaf, keep={"rank": F.col("digest")})
    got = merkle.prove(manifest).withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).collect()

    groups: dict[str | None, list] = {}
    for row in rows:
        encoded = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row]
        groups.setdefault(row[1], []).append((row[0], sha(*encoded)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([h for _, h in sorted(groups[g])]) for g in order}
    top = tree([trees[g][-1][0] for g in order])
    expected = [
        (i, h, trees[g][-1][0], siblings(trees[g], at) + siblings(top, order.index(g)))
        for g in order
        for at, (i, h) in enumerate(sorted(groups[g]))
    ]
    found = [(r.id, r.leaf, r.subroot, "".join(s.left + s.right for s in r.proof)) for r in got]
    assert sorted(found) == sorted(expected)
    assert manifest.root == top[-1][0]
    assert all(r.folded == manifest.root for r in got)

    some = merkle.prove(manifest, manifest.leaves.where("id % 7 = 0")).collect()
    assert sorted((r.id, r.leaf) for r in some) == sorted((i, h) for i, h, _, _ in expected if i % 7 == 0)


def test_manifest_of_one_row_and_of_none(spark):
    df = spark.createDataFrame([(1, "x")], DOCS)
    leaf = merkle.row_digest(F.col("doc_id"), F.col("text"))
    one = merkle.build_manifest(df, "doc_id", F.lit(None), leaf)
    assert one.root == sha("1:1", "1:x")
    assert [r.proof for r in merkle.prove(one).collect()] == [[]]
    none = merkle.build_manifest(df.where("false"), "doc_id", F.lit(None), leaf)
    assert none.root is None
    assert merkle.prove(none).count() == 0


def without_repeats(docs: list[tuple[int, str | None]], length: int) -> dict[int, bytes]:
    seen: set[bytes] = set()
    kept = {}
    for i, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        strings = [data[at : at + length] for at in range(len(data) - length + 1)]
        for at, string in enumerate(strings):
            if string in seen:
                gone[at : at + length] = b"\1" * length
        seen.update(strings)
        kept[i] = bytes(c for c, g in zip(data, gone, strict=True) if not g)
    return kept


@pytest.mark.parametrize("crowded", [1_000_000, 3])
def test_repeated_passages_go_as_in_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(passages, "CROWDED", crowded)
    monkeypatch.setattr(passages, "KEYS_PER_BLOCK", 500)
    monkeypatch.setattr(passages, "FRAGMENTS_PER_BLOCK", 300)
    rng = random.Random(5)
    shared = ["".join(rng.choices("abcdé ", k=n)) for n in (49, 50, 51, 120, 700)]
    docs = [(i, "".join(rng.choices([*shared, "x", "漢字", " ", *[f"{rng.random()}" * 4] * 3], k=6))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "-" * 9000), (203, "-" * 60 + "+"), (204, "\x00" * 55), (205, "a\x00" * 40)]
    docs += [(300, docs[7][1]), (301, docs[7][1]), (302, "ab" * 6000), (303, "b" + "ab" * 40)]
    rng.shuffle(docs)
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "starts long, text string, ids int")  # names used inside too
    monkeypatch.setattr(passages, "arrow_batches", lambda session, _: arrow_batches(session, 40))
    got = passages.drop_repeated_passages(df.repartition(3), "starts", "text").collect()
    expected = without_repeats(docs, 50)
    assert {r.id: bytes(r.kept) for r in got} == expected
    sizes = {i: len((t or "").encode()) for i, t in docs}
    for r in got:
        assert sum(r.ends) - sum(r.starts) == sizes[r.id] - len(expected[r.id])
        assert all(end < start for end, start in zip(r.ends, r.starts[1:]))


def test_long_texts_have_the_same_keys_in_slices(monkeypatch):
    rng = random.Random(8)
    texts = ["".join(rng.choices("abc ", k=n)).encode() for n in (10, 5000, 50, 49, 300)] + [b"-" * 700]

    def keys() -> dict[tuple[int, int], int]:
        runs = zip(*(c.tolist() for c in passages.keyed_runs(texts)), strict=True)
        return {(doc, start + i): key for doc, start, count, key in runs for i in range(count)}

    whole = keys()
    assert set(whole) == {(d, at) for d, t in enumerate(texts) for at in range(len(t) - 49)}
    monkeypatch.setattr(passages, "SLICE", 100)
    assert keys() == whole


def test_keys_are_dealt_evenly():
    rng = random.Random(9)
    texts = ["".join(rng.choices("abcdefgh ", k=4000)).encode() for _ in range(40)]
    sizes = Counter(passages._block(passages.keyed_runs(texts)[3], 16).tolist())
    assert set(sizes) == set(range(16))
    assert max(sizes.values()) < 1.5 * min(sizes.values())


def test_no_passages_in_an_empty_table_or_in_short_texts(spark):
    df = spark.createDataFrame([(1, "short"), (2, "short"), (3, None)], DOCS)
    assert {r.id: bytes(r.kept) for r in passages.drop_repeated_passages(df, "doc_id", "text").collect()} == {1: b"short", 2: b"short", 3: b""}
    assert passages.drop_repeated_passages(df.where("false"), "doc_id", "text").count() == 0


def plain_alignment(text: str) -> str:
    """Groups of tokens between the bytes at which tokens of both end."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    ids_a, ids_b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    ranks = bpe.encoding(bpe.read_ranks(bpe.default_rank_file()), bpe.SPLIT_PATTERN)
    names = [second.id_to_piece(j) for j in ids_b]
    pieces = [bytes([int(n[3:5], 16)]) if second.is_byte(j) else n.replace("▁", " ").encode() for j, n in zip(ids_b, names, strict=True)]
    if not text or b"".join(pieces) != (" " + text).encode():
        return ""
    ends, at = {}, 0
    for i, token in enumerate(ids_a, 1):
        at += len(ranks.decode_single_token_bytes(token))
        ends[at] = i
    groups, at, done_a, done_b = [], 0, 0, 0
    for j, piece in enumerate(pieces, 1):
        at += len(piece)
        if at in ends:
            groups.append(",".join(map(str, ids_a[done_a : ends[at]])) + "|" + ",".join(map(str, ids_b[done_b:j])))
            done_a, done_b = ends[at], j
    return ";".join(groups)


def test_alignment_and_link_counts(spark, monkeypatch):
    rng = random.Random(6)
    texts = [None, "", " ", "\n", "two  words", "äöü 漢字 🙂 <s> <|endoftext|>", "a" * 300, "▁ x", "x\x00y", "the cat", "the cat"]
    texts += ["".join(rng.choices("ab cdé漢\n .,'1", k=rng.randint(1, 60))) for _ in range(80)]
    df = spark.createDataFrame(list(enumerate(texts)), "links long, text string")  # a name that the operator uses too
    found = df.select(F.col("links").alias("id"), token_alignment.align(F.col("text")).alias("t")).select("id", "t.*").cache()
    rows = {r.id: r for r in found.collect()}
    expected = {i: plain_alignment(t or "") for i, t in enumerate(texts)}
    assert {i: r.groups for i, r in rows.items()} == expected

    linked = {i: [(int(g.split("|")[0].split(",")[-1]), int(g.split(",")[-1].split("|")[-1])) for g in e.split(";") if g] for i, e in expected.items()}
    counts = Counter(pair for pairs in linked.values() for pair in pairs)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    pairs = found.select("id", F.inline(F.arrays_zip("a", "b", "links")))
    for frequent in (100_000, 50):  # all pairs sent to every task, then some joined by a shuffle
        monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
        scores = {r.id: (r.n_links, r.n_best, r.count_sum) for r in token_alignment.link_scores(pairs).collect()}
        assert scores == {
            i: (len(p), sum(counts[x] == best[x[1]] for x in p), sum(counts[x] for x in p)) for i, p in linked.items() if p
        }


def test_alignment_of_an_empty_table(spark):
    df = spark.createDataFrame([], DOCS)
    found = df.select(F.col("doc_id").alias("id"), token_alignment.align(F.col("text")).alias("t")).select("id", "t.*")
    assert token_alignment.link_scores(found.select("id", F.inline(F.arrays_zip("a", "b", "links")))).count() == 0


def test_long_runs_of_white_space_are_single_pieces(spark):
    short = bpe.encoding(bpe.read_ranks(bpe.default_rank_file()), bpe.SPLIT_PATTERN)
    ranks = bpe.read_ranks(bpe.default_rank_file())
    for space in (" ", "\n", " \n"):
        for text in (f"a{space * 15_000}b", space * 15_000, f"a {space * 15_000}", f"{space * 15_000} b  c"):
            assert bpe.encode_text(ranks, text).tolist() == short.encode_ordinary(text)
    long = "a" + " " * 1_000_000 + "b"  # too long for the pattern
    ids = bpe.encode_text(ranks, long).tolist()
    assert short.decode(ids) == long
    assert ids[-1] == short.encode_ordinary(" b")[0]

"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows built here."""

from __future__ import annotations

import json
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellqc.llm import bpe, fingerprints, html_text, line_dedup, near_dups, packing, sharding, topk, toxicity
from cellqc.llm.token_rollup import TokenRollup, changes
from cellqc.session import work_folder

DOCS = "doc_id long, text string"


def invented_text(rng: random.Random, words: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(words))


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for k, y in enumerate(b, 1):
            new.append(min(row[k] + 1, new[-1] + 1, row[k - 1] + (x != y)))
        row = new
    return row[-1]


def test_fingerprint_likeness_equals_set_comparison(spark):
    rng = random.Random(1)
    rows = []
    for i in range(40):
        lines = [invented_text(rng, 10) for _ in range(rng.randint(1, 30))]
        edited = [line if rng.random() < 0.7 else invented_text(rng, 10) for line in lines]
        rows.append((i, "\n".join(lines), "\n".join(edited)))
    rows += [(100, None, ""), (101, "", "one"), (102, "same", "same"), (103, "a\na\na", "a")]
    got = fingerprints.compare_versions(spark.createDataFrame(rows, "k long, a string, b string"), "k", "a", ["b"])
    got = {r.k: r for r in got.collect()}
    for k, a, b in rows:
        left, right = ({p for p in (t or "").split("\n") if p} for t in (a, b))
        both = len(left) + len(right)
        assert got[k].likeness_b == pytest.approx(2 * len(left & right) / both if both else 1.0), k
        assert (got[k].fingerprint_a == got[k].fingerprint_b) == (left == right)


def test_recovered_digests_are_the_difference(spark):
    rng = random.Random(11)
    wide = [rng.getrandbits(63) for _ in range(700)]
    sets = {
        1: (list(range(50)), list(range(5, 53)), list(range(50))),  # digests that all fall into few cells at first
        2: (wide[:100], wide[2:101], wide[300:]),
        3: ([], wide[:1], []),
        4: (wide[:400], wide[200:600], wide[:399]),
    }
    rows = spark.createDataFrame([(i, *s) for i, s in sets.items()], "id long, d0 array<long>, d1 array<long>, d2 array<long>")
    rows = rows.select("*", *[fingerprints.fingerprint(F.col(f"d{i}")).alias(f"f{i}") for i in range(3)])
    found = fingerprints.differing_digests(rows, 2).collect()
    assert len(found) == len({(r.id, r.pair, r.found) for r in found})
    for i, (base, *others) in sets.items():
        for pair, other in enumerate(others, 1):
            of_pair = [r for r in found if (r.id, r.pair) == (i, pair)]
            assert {r.found for r in of_pair if r.left_only} == set(base) - set(other)
            assert {r.found for r in of_pair if r.right_only} == set(other) - set(base)


def test_bpe_round_trip_and_parts(spark):
    texts = ["", None, "it's  two\n\n spaces ", "äöü 漢字 🙂 x", "word " * 60_000, "#" * 300]
    rows = spark.createDataFrame(list(enumerate(texts)), DOCS)
    ids = rows.select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    got = {r.doc_id: r for r in ids.select("*", bpe.decode(F.col("ids")).alias("bytes")).collect()}
    plain = bpe.encoding(bpe.read_ranks(bpe.default_rank_file()), bpe.SPLIT_PATTERN)
    for i, text in enumerate(texts):
        assert bytes(got[i].bytes).decode() == (text or "")
        assert list(got[i].ids) == plain.encode_ordinary(text or "")
    assert "".join(bpe.text_parts(texts[4], 1000)) == texts[4]


def test_shards_keep_every_record_and_only_grow_into_new_ones(spark):
    rows = [(i, None if i % 7 == 0 else f"text {i % 3}", i) for i in range(500)]
    docs = spark.createDataFrame(rows, "k long, shard string, slot int")  # names that the result uses too
    placed = sharding.shuffle_into_shards(docs, "k", F.lit(1000), shards=4, bucket_bytes=20_000)
    got = placed.withColumn("more", sharding.shard_of(F.col("record.k"), 5)).collect()
    assert sorted(tuple(r.record) for r in got) == sorted(rows, key=lambda r: r[0])
    for shard in range(4):
        slots = sorted((r.slot, r.record.k) for r in got if r.shard == shard)
        assert [s for s, _ in slots] == list(range(len(slots)))
        assert [k for _, k in slots] != sorted(k for _, k in slots)
    assert all(r.more in (r.shard, 4) for r in got)
    assert sharding.shuffle_into_shards(docs.limit(0), "k", F.lit(1), 4).count() == 0


def test_near_copies_share_a_class(spark):
    rng = random.Random(5)
    rows, truth = [], {}
    for group in range(30):
        words = invented_text(rng, 200).split()
        for copy in range(rng.choice([1, 1, 2, 5])):
            edited = list(words)
            if copy:
                edited[rng.randrange(200)] = "changed"
            truth[len(rows)] = group
            rows.append((len(rows), " ".join(edited)))
    rows += [(1000, None), (1001, ""), (1002, "two words"), (1003, "two words")]
    got = {r.id: r.class_id for r in near_dups.near_duplicates(spark.createDataFrame(rows, DOCS), "doc_id", "text").collect()}
    first = {}
    for i, group in truth.items():
        assert got[i] == first.setdefault(group, i)
    assert (got[1000], got[1001], got[1002], got[1003]) == (1000, 1000, 1002, 1002)


def test_near_duplicates_equal_comparing_all_that_meet(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(4):
        base = invented_text(rng, 200).split()
        for _ in range(50):  # copies that differ from one another about as much as a class allows
            words = list(base)
            for at in rng.sample(range(200), rng.randint(1, 5)):
                words[at] = invented_text(rng, 1)
            texts.append(" ".join(words))
        for _ in range(30):  # a chain, whose ends have little in common
            for at in rng.sample(range(200), 2):
                base[at] = invented_text(rng, 1)
            texts.append(" ".join(base))
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    idf = near_dups.rarity(docs.select("text"))
    keys = np.array(near_dups.band_keys(texts, idf))
    meet = [(a, b) for a in range(len(texts)) for b in range(a) if (keys[a] == keys[b]).any()]
    alike = near_dups.similarities([texts[a] for a, _ in meet], [texts[b] for _, b in meet], idf) >= near_dups.SIMILARITY
    want = list(range(len(texts)))
    for (a, b), linked in zip(meet, alike, strict=True):
        if linked:
            low, high = sorted((want[a], want[b]))
            want = [low if c == high else c for c in want]
    got = {r.id: r.class_id for r in near_dups.near_duplicates(docs, "doc_id", "text").collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_weighted_samples_agree_as_often_as_texts_are_alike():
    idf = np.linspace(1, 2, near_dups.FREQUENCY_CELLS).astype(np.float32)
    a, b = (" ".join(f"w{i}" for i in span) for span in (range(400), range(60, 430)))
    doc, hashes, counts = near_dups.shingles([a, b])
    _, drawn = near_dups.samples(doc, hashes, counts * idf[near_dups.cells(hashes)], 1500)
    assert (drawn[0] == drawn[1]).mean() == pytest.approx(near_dups.similarities([a], [b], idf)[0], abs=0.05)


def test_line_dedup_equals_comparing_all_lines(spark):
    rng = random.Random(3)
    base = ["".join(rng.choices("abcé ", k=rng.randint(20, 34))) for _ in range(25)]

    def corrupted(line: str) -> str:  # deliberately damaged copies, made up for the test
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(line))
            line = line[:at] + rng.choice(["", "x", "é" + line[at]]) + line[at + 1 :]
        return line

    docs = [(i, "\n".join([corrupted(rng.choice(base)) for _ in range(4)] + ["short", "", "}", f"no. {i % 9}"])) for i in range(60)]
    docs += [(100, None), (101, "")]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(docs, DOCS), "doc_id", "text").collect()
    got = {r.doc_id: r.text for r in got}
    seen: list[str] = []
    for i, text in docs:
        kept = []
        for line in (text or "").split("\n"):
            if not any(map(str.isalnum, line)):
                kept.append(line)
                continue
            if len(line) < line_dedup.MIN_CHARS:
                if line not in seen:
                    kept.append(line)
            elif not any(edit_distance(line, earlier) <= line_dedup.EDITS for earlier in seen if len(earlier) >= line_dedup.MIN_CHARS):
                kept.append(line)
            seen.append(line)
        assert got[i] == (None if text is None else "\n".join(kept))


def test_packing_loses_no_token(spark):
    rng = random.Random(2)
    docs = [(i, invented_text(rng, rng.choice([0, 5, 50, 900]))) for i in range(80)] + [(100, None)]
    packed = packing.pack_documents(spark.createDataFrame(docs, DOCS), "doc_id", "text", capacity=256).collect()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    pieces = {(r.id, r.piece): r for r in packed}
    for i, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 256)):
            row = pieces.pop((i, piece))
            assert (row.start, row.length) == (start, len(ids[start : start + 256]))
            assert row.ids_crc32 == zlib.crc32(np.array(ids[start : start + 256], "<u4").tobytes())
    assert not pieces
    ends = Counter()
    for row in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 256
    assert len(ends) <= 1.05 * sum(ends.values()) / 256 + 1


def test_page_text_keeps_the_article_only(spark):
    page = (
        "<html><head><title>t</title></head><body><nav><a href='/'>Home</a></nav><div class='ad'>Buy many good things now</div>"
        "<article><h1>Title &amp; more</h1><p>First  line<br>goes\non <a href='x'>here</a>.<p>Short.</p>"
        "<div class='comments'><p>I liked this article a lot</p></div></article><footer>&copy; us</footer>"
    )
    rows = spark.createDataFrame([(1, page), (2, None), (3, "")], "text long, html string")
    got = [r.text for r in html_text.extract_text(rows, "html").orderBy("html").collect()]
    assert sorted(got) == ["", "", "Title & more\nFirst line goes on here.\nShort."]


def test_page_text_survives_wrappers_with_side_names(spark):
    rng = random.Random(9)
    title, first, second, remark = (invented_text(rng, n) for n in (6, 60, 40, 25))
    menu, text = "<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a></ul>", f"<h1>{title}</h1><p>{first}</p><p>{second}</p>"
    remarks = f"<div id='comments'><p>{remark}</p><p>{remark}</p></div>"
    pages = [
        f"<div class='content has-sidebar'>{menu}{text}{remarks}</div>",
        f"<div class='site-content no-sidebar'><article>{text}</article>{remarks}</div>",
        f"<div class='post comments-open'>{text}</div>{remarks}",
        f"<form action='/'>{menu}{text}{remarks}</form>",
        f"<div class='sidebar-layout'>{menu}<article>{text}{remarks}</article></div>",
        f"<div class='sidebar-layout'>{menu}{text}</div>{remarks}<div class='sidebar'><p>{remark}</p></div>",
        f"<nav>{menu}<main>{text}</main>{remarks}",
        f"<div>{text}</div><div id='comments'><article><p>{remark}</p></article><article><p>{remark}</p></article></div>",
        f"<article><h1>{title}</h1><div class='social-story'><p>{first}</p><p>{second}</p></div></article><footer>{remark}</footer>",
    ]
    rows = spark.createDataFrame(list(enumerate(pages)), "id long, html string")
    got = {r.id: r.text for r in html_text.extract_text(rows, "html").collect()}
    assert got == dict.fromkeys(range(len(pages)), f"{title}\n{first}\n{second}")


def test_page_text_keeps_article_parts_whose_names_hold_side_words(spark):
    rng = random.Random(10)
    long, short, remark = (invented_text(rng, n) for n in (50, 7, 25))
    parts = [
        f"<h2 id='related-work'>{short}</h2>",
        f"<h2 id='comments'>{short}</h2>",
        f"<p class='share-price'>{short}</p>",
        f"<section id='social-impact'><h3>{short}</h3><p>{long}</p></section>",
        f"<ul><li><a href='/a'>{short}</a><li><a href='/b'>{short}</a><li><a href='/c'>{short}</a></ul>",
        "<ol><li><a href='/a'>One</a></ol>",
        f"<table class='menu-prices'><tr><td>{short}</td><td>{short}</td></tr></table>",
    ]
    side = [
        f"<div class='site-footer'><p>{remark}</p></div>",
        f"<div class='relatedPosts'><a href='/'>{short}</a><p>{remark}</p></div>",
        f"<ul class='social_share'><li><a href='/'>{short}</a></ul>",
        f"<section id='comments'><p>{remark}</p></section>",
        f"<div class='box ad-banner-2'><p>{remark}</p></div>",
    ]
    pages, want = [], []
    for part in parts:
        kept = [text for text in re.sub("<[^>]*>", "\n", part).split("\n") if text]
        for extra in ["", *side]:
            pages.append(f"<nav><a href='/'>Home</a></nav><article><h1>{short}</h1><p>{long}</p>{part}<p>{long}</p>{extra}</article>")
            want.append("\n".join([short, long, *kept, long]))
    rows = spark.createDataFrame(list(enumerate(pages)), "id long, html string")
    got = {r.id: r.text for r in html_text.extract_text(rows, "html").collect()}
    for i, text in enumerate(want):
        assert got[i] == text, pages[i]


def test_top_k_equals_sorting_all_scores(spark):
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(size=(300, 6)), 1)
    vectors[50:90] = vectors[0]  # many ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6)]
    table = spark.createDataFrame(rows, "id long, v array<double>")
    got = topk.top_k(table, F.col("id") % 30 == 0, 5, "id", "v").orderBy("query_id", "rank").collect()
    whole = np.floor(vectors * 256).astype(int)
    want = []
    for q in range(0, 300, 30):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want += [(q, r, i, scores[i]) for r, i in enumerate(order, 1)]
    assert [tuple(r) for r in got] == want
    assert topk.top_k(table.limit(0), F.lit(True), 5, "id", "v").count() == 0


def test_toxicity_finds_held_out_documents_and_their_sentences():
    rng = random.Random(6)
    texts = [". ".join(invented_text(rng, 8) for _ in range(12)) for _ in range(400)]
    toxic = np.arange(400) % 4 == 0
    texts = [t.replace(". ", f" zzbad{i % 5} word. ", 1) if bad else t for i, (t, bad) in enumerate(zip(texts, toxic, strict=True))]
    model = toxicity.fit(texts[:200], toxic[:200].astype(int))
    found = np.array([model.score(t) >= toxicity.THRESHOLD for t in texts[200:]])
    assert (found == toxic[200:]).mean() > 0.97
    spans = sorted(model.sentence_scores(texts[200]), key=lambda s: -s[2])
    assert "zzbad" in texts[200][spans[0][0] : spans[0][1]]
    assert model.score(None) == model.score("") == 0


def test_toxic_sentences_are_located(spark):
    model = toxicity.ToxicityModel({"zzbad": 9.0, "zzodd": 6.6}, -7.0)
    texts = ["fine words. a zzbad one! more", "zzodd a. zzodd b. zzodd c", "all fine", "", None, "é" * 100_000 + ". zzbad"]
    rows = spark.createDataFrame(list(enumerate(texts)), "sentences long, text string")
    found = rows.select("*", toxicity.score_with_sentences(F.col("text"), model).alias("found")).collect()
    found = {r[0]: r.found for r in found}
    assert [texts[i][s.start : s.end] for i, r in sorted(found.items()) for s in r.sentences] == [" a zzbad one", " zzbad"]
    assert [r.score >= toxicity.THRESHOLD for _, r in sorted(found.items())] == [True, True, False, False, False, True]
    assert all(r.score == model.score(texts[i]) for i, r in found.items())


def test_toxicity_training_finds_planted_word(spark):
    rng = random.Random(14)
    docs = [(i, ". ".join([invented_text(rng, 6)] * 3 + ["zzbad thing"] * (i % 3 == 0))) for i in range(200)] + [(900, None), (901, "")]
    labels = [(i, int(i % 3 == 0)) for i, _ in docs[:150]] + [(900, 0), (901, None), (5000, 1)]
    model = toxicity.train(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert all((model.score(text) >= toxicity.THRESHOLD) == (i % 3 == 0) for i, text in docs[150:200])
    empty = toxicity.train(spark.createDataFrame([], DOCS), spark.createDataFrame([], "doc_id long, toxic int"))
    assert empty.score("zzbad thing") == 0


def test_token_rollup_follows_changes_and_repeats(spark):
    schema = "source string, lang string, tokenizer string, tokens int"
    first = spark.createDataFrame([("a", "en", "v1", 5), ("a", "en", "v1", 7), (None, None, "v1", 1)], schema)
    second = spark.createDataFrame([("a", "en", "v2", 6)], schema)
    rollup = TokenRollup(spark, work_folder(spark, "rollup-test"))
    assert rollup.totals().count() == 0
    assert rollup.apply("one", changes(None, first))
    assert rollup.apply("two", changes(first.where("tokens = 5"), second))
    assert not rollup.apply("two", changes(first.where("tokens = 5"), second))
    assert rollup.apply("three", changes(first.where("source is null"), None))
    assert sorted(tuple(r) for r in rollup.totals().collect()) == [("a", "en", "v1", 1, 7), ("a", "en", "v2", 1, 6)]


def test_word_tokenizer_equals_the_library_on_random_texts():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(packing.default_tokenizer())
    library.encode_special_tokens = True
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        words = packing.WordTokenizer(file.read())
    rng = random.Random(12)
    letters = "abcdeXYZ" + "éßİıǅﬁ漢가ª" + "0123²½" + ".,!'-_<>|" + "\u0307\u0301" + "     \n"
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 120))) for _ in range(3000)]
    texts += ["İ. İ, Xİ!", "it's don't we'll", "<|endoftext|> a<|startoftext|>b", "the cat's 12 3a a3"]
    for text, ids in zip(texts, words.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_plain_words_skip_the_steps_that_leave_them_as_they_are():
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        spec = file.read()
    words = packing.WordTokenizer(spec)
    rng = random.Random(4)
    made_up = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(1, 15))) for _ in range(3000)]
    whole = words._tokenizer.encode(" ".join(made_up), add_special_tokens=False).ids
    assert words._letters is not words._tokenizer
    assert np.frombuffer(next(words.encode([" ".join(made_up)])), "<u4").tolist() == whole
    # a tokenizer that changes such words keeps its steps
    assert packing._for_plain_words(json.dumps(json.loads(spec) | {"normalizer": {"type": "Replace", "pattern": {"String": "q"}, "content": "k"}})) is None


def test_new_words_of_many_texts_are_encoded_together():
    class Counted:
        def __init__(self, tokenizer):
            self.tokenizer, self.calls = tokenizer, 0

        def encode_batch_fast(self, *args, **options):
            self.calls += 1
            return self.tokenizer.encode_batch_fast(*args, **options)

    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        words = packing.WordTokenizer(file.read())
    words._tokenizer = words._letters = counted = Counted(words._tokenizer)
    letters = "abcdefghij"
    found = list(words.encode([f"{a}{b}x {b}{a}y." for a in letters for b in letters]))  # made-up words
    assert len(found) == 100 and counted.calls <= 2

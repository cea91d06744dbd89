"""Corpus jobs over the tables of one folder: each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellqc.llm import bpe, html_text, line_dedup, merkle, near_dups, packing, passages, sharding, token_alignment, topk, toxicity
from cellqc.session import WorkTables, arrow_batches, ship_package

SHARDS = 24


def send_small_batches(spark: SparkSession) -> None:
    """From now on, rows go to Python 500 at a time: token ids of ten thousand long texts would fill a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")


def token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text they decode to, as digests."""
    ship_package(spark)
    send_small_batches(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    encoded = docs.select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents written to 24 shuffled shards, and where each would lie with one more shard."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    placed = sharding.shuffle_into_shards(docs, "doc_id", size, SHARDS)
    text = F.coalesce("record.text", F.lit(""))
    return placed.select(
        "record.doc_id",
        (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        sharding.shard_of(F.col("record.doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def held_out() -> Column:
    """Labels of these documents are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> toxicity.ToxicityModel:
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.train(docs, labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity score and decision, and the sentences that offend."""
    ship_package(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = toxicity_model(spark, docs, sf_dir)
    found = toxicity.score_with_sentences(F.col("text"), model).alias("found")
    scored = docs.select("doc_id", held_out().alias("held_out"), found)
    decision = (F.col("found.score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", "held_out", "found.score", decision, "found.sentences")


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    ship_package(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_dups.near_duplicates(docs, "doc_id", "text").withColumnRenamed("id", "doc_id")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line, exactly or nearly."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    cleaned = line_dedup.drop_repeated_lines(docs, "doc_id", "text")
    return cleaned.select("doc_id", "text", F.col("lines.total").alias("n_lines"), F.col("lines.dropped").alias("n_dropped"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    ship_package(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return packing.pack_documents(docs, "doc_id", "text").withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    ship_package(spark)
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    texts = html_text.extract_text(pages, "html")
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding with all others."""
    ship_package(spark)
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    best = topk.top_k(vectors, F.col("vec_id") % 50 == 0, 5, "vec_id", "embedding")
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def distinct_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages of 50 bytes or more that an earlier document has too."""
    ship_package(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    cleaned = passages.drop_repeated_passages(docs, "doc_id", "text")
    removed = F.aggregate(F.arrays_zip("starts", "ends"), F.lit(0).cast("long"), lambda n, s: n + s["ends"] - s["starts"])
    return cleaned.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        removed.alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its links are in the corpus."""
    ship_package(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = docs.select("doc_id", token_alignment.align(F.col("text")).alias("t")).select("doc_id", "t.*")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    with arrow_batches(spark, 1000):
        found = WorkTables(spark, "aligned").write(found.withColumn("groups_sha256", digest).drop("groups"))
    pairs = found.select(F.col("doc_id").alias("id"), F.inline(F.arrays_zip("a", "b", "links")))
    scores = token_alignment.link_scores(pairs).withColumnRenamed("id", "doc_id")
    sums = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")]
    return found.join(scores, "doc_id", "left").select("doc_id", "n_a", "n_b", "n_groups", *sums, "groups_sha256")


def manifest_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's proof under the dataset's root, checked against rows of which some were tampered with."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0

    def digest(n_chars: Column) -> Column:
        return merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    leaf = digest(F.col("n_chars"))
    received = F.when(tampered, digest(F.col("n_chars") + 1))
    manifest = merkle.build_manifest(docs, "doc_id", F.col("lang"), leaf, keep={"received": received})
    root = F.lit(manifest.root)
    folded = merkle.fold(F.coalesce("kept.received", "leaf"), F.col("proof"))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    return (
        merkle.prove(manifest)
        .select(F.col("id").alias("doc_id"), "leaf", "subroot", root.alias("root"), F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"))
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )

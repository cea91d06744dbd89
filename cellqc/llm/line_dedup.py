"""Removal of lines that repeat an earlier line, exactly or with up to two edits.

A line goes if a line before it (by document id, then position) is the same or
within ``EDITS`` insertions, deletions or replacements of characters. Similar
lines are found by a segment join: a line is split into one segment more than
there may be edits, so that at least one segment survives in any similar line,
at nearly the same place. Each line puts its segments into an index by line
length and looks up its own substrings there for every length from its own to
``EDITS`` less. Lines that meet are verified with the built-in banded edit
distance inside the join, so that no list of candidate pairs is ever written.

Lines of fewer than ``MIN_CHARS`` characters go only if they repeat an earlier
one exactly, as two edits make other words of them. Lines without a letter or
digit, such as blank ones, rules and braces, always stay: they give the text its
form. A null text stays null, an empty one empty, and an empty table gives an
empty one. Document ids are unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellqc.session import WorkTables, small_side

EDITS = 2
MIN_CHARS = 20


def segment_keys(line: Column, edits: int = EDITS) -> Column:
    """Index and look-up keys of a line, as an array of ``key, indexed``.

    Look-ups keep to the places where a segment can lie if the edits before it
    and those after it together stay within the limit. A line's own segments
    serve as both.
    """
    parts = edits + 1
    chars = F.char_length(line)
    keys = []
    for shorter in range(edits + 1):
        length = chars - shorter
        size, extra = F.floor(length / parts).cast("int"), length % parts
        for i in range(parts):
            start = i * size + F.greatest(i - (parts - extra), F.lit(0)) + 1
            long = size + (F.lit(i) >= parts - extra).cast("int")
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                key = F.xxhash64(length, F.lit(i), F.substring(line, start + shift, long))
                keys.append(F.struct(key.alias("key"), F.lit(shorter == 0 and shift == 0).alias("indexed")))
    return F.array(*keys)


def lines_of(docs: DataFrame) -> DataFrame:
    """``at`` (document and position), ``line`` and its 128-bit ``digest`` for each line with a letter or digit."""
    lines = docs.select("id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    return lines.where(F.col("line").rlike(r"[\p{L}\p{N}]")).select(
        F.struct("id", "place").alias("at"),
        "line",
        F.struct(F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")).alias("digest"),
    )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``at`` of every line that repeats an earlier one; ``docs`` has ``id`` and ``text``."""
    tables = WorkTables(docs.sparkSession, "lines")
    keys = F.when(F.char_length("line") >= MIN_CHARS, segment_keys(F.col("line")))
    keyed = tables.write(lines_of(docs).select("at", "digest", keys.alias("keys")))
    places = keyed.select("at", "digest")
    firsts = places.groupBy("digest").agg(F.min("at").alias("first"), F.count("*").alias("copies"))

    # Keys that more than one distinct line has, at least one of them as an index entry.
    entries = keyed.select("digest", F.inline("keys"))
    h1 = F.col("digest.h1")
    shared = entries.groupBy("key").agg(F.min(h1).alias("low"), F.max(h1).alias("high"), F.max("indexed").alias("any"))
    shared = tables.write(shared.where("low != high and any").select("key"))
    met = tables.write(entries.join(small_side(shared), "key", "left_semi").distinct())
    involved = tables.write(met.select("digest").distinct())
    # Only lines that meet another one are read again, for their text.
    starts = lines_of(docs).join(small_side(involved), "digest", "left_semi").groupBy("digest")
    starts = tables.write(starts.agg(F.min("at").alias("first"), F.first("line").alias("line")))
    met = tables.write(met.join(small_side(starts), "digest"))
    later, earlier = met.alias("later"), met.alias("earlier")
    similar = (
        (F.col("later.key") == F.col("earlier.key"))
        & (F.col("later.indexed") | F.col("earlier.indexed"))
        & (F.col("earlier.first") < F.col("later.first"))
        & (F.levenshtein("later.line", "earlier.line", EDITS) >= 0)
    )
    near = tables.write(later.join(earlier, similar, "left_semi").select("digest").distinct())

    kept = firsts.join(near.withColumn("near", F.lit(True)), "digest", "left").where("copies > 1 or near")
    kept = tables.write(kept.select("digest", F.when(F.col("near"), None).otherwise(F.col("first")).alias("kept")))
    return places.join(small_side(kept), "digest").where(~F.col("at").eqNullSafe(F.col("kept"))).select("at")


def drop_repeated_lines(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``df`` with repeated lines taken out of its text, and the columns ``n_lines`` and ``n_dropped`` in a struct ``lines``."""
    tables = WorkTables(df.sparkSession, "dropped-lines")
    repeated = repeated_lines(df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    by_doc = repeated.groupBy(F.col("at.id").alias("_id")).agg(F.collect_list("at.place").alias("_places"))
    by_doc = tables.write(by_doc)
    lines = F.split(F.col(text_col), "\n")
    places = F.coalesce(F.col("_places"), F.array().cast("array<int>"))
    joined = df.join(small_side(by_doc), df[id_col] == by_doc["_id"], "left")
    rest = F.filter(lines, lambda _, i: ~F.array_contains(places, i))
    facts = F.struct(F.coalesce(F.size(lines), F.lit(0)).alias("total"), F.size(places).alias("dropped"))
    return joined.select(
        *[F.array_join(rest, "\n").alias(c) if c == text_col else df[c] for c in df.columns], facts.alias("lines")
    )

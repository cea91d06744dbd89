"""Document fingerprints: invertible Bloom lookup sketches of paragraph digests.

A text is cut into paragraph pieces (runs of at most twelve words that never
cross a line break) and each distinct piece gets a 64-bit digest. A sketch adds
every digest to one cell in each of three tables; a cell holds a count, the xor
of its digests and the xor of their check values. Sketches of two versions
subtract cell by cell, so that shared digests cancel. Peeling then recovers what
differs: a cell with a single digest left gives it away, which frees the
digest's other two cells. Pairs that do not peel completely are sketched again
with larger tables and other hashes until all of them do.

Nulls and empty texts have no pieces; two such texts are alike (1.0). Repeated
pieces of one text count once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellqc.session import WorkTables, small_side

PIECE = r"(?:\S{1,64}[ \t]*){1,12}"
TABLES = 3
FINGERPRINT_CELLS = 4  # of each table
SWEEPS = 4
CELLS_PER_DIGEST = 0.6  # of each table, for every digest of either version


def paragraph_digests(text: Column) -> Column:
    """The distinct 64-bit digests of a text's paragraph pieces."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0))
    return F.array_distinct(F.transform(pieces, lambda piece: F.xxhash64(F.rtrim(piece))))


def _place(digest: Column, table: int, attempt: int, cells: Column) -> Column:
    """A digest's cell in a table; fingerprints (attempt 0) take it from the digest's own bits."""
    bits = F.xxhash64(digest, F.lit(table), F.lit(attempt)) if attempt else F.shiftright(digest, 16 * table)
    return F.pmod(bits, cells).cast("int")


def _check(digest: Column) -> Column:
    return F.xxhash64(F.lit("check"), digest)


def _cell(count: Column, digest: Column, check: Column) -> Column:
    return F.struct(count.alias("count"), digest.alias("digest"), check.alias("check"))


def fingerprint(digests: Column) -> Column:
    """A sketch of fixed size: how many digests each cell has, their xor and that of their check values, table by table."""
    zero = F.lit(0).cast("long")

    def cell(table: int, place: int) -> Column:
        inside = F.filter(digests, lambda d: _place(d, table, 0, F.lit(FINGERPRINT_CELLS)) == place)
        return F.aggregate(
            inside,
            _cell(zero, zero, zero),
            lambda a, d: _cell(a["count"] + 1, a["digest"].bitwiseXOR(d), a["check"].bitwiseXOR(_check(d))),
        )

    return F.array(*[cell(t, p) for t in range(TABLES) for p in range(FINGERPRINT_CELLS)])


def fingerprint_text(sketch: Column) -> Column:
    """A fingerprint as text: count, digests and check values of each cell in hexadecimal."""
    cells = F.transform(sketch, lambda c: F.concat_ws(":", F.hex(c["count"]), F.hex(c["digest"]), F.hex(c["check"])))
    return F.array_join(cells, "-")


def _subtract_fingerprints(pairs: DataFrame, partitions: int) -> DataFrame:
    """The cells in which two fingerprints (``left`` and ``right``) differ, partitioned by id."""
    cells = F.zip_with(
        "left",
        "right",
        lambda a, b: _cell(
            a["count"] - b["count"], a["digest"].bitwiseXOR(b["digest"]), a["check"].bitwiseXOR(b["check"])
        ),
    )
    placed = F.transform(cells, lambda c, i: F.struct(i.alias("at"), c["count"].alias("count"), c["digest"].alias("digest"), c["check"].alias("check")))
    differing = F.filter(placed, lambda c: (c["count"] != 0) | (c["digest"] != 0))
    rows = pairs.select("id", "pair", differing.alias("cells")).where(F.size("cells") > 0)
    zero = F.lit(0).cast("long")
    return rows.repartition(partitions, "id").select("id", "pair", F.inline("cells")).select(
        "id",
        "pair",
        F.lit(FINGERPRINT_CELLS).alias("cells"),
        F.floor(F.col("at") / FINGERPRINT_CELLS).cast("int").alias("table"),
        (F.col("at") % FINGERPRINT_CELLS).alias("place"),
        zero.alias("found"),
        "count",
        "digest",
        "check",
        zero.alias("left_only"),
        zero.alias("right_only"),
    )


def _subtract(pairs: DataFrame, attempt: int) -> DataFrame:
    """Cells of the left sketch less the right one, sized by both digest sets; ``pairs`` is partitioned by id."""
    signed = F.concat(
        F.transform("left", lambda d: F.struct(d.alias("digest"), F.lit(1).alias("sign"))),
        F.transform("right", lambda d: F.struct(d.alias("digest"), F.lit(-1).alias("sign"))),
    )
    cells = F.ceil((F.size("left") + F.size("right")) * CELLS_PER_DIGEST * 2 ** (attempt - 1)) + 3
    rows = pairs.select("id", "pair", cells.cast("int").alias("cells"), F.explode(signed).alias("e"))
    places = F.array(*[
        F.struct(F.lit(t).alias("table"), _place(F.col("e.digest"), t, attempt, F.col("cells")).alias("place"))
        for t in range(TABLES)
    ])
    zero = F.lit(0).cast("long")
    return _add_up(
        rows.select("id", "pair", "cells", "e", F.inline(places)).select(
            "id",
            "pair",
            "cells",
            "table",
            "place",
            zero.alias("found"),
            F.col("e.sign").cast("long").alias("count"),
            "e.digest",
            _check(F.col("e.digest")).alias("check"),
            zero.alias("left_only"),
            zero.alias("right_only"),
        )
    )


def _add_up(rows: DataFrame) -> DataFrame:
    """One row for each cell that is not empty, and the ledger (table -1) of what was found."""
    return (
        rows.groupBy("id", "pair", "cells", "table", "place", "found")
        .agg(
            F.sum("count").alias("count"),
            F.bit_xor("digest").alias("digest"),
            F.bit_xor("check").alias("check"),
            F.sum("left_only").alias("left_only"),
            F.sum("right_only").alias("right_only"),
        )
        .where((F.col("table") < 0) | (F.col("count") != 0) | (F.col("digest") != 0))
    )


def _peel(cells: DataFrame, table: int, attempt: int, keep_digests: bool) -> DataFrame:
    """Take the lone digests of one table out of the other tables and into the ledger.

    A digest has one cell in a table, so going table by table removes it once.
    """
    zero = F.lit(0).cast("long")

    def row(t: Column, place: Column, found: Column, count: Column, digest: Column, check: Column, left: Column, right: Column) -> Column:
        values = [t, place, found, count, digest, check, left, right]
        names = ["table", "place", "found", "count", "digest", "check", "left_only", "right_only"]
        return F.struct(*[v.alias(n) for v, n in zip(values, names, strict=True)])

    count, digest, check = F.col("count"), F.col("digest"), F.col("check")
    same = row(*[F.col(c) for c in ("table", "place", "found", "count", "digest", "check", "left_only", "right_only")])
    ledger = row(
        F.lit(-1), F.lit(0), digest if keep_digests else zero, zero, zero, zero,
        (count == 1).cast("long"), (count == -1).cast("long"),
    )
    others = [
        row(F.lit(t), _place(digest, t, attempt, F.col("cells")), zero, -count, digest, check, zero, zero)
        for t in range(TABLES)
        if t != table
    ]
    lone = (F.col("table") == table) & (F.abs(count) == 1) & (check == _check(digest))
    rows = F.when(lone, F.array(ledger, *others)).otherwise(F.array(same))
    return _add_up(cells.select("id", "pair", "cells", F.explode(rows).alias("r")).select("id", "pair", "cells", "r.*"))


def _recover(cells: DataFrame, attempt: int, keep_digests: bool) -> DataFrame:
    """Peel subtracted sketches; ``cells_left`` above 0 says that a pair needs a larger one."""
    steps = [t for _ in range(SWEEPS) for t in range(TABLES)]
    peeled = reduce(lambda c, t: _peel(c, t, attempt, keep_digests), steps, cells)
    return peeled.groupBy("id", "pair", "found").agg(
        F.sum("left_only").alias("left_only"),
        F.sum("right_only").alias("right_only"),
        F.sum((F.col("table") >= 0).cast("long")).alias("cells_left"),
    )


def differing_digests(versions: DataFrame, others: int, keep_digests: bool = True) -> DataFrame:
    """What differs between version 0 of each row and its versions 1 to ``others``.

    ``versions`` is a stored table with a unique ``id``, the digests ``d0``,
    ``d1`` ... of each version and their fingerprints ``f0``, ``f1`` ...
    Returns ``id, pair, found, left_only, right_only``, where ``pair`` numbers
    the other version: with ``keep_digests`` a row for each digest that only one
    of the two has, else one row with their numbers. Equal sets return no row.
    """
    tables = WorkTables(versions.sparkSession, "differences")
    partitions = 3 * int(versions.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def both(kind: str) -> Column:
        return F.inline(F.array(*[
            F.struct(F.lit(i).alias("pair"), F.col(f"{kind}0").alias("left"), F.col(f"{kind}{i}").alias("right"))
            for i in range(1, others + 1)
        ]))

    cells = _subtract_fingerprints(versions.select("id", both("f")), partitions)
    solved, attempt = [], 0
    while True:
        result = tables.write(_recover(cells, attempt, keep_digests))
        failed = result.where("cells_left > 0").select("id", "pair")
        done = result.where("cells_left = 0")
        if failed.isEmpty():
            return reduce(DataFrame.unionAll, [*solved, done]).drop("cells_left")
        # One row a pair is done or not; of several, those of a failed pair are found again.
        solved.append(done.join(failed, ["id", "pair"], "left_anti") if keep_digests else done)
        attempt += 1
        unsolved = small_side(failed.groupBy("id").agg(F.collect_set("pair").alias("unsolved")))
        again = versions.join(unsolved, "id").repartition("id").select("id", "unsolved", both("d"))
        cells = _subtract(again.where(F.array_contains("unsolved", F.col("pair"))), attempt)


def compare_versions(
    df: DataFrame, id_col: str, base: str, others: list[str], keep: dict[str, Column] | None = None
) -> DataFrame:
    """Fingerprints of every text version and the likeness of each to the base version.

    Returns the id column, the columns of ``keep``, ``fingerprint_<column>`` for
    ``base`` and ``others`` and ``likeness_<column>`` for ``others``: twice the
    shared pieces over the pieces of both versions, from 0 to 1. Ids must be
    unique and not null. Columns of ``df`` that ``keep`` does not name are left
    out, so their names cannot clash.
    """
    versions = [base, *others]
    cut = df.select(
        F.col(id_col).alias("id"),
        F.struct(F.lit(0).alias("_"), *[c.alias(name) for name, c in (keep or {}).items()]).alias("kept"),
        *[paragraph_digests(F.col(c)).alias(f"d{i}") for i, c in enumerate(versions)],
    )
    sketches = [fingerprint(F.col(f"d{i}")).alias(f"f{i}") for i in range(len(versions))]
    digests = WorkTables(df.sparkSession, "fingerprints").write(cut.select("*", *sketches))
    wide = (
        differing_digests(digests, len(others), keep_digests=False)
        .groupBy("id")
        .agg(*[F.sum(F.when(F.col("pair") == i, F.col("left_only"))).alias(f"only{i}") for i in range(1, len(versions))])
    )

    def likeness(i: int) -> Column:
        both = F.col("n0") + F.col(f"n{i}")
        shared = F.col("n0") - F.coalesce(F.col(f"only{i}"), F.lit(0))
        return F.when(both == 0, 1.0).otherwise(2.0 * shared / both)

    described = digests.select(
        "id",
        "kept",
        *[F.size(f"d{i}").alias(f"n{i}") for i in range(len(versions))],
        *[fingerprint_text(F.col(f"f{i}")).alias(f"fingerprint_{c}") for i, c in enumerate(versions)],
    )
    return described.join(wide, "id", "left").select(
        F.col("id").alias(id_col),
        *[F.col("kept").getField(name).alias(name) for name in keep or {}],
        *[f"fingerprint_{c}" for c in versions],
        *[likeness(i).alias(f"likeness_{c}") for i, c in enumerate(others, 1)],
    )

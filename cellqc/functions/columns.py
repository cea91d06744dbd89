"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Division goes through ``try_divide`` because ANSI mode raises
on division by zero; a zero denominator gives null instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim leading and trailing white space (spaces, tabs, carriage returns, new lines)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalize_barcode(barcode: Column | str, is_cellranger: Column | str) -> Column:
    """Drop the trailing ``-1`` that Cell Ranger appends to its barcodes.

    Only an exact ``-1`` suffix is removed, so ``AAAC-11`` and ``AAAC-2`` stay.
    """
    b = _col(barcode)
    stripped = F.when(b.endswith("-1"), F.substring(b, F.lit(1), F.length(b) - 2))
    return F.when(_col(is_cellranger), F.coalesce(stripped, b)).otherwise(b)


def share(part: Column | str, total: Column | str) -> Column:
    """``100 * part / total`` as a double; null when the total is 0 or null."""
    return F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(total).cast("double"))


def percent_soup(n_counts: Column | str, n_counts_raw: Column | str) -> Column:
    """Ambient share removed by denoising: ``(1 - n_counts / n_counts_raw) * 100``.

    Not clamped (denoising may add counts); null when ``n_counts_raw`` is 0.
    """
    ratio = F.try_divide(_col(n_counts).cast("double"), _col(n_counts_raw).cast("double"))
    return (F.lit(1.0) - ratio) * F.lit(100.0)


def percent_spliced(spliced: Column | str, unspliced: Column | str) -> Column:
    """``100 * spliced / (spliced + unspliced)``; 0 when both are 0, null when either is null."""
    s = _col(spliced).cast("double")
    u = _col(unspliced).cast("double")
    return F.when(s.isNull() | u.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(F.try_divide(s * F.lit(100.0), s + u), F.lit(0.0))
    )


def cell_id(barcode: Column | str, sample_id: Column | str) -> Column:
    """The pooled cell id ``<barcode>-<sample_id>``."""
    return F.concat_ws("-", _col(barcode), _col(sample_id))


def second_token(c: Column | str) -> Column:
    """Text after the first ``_`` up to the next ``_``; the value itself if it has no ``_``."""
    v = _col(c)
    return F.coalesce(F.try_element_at(F.split(v, "_", -1), F.lit(2)), v)


def open_bound(text: Column | str) -> Column:
    """Parse a bound written as text; null, empty, blank and ``None`` mean open.

    Text that is neither open nor a number also gives null here; callers that
    must reject it compare with :func:`is_open_text`.
    """
    t = clean_text(text)
    return F.when(is_open_text(text), F.lit(None).cast("double")).otherwise(t.try_cast("double"))


def is_open_text(text: Column | str) -> Column:
    """True where the bound text means an open bound."""
    t = clean_text(text)
    return _col(text).isNull() | (t == F.lit("")) | (F.lower(t) == F.lit("none"))

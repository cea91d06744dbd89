"""Column expressions shared by the operators."""

from cellqc.functions.columns import (
    cell_id,
    clean_text,
    is_open_text,
    normalize_barcode,
    open_bound,
    percent_soup,
    percent_spliced,
    second_token,
    share,
)

__all__ = [
    "cell_id",
    "clean_text",
    "is_open_text",
    "normalize_barcode",
    "open_bound",
    "percent_soup",
    "percent_spliced",
    "second_token",
    "share",
]

"""Byte-level BPE encoding and decoding with a local rank file.

Token ids are those of the tiktoken library for the file's ranks and the given
split pattern, without special tokens. Long texts are encoded in parts. A part
ends before a blank or line break that follows a visible character: no match of
the pattern runs from a visible character into white space, so the parts' tokens
are the whole text's tokens. Very long runs of white space, which the pattern
cannot match, are encoded as the one piece that it would make of them. Decoding returns raw bytes, since a token may end
inside a character.

A null text encodes like an empty one, to no tokens; null ids decode to no bytes.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.pandas.functions import pandas_udf

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PART_CHARS = 100_000
SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{20000,}")


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> bytes:
    """The rank file's content, read where the job starts and sent along with its tasks."""
    with open(path, "rb") as file:
        return file.read()


@cache
def encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def text_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a text at the first safe place after every ``size`` characters."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(ranks: bytes, text: str, pattern: str = SPLIT_PATTERN) -> np.ndarray:
    """The token ids of one text."""
    bpe, ids, start = encoding(ranks, pattern), [], 0
    for run in LONG_SPACE.finditer(text):
        stop = run.end() if run.end() == len(text) else run.end() - 1  # the last blank belongs to the word after it
        ids += [bpe.encode_ordinary(part) for part in text_parts(text[start : run.start()])]
        ids.append(encoding(ranks, r"\s+").encode_ordinary(text[run.start() : stop]))
        start = stop
    ids += [bpe.encode_ordinary(part) for part in text_parts(text[start:])]
    return np.concatenate([np.array(part, np.int32) for part in ids])


def encode(text: Column, rank_file: str | None = None, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of each text as ``array<int>``."""
    ranks = _shared(read_ranks(rank_file or default_rank_file()))

    @pandas_udf("array<int>")
    def encode_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([encode_text(ranks.value, text or "", pattern) for text in texts], dtype=object)

    return encode_texts.asNondeterministic()(text)


def decode(ids: Column, rank_file: str | None = None, pattern: str = SPLIT_PATTERN) -> Column:
    """The bytes that token ids stand for."""
    ranks = _shared(read_ranks(rank_file or default_rank_file()))

    @pandas_udf("binary")
    def decode_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = encoding(ranks.value, pattern)
        for rows in batches:
            yield pd.Series([b"" if row is None else bpe.decode_bytes(row.tolist()) for row in rows], dtype=object)

    return decode_ids(ids)


def _shared(ranks: bytes) -> Broadcast[bytes]:
    """A broadcast of the rank file, whose size does not depend on the data."""
    return SparkSession.active().sparkContext.broadcast(ranks)

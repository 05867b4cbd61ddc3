"""Byte-level BPE encoding and decoding with a local rank file.

The tiktoken library does the encoding.  It matches the split pattern over a
whole text at once; long texts are therefore cut first, and only where a match
must begin in any case: at a single space between two other characters.  The
matcher fails on very long white space, so that is encoded without it.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from gaugeflow.llm.text import id_and_bytes

#: Contractions, then words, numbers and other signs with one leading space, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
#: Characters that ``\s`` matches in the split pattern, many in a row.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")
#: Encodes a whole text as one match.
UNSPLIT = r"(?s:.+)"
PIECE_CHARS = 1 << 16
ROWS = 500
ENCODED = pa.schema([("doc_id", pa.int64()), ("tokens", pa.list_(pa.int32()))])
DECODED = pa.schema([("doc_id", pa.int64()), ("tokens", pa.list_(pa.int32())), ("decoded", pa.binary())])


def encode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Returns ``doc_id`` and ``tokens`` for every document.

    Strings of special tokens are ordinary text.  Null and empty texts have no
    tokens, and an empty table gives no rows.  ``rank_file`` may be in any store
    that Spark reads; each executor gets a copy.
    """
    name = shipped(docs, rank_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, unsplit = (encoding_of(SparkFiles.get(name), split) for split in (pattern, UNSPLIT))
        for batch in batches:
            for rows in slices(batch):
                tokens = [encode_text(text.decode(), encoding, unsplit) for text in rows["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(tokens, pa.list_(pa.int32()))],
                                                 schema=ENCODED)

    return id_and_bytes(docs, id_col, text_col).mapInArrow(encode_batches, "doc_id long, tokens array<int>")


def decode(encoded: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Adds ``decoded``, the bytes that the tokens stand for.

    Bytes, because a cut list of tokens may end inside a character.  Null tokens
    decode to nothing.
    """
    name = shipped(encoded, rank_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoding_of(SparkFiles.get(name), pattern)
        for batch in batches:
            for rows in slices(batch):
                texts = [encoding.decode_bytes(tokens or []) for tokens in rows["tokens"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["tokens"].cast(pa.list_(pa.int32())), pa.array(texts, pa.binary())],
                    schema=DECODED)

    return encoded.select("doc_id", "tokens").mapInArrow(
        decode_batches, "doc_id long, tokens array<int>, decoded binary")


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, ROWS) for start in range(0, batch.num_rows, ROWS))


def shipped(rows: DataFrame, rank_file: str) -> str:
    """Sends the rank file to every executor and returns its name there."""
    rows.sparkSession.sparkContext.addFile(rank_file)
    return rank_file.rstrip("/").rsplit("/", 1)[-1]


@cache
def encoding_of(path: str, pattern: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encode_text(text: str, encoding: tiktoken.Encoding, unsplit: tiktoken.Encoding) -> list[int]:
    """Tokens of a text of any length and form."""
    tokens, start = [], 0
    for space in LONG_SPACE.finditer(text):
        # white space before other text is one match without its last character
        stop = space.end() - (space.end() < len(text))
        tokens += encode_section(text[start:space.start()], encoding)
        tokens += unsplit.encode_ordinary(text[space.start():stop])
        start = stop
    return tokens + encode_section(text[start:], encoding)


def encode_section(text: str, encoding: tiktoken.Encoding, piece_chars: int = PIECE_CHARS) -> list[int]:
    tokens, start = [], 0
    while len(text) - start > piece_chars and (cut := SAFE_CUT.search(text, start + piece_chars)):
        tokens += encoding.encode_ordinary(text[start:cut.start()])
        start = cut.start()
    return tokens + encoding.encode_ordinary(text[start:])

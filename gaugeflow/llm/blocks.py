"""Exchange of packed key lists between blocks of documents and hash buckets.

A row per key would cost more in row overhead than the keys themselves.  These
helpers pack the keys that a block sends to a bucket into one binary value.  A
bucket answers in the same order, so answers need no keys.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = 64


def block_count(rows: DataFrame, text_col: str, block_bytes: int) -> int:
    """How many blocks of about ``block_bytes`` the texts fill."""
    total = rows.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return int(total // block_bytes) + 1


def bucket_bits(blocks: int) -> int:
    """Bits that name a bucket, for about as many buckets as blocks."""
    return max(1, (blocks - 1).bit_length())


def id_ranges(rows: DataFrame, id_col: str, text_col: str, blocks: int, block_bytes: int) -> Column:
    """A column that numbers ``blocks`` ranges of ids with about equally many bytes of text.

    A text counts once for every ``MARKS``-th part of a block that it fills.  What is left
    over counts with a probability by its size, which a hash decides.
    """
    size = F.octet_length(text_col) * MARKS / block_bytes
    marks = F.floor(size + F.pmod(F.xxhash64(id_col, size), F.lit(1 << 20)) / (1 << 20)).cast("int")
    weighted = rows.select(F.explode(F.array_repeat(id_col, marks)).alias("id"))
    shares = [k / blocks for k in range(1, blocks)]
    found = weighted.agg(F.percentile_approx("id", shares, 100 * blocks + 10_000)).first()[0] if shares else []
    bounds = np.unique(np.array(found or [], np.int64))

    @F.pandas_udf("int")
    def block_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(), side="left").astype(np.int32))

    return block_of(F.col(id_col))


def packed(block: int, keys: np.ndarray, bits: int, **columns: np.ndarray) -> pd.DataFrame:
    """One row for each bucket, with the sorted 64-bit keys whose first ``bits`` bits name it.

    ``columns`` hold a number for each key and are packed alike.  The keys travel
    as the steps from one to the next, which need fewer bytes than the keys.
    """
    lowest = np.arange(2**bits, dtype=np.uint64) << np.uint64(64 - bits)
    edges = np.append(np.searchsorted(keys, lowest), len(keys))
    used = np.flatnonzero(np.diff(edges))
    ranges = [(edges[k], edges[k + 1]) for k in used]
    steps = np.diff(keys, prepend=np.uint64(0))
    first = edges[used]
    steps[first] = keys[first] - lowest[used]
    return pd.DataFrame({"bucket": used.astype(np.int32), "block": np.int32(block),
                         "data": [number_bytes(steps[a:b]) for a, b in ranges]}
                        | {name: [number_bytes(values[a:b]) for a, b in ranges] for name, values in columns.items()})


def unpacked(pdf: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """The messages in order of block, their keys end to end, and the keys in each message.

    The bits that name the bucket are zero in these keys.
    """
    pdf = pdf.sort_values("block")
    keys = [np.cumsum(numbers(data), dtype=np.uint64) for data in pdf["data"]]
    return pdf, np.concatenate(keys), np.array([len(part) for part in keys], np.int64)


def number_bytes(values: np.ndarray) -> bytes:
    """Unsigned numbers in as few bytes each as the largest needs, all lowest bytes first."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    return bytes([width]) + planes.T.tobytes()


def numbers(data: bytes) -> np.ndarray:
    """The numbers that ``number_bytes`` packed."""
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :data[0]] = planes.T
    return out.view("<u8")[:, 0]


def by_bucket(answers: pd.DataFrame) -> list[bytes]:
    """A block's answers in the order in which it sent the keys."""
    return answers.sort_values("bucket")["data"].tolist()

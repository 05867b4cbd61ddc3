"""Groups near copies by SimHash fingerprints of their word shingles.

Two fingerprints that differ in at most three bits differ in at most one bit of
their upper or their lower half.  So each half is a table: a fingerprint looks
up its own half and every half one bit away, and the full distance decides
among the matches.  For two halves one bit apart it is enough that the one
without the bit looks up the other.

Copies share one fingerprint and take part once.  A bucket returns only the
links that connect its members, never all pairs.  Buckets above ``BUCKET_ROWS``
are dealt again, by quarters of the fingerprint in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.graph import connected_components
from gaugeflow.llm.storage import stored
from gaugeflow.llm.text import id_and_bytes

SEED = 42
BUCKET_ROWS = 4000
SLICE = 1 << 16


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle: int = 3, max_distance: int = 3, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Returns ``doc_id``, ``fingerprint`` (long) and ``component_id`` for every row.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits (0 to 3); a component's id is its smallest document
    id.  Texts without words, null ones included, have fingerprint zero and are
    linked like any other.  A row without an id links nothing; it gets the
    component of the rows with its fingerprint, or null if they have no id
    either.  An empty table gives no rows.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be 0 to 3")
    prints = stored(fingerprints(docs, id_col, text_col, shingle))
    distinct = stored(prints.where("doc_id is not null").groupBy("fingerprint")
                      .agg(F.min("doc_id").alias("node")))
    components = connected_components(links(distinct, max_distance, bucket_rows))
    found = (distinct.join(components, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(found, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text, shingle) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())],
                                             ["doc_id", "fingerprint"])

    return id_and_bytes(docs, id_col, text_col).mapInArrow(compute, "doc_id long, fingerprint long")


def fingerprint(text: bytes, shingle: int) -> int:
    """The majority of each bit over the XXH64 hashes of all shingles, as a signed number."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], stops[:-1] + 1])
    width = min(shingle, len(words))
    starts, stops = starts[:len(words) - width + 1].tolist(), stops[width - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for low in range(0, len(starts), SLICE):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in
                           zip(starts[low:low + SLICE], stops[low:low + SLICE], strict=True)], ">u8")
        counts += bit_counts(hashes)
    return int(np.packbits(2 * counts > len(starts)).view(">i8")[0])


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit, highest bit first."""
    # eight one-byte counters fit a 64-bit word and hold up to 255 rows
    lanes = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
    sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
    return sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)


def probes(value: Column, width: int) -> Column:
    """A segment's value, and the value with each one of its missing bits."""
    bits = F.array(*[F.lit(1 << k) for k in range(width)])
    missing = F.filter(bits, lambda bit: value.bitwiseAND(bit) == 0)
    return F.concat(F.array(value), F.transform(missing, lambda bit: value.bitwiseOR(bit)))


def segment(width: int, index: int) -> Column:
    return F.shiftrightunsigned("fingerprint", width * index).bitwiseAND(F.lit((1 << width) - 1))


def dealt(rows: DataFrame, width: int, keys: list[str]) -> DataFrame:
    """Rows by bucket: one for every segment value that a fingerprint has or looks up."""
    segments = F.array(*[F.struct(F.lit(index).alias("index"), probes(segment(width, index), width).alias("values"))
                         for index in range(64 // width)])
    by_segment = rows.select(*keys, "fingerprint", "node", F.explode(segments).alias("segment"))
    by_value = by_segment.select(*keys, "fingerprint", "node", F.col("segment.index").alias("segment"),
                                 F.explode("segment.values").alias("value"))
    return by_value.select(F.xxhash64(*keys, "segment", "value").alias("bucket"), "fingerprint", "node")


def links(distinct: DataFrame, max_distance: int, bucket_rows: int) -> DataFrame:
    """Links that connect all fingerprints at most ``max_distance`` bits apart."""
    rows = dealt(distinct, 32, [])
    large = stored(rows.groupBy("bucket").count().where(F.col("count") > bucket_rows).select("bucket"))
    if large.isEmpty():
        return bucket_links(rows, max_distance)
    again = rows.join(large, "bucket", "left_semi").withColumnRenamed("bucket", "half")
    rest = rows.join(large, "bucket", "left_anti")
    return bucket_links(rest.unionByName(dealt(again, 16, ["half"])), max_distance)


def bucket_links(rows: DataFrame, max_distance: int) -> DataFrame:
    def connect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in whole_buckets(frames):
            yield connecting_links(pdf, max_distance)

    return (rows.repartition("bucket").sortWithinPartitions("bucket")
            .mapInPandas(connect, "a long, b long").distinct())


def whole_buckets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Joins sorted batches so that no bucket is cut."""
    kept = []
    for pdf in frames:
        if not len(pdf):
            continue
        last = pdf["bucket"].iloc[-1]
        begin = int(np.argmax(pdf["bucket"].to_numpy() == last))
        if begin:
            yield pd.concat([*kept, pdf.iloc[:begin]])
            kept = []
        elif kept and kept[-1]["bucket"].iloc[-1] != last:
            yield pd.concat(kept)
            kept = []
        kept.append(pdf.iloc[begin:])
    if kept:
        yield pd.concat(kept)


def connecting_links(pdf: pd.DataFrame, max_distance: int) -> pd.DataFrame:
    """For each bucket, links that connect the same members as all close pairs would."""
    bucket = pdf["bucket"].to_numpy()
    prints, nodes = pdf["fingerprint"].to_numpy().view(np.uint64), pdf["node"].to_numpy()
    edges = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]]))
    sizes = np.diff(edges)
    pairs = edges[:-1][sizes == 2]
    near = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_distance]
    found = [(nodes[near], nodes[near + 1])]
    for start, size in zip(edges[:-1][sizes > 2], sizes[sizes > 2], strict=True):
        found += walk(prints[start:start + size], nodes[start:start + size], max_distance)
    a, b = (np.concatenate(side) for side in zip(*found, strict=True))
    return pd.DataFrame({"a": a, "b": b})


def walk(prints: np.ndarray, nodes: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Visits each member once from a linked one, so that n members give n - 1 links at most."""
    queue: list[tuple[np.uint64, int]] = []
    while len(nodes):
        if not queue:
            queue.append((prints[0], nodes[0]))
            prints, nodes = prints[1:], nodes[1:]
        own, node = queue.pop()
        near = np.bitwise_count(prints ^ own) <= max_distance
        if near.any():
            yield np.full(near.sum(), node), nodes[near]
            queue += zip(prints[near], nodes[near], strict=True)
            prints, nodes = prints[~near], nodes[~near]

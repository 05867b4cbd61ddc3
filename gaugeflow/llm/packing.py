"""Packs tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into pieces; nothing else is.  The pieces
are dealt into groups that one task can hold.  Each group is packed by best fit,
longest first, and then improved by local search: underfull sequences exchange one
document for one, two for one, or hand a document over, as long as the squared
fill grows.  So the emptiest sequences lose their documents until some are empty.

What is still underfull goes on to the next round, where the sequences of several
groups meet.  Rounds end when a single group is left or a round fills no sequence.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gaugeflow.llm.byte_pairs import shipped, slices
from gaugeflow.llm.storage import stored
from gaugeflow.llm.text import id_and_bytes

SECTION_CHARS = 1 << 20
#: Words whose tokens a worker remembers.
WORDS = 1 << 21
STOPS = (".", ",")
GROUP_ROWS = 8192
PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids", pa.binary())])


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every document and the end token, in pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` from 0, ``start`` and ``length`` in tokens, and
    ``ids``, the tokens as little-endian unsigned 32-bit numbers.  A null or empty
    text is the end token alone.  Strings of special tokens are ordinary text.

    The tokenizer must treat spaces and line feeds as breaks that leave no token, as
    those that split words and drop white space do.  Words are then encoded once and
    remembered.  The file may be in any store that Spark reads.
    """
    name = shipped(docs, tokenizer_file)
    end = np.uint32(end_id).astype("<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = words_of_file(SparkFiles.get(name))
        for batch in batches:
            for portion in slices(batch):
                doc_ids, texts = (column.to_pylist() for column in portion.columns)
                texts = [text.decode() for text in texts]
                words.learn(texts)
                found = [pieces_of(doc_id, words.encode(text) + end, 4 * capacity) for doc_id, text in zip(doc_ids, texts)]
                columns = zip(*(piece for pieces in found for piece in pieces))
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in
                                                  zip(columns, PIECES.types)], schema=PIECES)

    return id_and_bytes(docs, id_col, text_col).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def pieces_of(doc_id: int, data: bytes, size: int) -> list[tuple]:
    return [(doc_id, number, start // 4, len(data[start:start + size]) // 4, data[start:start + size])
            for number, start in enumerate(range(0, len(data), size))]


class WordTokens:
    """Encodes texts word by word and remembers the tokens of words it met."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}

    def learn(self, texts: list[str]) -> None:
        """Encodes the words of the texts that are not known yet."""
        if len(self.known) > WORDS:
            self.known.clear()
        for section in sections(" ".join(texts)):
            new = set(split_words(section)).difference(self.known)
            # a stop after a letter is always a token of its own
            marked = {word for word in new if word[-1:] in STOPS and word[-2:-1].lower().isalpha()}
            parts = new - marked
            parts.update((word[:-1] for word in marked), STOPS)
            self.add(list(parts.difference(self.known)))
            self.known.update((word, self.known[word[:-1]] + self.known[word[-1]]) for word in marked)

    def add(self, words: list[str]) -> None:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        self.known.update((word, np.array(tokens.ids, "<u4").tobytes()) for word, tokens in zip(words, found))

    def encode(self, text: str) -> bytes:
        """Tokens of a text that was learned just before."""
        return b"".join(b"".join(map(self.known.__getitem__, split_words(section))) for section in sections(text))


def split_words(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")


def sections(text: str) -> Iterator[str]:
    """A text in sections of bounded length, as far as it has spaces."""
    start = 0
    while len(text) - start > SECTION_CHARS and (stop := text.find(" ", start + SECTION_CHARS)) >= 0:
        yield text[start:stop]
        start = stop
    yield text[start:]


@cache
def words_of_file(path: str) -> WordTokens:
    # Spark already runs a task on every core
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokens(path)


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """Adds ``sequence_id`` and ``offset``, the place of every piece in a sequence.

    No sequence is longer than ``capacity``, and its pieces follow each other without
    gaps.  Every row is a piece of its own, whatever it repeats; a length must lie
    between 1 and ``capacity``.  An empty table gives no rows.
    """
    rows = stored(pieces.withColumn("row", F.monotonically_increasing_id()))
    size = F.col(length_col).cast("int").alias("length")
    places = [rows.where(size == capacity).select("row", F.col("row").alias("sequence_id"),
                                                  F.lit(0).cast("long").alias("offset"))]
    open_rows = rows.where(size < capacity).select("row", size, F.lit(None).cast("long").alias("sequence_id"))
    state, groups = None, 2
    while groups > 1:
        count, sequences = open_rows.agg(F.count(F.lit(1)), F.countDistinct("sequence_id")).first()
        if state == (count, sequences):
            break
        state, groups = (count, sequences), -(-count // GROUP_ROWS)
        # pieces of one sequence stay together
        group = F.pmod(F.xxhash64(F.coalesce("sequence_id", "row"), F.lit(len(places))), F.lit(max(groups, 1)))
        packed = stored(open_rows.groupBy(group.alias("group"))
                        .applyInPandas(lambda pdf: packed_group(pdf, capacity),
                                       "row long, length int, sequence_id long, offset long, room int"))
        underfull = packed.where("room > 0")
        places.append(packed.where("room = 0").select("row", "sequence_id", "offset"))
        open_rows = underfull.select("row", "length", "sequence_id")
    places.append(underfull.select("row", "sequence_id", "offset"))
    found = places[0]
    for more in places[1:]:
        found = found.unionByName(more)
    return rows.join(found, "row").drop("row")


def packed_group(pdf: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Packs the pieces of a group; pieces that have a sequence start from there."""
    pdf = pdf.sort_values(["length", "row"], ascending=[False, True], ignore_index=True)
    length = pdf["length"].to_numpy(np.int64)
    if pdf["sequence_id"].isna().any():
        bins = best_fit(length, capacity)
    else:
        bins = np.unique(pdf["sequence_id"], return_inverse=True)[1]
    bins = improved(length, bins, capacity)
    pdf["bin"], pdf["room"] = bins, (capacity - np.bincount(bins, length))[bins].astype(np.int32)
    of_bin = pdf.groupby("bin")
    pdf["sequence_id"] = of_bin["row"].transform("min")
    pdf["offset"] = of_bin["length"].cumsum() - pdf["length"]
    return pdf[["row", "length", "sequence_id", "offset", "room"]]


def best_fit(length: np.ndarray, capacity: int) -> np.ndarray:
    """Puts each piece, in the given order, where it leaves the least room."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit n is set if a sequence has room for n more tokens
    bins, count = np.empty(len(length), np.int64), 0
    for piece, size in enumerate(length.tolist()):
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, count = capacity, count, count + 1
        by_room[room - size].append(chosen)
        rooms |= 1 << (room - size)
        bins[piece] = chosen
    return bins


def improved(length: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Exchanges pieces between underfull sequences until no emptier one can give more."""
    bins = bins.copy()
    fill = np.bincount(bins, length).astype(np.int64)
    count = 0
    while count != (count := np.count_nonzero(fill)):
        for donor in np.argsort(fill, kind="stable"):
            while 0 < fill[donor] < capacity and (exchange := best_exchange(length, bins, fill, donor, capacity)):
                given, taken, receiver = exchange
                gain = length[given].sum() - length[taken].sum()
                bins[given], bins[taken] = receiver, donor
                fill[receiver] += gain
                fill[donor] -= gain
    return np.unique(bins, return_inverse=True)[1]


def best_exchange(length: np.ndarray, bins: np.ndarray, fill: np.ndarray, donor: int,
                  capacity: int) -> tuple[list[int], list[int], int] | None:
    """The exchange that moves most tokens from a sequence to one that ends up fuller.

    Returns the pieces that the donor gives, those that it takes back, and the other
    sequence.  It gives one piece for none or one, or two for one.
    """
    own = np.flatnonzero(bins == donor)
    sizes, first = np.unique(length[own], return_index=True)
    one, two = np.triu_indices(len(sizes))
    repeated = np.bincount(np.searchsorted(sizes, length[own])) > 1
    possible = (one != two) | repeated[one]
    pairs, pair_at = np.unique((sizes[one] + sizes[two])[possible], return_index=True)
    room = capacity - fill
    others = np.flatnonzero((room[bins] > 0) & (bins != donor))
    receivers = np.flatnonzero((room > 0) & (fill > 0) & (np.arange(len(fill)) != donor))
    best, found = 0, None
    for offers, taken, target in ((sizes, None, receivers), (sizes, others, bins[others]), (pairs, others, bins[others])):
        if not len(offers) or not len(target):
            continue
        back = 0 if taken is None else length[taken]
        offer = np.searchsorted(offers, back + room[target], side="right") - 1
        gain = np.where(offer >= 0, offers[offer] - back, 0)
        gain[fill[target] + gain <= fill[donor]] = 0
        top = int(gain.argmax())
        if gain[top] > best:
            best = int(gain[top])
            found = offers is pairs, int(offer[top]), [] if taken is None else [int(taken[top])], int(target[top])
    if found is None:
        return None
    is_pair, offer, taken, receiver = found
    if not is_pair:
        return [int(own[first[offer]])], taken, receiver
    k = np.flatnonzero(possible)[pair_at[offer]]
    a = own[first[one[k]]]
    b = own[length[own] == sizes[two[k]]][-1]
    return [int(a), int(b)], taken, receiver

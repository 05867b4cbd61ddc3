"""Digests that the corpus jobs return, computed again for every document of a small table."""

import hashlib
import os
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from gaugeflow.llm import byte_pairs, jobs
from gaugeflow.sources import read_table


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def documents(spark, tables):
    return {r.doc_id: r for r in read_table(spark, tables, "documents").collect()}


def test_manifest_exposes_every_change(spark, tables, documents):
    found = jobs.dataset_manifest(spark, tables).collect()
    assert sorted(r.doc_id for r in found) == sorted(documents) and len({r.root for r in found}) == 1
    for r in found:
        doc = documents[r.doc_id]
        values = (doc.doc_id, doc.source, doc.lang, doc.n_chars, doc.text)
        assert r.leaf == sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))
        capitals = any("A" <= sign <= "Z" for sign in doc.text or "")
        assert r.verified == (r.folded_root == r.root) == (not capitals or zlib.crc32(str(doc.doc_id).encode()) % 3 != 0)


def test_token_digests(spark, tables, documents):
    encoding: tiktoken.Encoding = byte_pairs.encoding_of(jobs.default_rank_file(), byte_pairs.SPLIT_PATTERN)
    for r in jobs.token_digests(spark, tables).collect():
        text = documents[r.doc_id].text or ""
        ids = encoding.encode_ordinary(text)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(",".join(map(str, ids))), sha(text))


def test_packed_pieces(spark, tables, documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_TOKENIZER))
    want = {}
    for doc_id, doc in documents.items():
        ids = np.array(tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [jobs.END_OF_DOCUMENT], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start:start + 4096]
            want[doc_id, piece] = start, len(part), zlib.crc32(part.tobytes())
    found = jobs.packed_sequences(spark, tables).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in found} == want
    assert len({r.sequence_id for r in found}) <= sum(r.length for r in found) // 4096 + 2

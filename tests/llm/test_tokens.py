"""Token ids, shards and packing against the tokenizers library itself."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from storepulse.llm import packing, token_store
from storepulse.llm.tokens import TokenEncoder, tokenizer_path

# Made-up texts with unusual white space, symbols and a special token.
TEXTS = ["", None, " ", "  ", "a b", " a", "a ", "a  b", "a \nb", "a\n b", "a\n \nb", "a\n ", "x <|endoftext|> y", "\t",
         "don't  we'll", "é ü\u3000 z", "a\x85 b", "one two, three. One two!\n" * 40, "word " * 5000, "!!! ! !"]


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder(tokenizer_path())


def ids_of(encoder, text):
    return encoder.library.encode(text or "", add_special_tokens=False).ids + [0]


def test_ids_equal_those_of_the_library(encoder):
    ids, counts = encoder.encode(pa.array(TEXTS))
    parts = np.split(ids, np.cumsum(counts)[:-1])
    assert [p.tolist() for p in parts] == [ids_of(encoder, t) for t in TEXTS]


def test_compressed_ids_and_ranges_come_back(encoder):
    ids, _ = encoder.encode(pa.array(TEXTS * 3))
    rules, lengths, symbols = token_store.compress(ids)
    assert len(rules) and len(symbols) < len(ids) / 2
    assert (token_store.decompress(rules, lengths, symbols) == ids).all()
    for start, stop in ((0, 1), (7, 300), (len(ids) - 5, len(ids)), (4000, 4001)):
        assert (token_store.decompress(rules, lengths, symbols, start, stop) == ids[start:stop]).all()


def test_shards_keep_order_and_ids(spark, encoder, tmp_path):
    rows = [(100 - i, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    token_store.write_token_shards(docs, str(tmp_path / "shards"))
    at = 0
    for row in token_store.read_token_shards(spark, str(tmp_path / "shards")).orderBy("doc_id").collect():
        expected = ids_of(encoder, TEXTS[100 - row.doc_id])
        assert (row.start, row.n_tokens) == (at, len(expected))
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        at += row.n_tokens


def test_packing_places_each_token_once_without_gaps(spark, encoder):
    rows = [(i, t, 0) for i, t in enumerate(TEXTS * 2)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, offset int")).collect()
    documents, sequences = {}, {}
    for p in pieces:
        documents.setdefault(p.doc_id, []).append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for key, text, _ in rows:
        found = sorted(documents[key])
        assert sum((ids for _, ids in found), []) == ids_of(encoder, text)
    padding = 0
    for parts in sequences.values():
        total = 0
        for offset, length in sorted(parts):
            assert offset == total
            total += length
        assert total <= packing.SEQUENCE_TOKENS
        padding += 0 if total & (total - 1) == 0 else packing.SEQUENCE_TOKENS - total
    assert padding < 0.01 * sum(p.length for p in pieces)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs).count() == 0
    token_store.write_token_shards(docs, str(tmp_path / "none"))
    assert token_store.read_token_shards(spark, str(tmp_path / "none")).count() == 0

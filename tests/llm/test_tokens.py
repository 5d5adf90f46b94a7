"""Test token encoding, decoding and storage against the `tokenizers` library run on full texts."""

import hashlib
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from rowsieve.llm import bpe, jobs, tokens, word_table
from rowsieve.llm.arrays import ID_DTYPE
from rowsieve.llm.token_store import read_token_store, write_token_store
from tests.llm.corpus import (
    BYTE_TOKENIZER,
    EDGE_CASE_TEXTS,
    WORD_TOKENIZER,
    collect_by_id,
    make_documents_df,
    random_text,
    table,
)
from tests.support import records, read_table_rows

REFERENCE_TOKENIZERS = {
    path: Tokenizer.from_file(path) for path in (WORD_TOKENIZER, BYTE_TOKENIZER)
}
ENCODERS = [
    (encoder_cls(Path(path).read_text("utf-8")), REFERENCE_TOKENIZERS[path])
    for path in REFERENCE_TOKENIZERS
    for encoder_cls in (tokens.TextEncoder, bpe.BytePairCodec)
]
FRAGMENTS = st.sampled_from(
    ["'s", "'", " ", "\n", "<|endoftext|>", "the", "É", "\u0301", "9", "."]
)
TEXTS = st.lists(
    FRAGMENTS | st.text(max_size=6) | st.text(st.characters(max_codepoint=255))
).map("".join)
SMALL_ALPHABET_TEXTS = st.text("JjAas'.,!<|é»\u030c\u00a0\x00 \n", max_size=40)


def reference_token_ids(text, path=WORD_TOKENIZER):
    return REFERENCE_TOKENIZERS[path].encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500)
@given(TEXTS)
def test_encoding_matches_reference_tokenizer(text):
    for encoder, reference in ENCODERS:
        ids = np.frombuffer(encoder.encode(text.encode()), ID_DTYPE)
        assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids
        if isinstance(encoder, bpe.BytePairCodec):
            assert encoder.decode(ids[1:]) == reference.decode(
                ids[1:], skip_special_tokens=False
            )


@settings(max_examples=500)
@given(st.lists(TEXTS | SMALL_ALPHABET_TEXTS, max_size=4))
def test_batch_encoding_matches_reference_tokenizer(texts):
    for encoder, reference in ENCODERS:
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        for _ in ("unseen", "seen"):
            encoded = encoder.encode_all([text.encode() for text in texts])
            assert encoded == list(map(tokens.pack_ids, expected))


@pytest.mark.parametrize("max_bytes", [0, tokens.MAX_BYTES_AT_ONCE])
def test_encoding_handles_hash_collisions_and_shared_prefixes(monkeypatch, max_bytes):
    monkeypatch.setattr(word_table, "SLOTS", 7)
    monkeypatch.setattr(tokens, "MAX_BYTES_AT_ONCE", max_bytes)
    encoder = tokens.TextEncoder(Path(WORD_TOKENIZER).read_text("utf-8"))
    shared_prefix_words = [
        letter * n for letter in "a\x00" for n in (*range(20), *range(20, 0, -1))
    ]
    for text in [
        *shared_prefix_words,
        *EDGE_CASE_TEXTS[1:],
        *(random_text(50, seed % 3) for seed in range(9)),
    ]:
        assert encoder.encode_all([text.encode()]) == [
            tokens.pack_ids(reference_token_ids(text))
        ]


@settings(max_examples=200)
@given(st.text("aehtnr-", min_size=1, max_size=80))
def test_heap_merge_matches_scan_merge(word):
    codec = ENCODERS[1][0]
    ids = [codec.vocabulary[letter] for letter in word]
    rules = (codec.rank_of, codec.merged)
    assert bpe.merge_by_heap(list(ids), *rules) == bpe.merge_by_scanning(ids, *rules)


def test_word_cache_is_bounded(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_CACHED_WORDS", 10)
    encoder = tokens.TextEncoder(Path(WORD_TOKENIZER).read_text("utf-8"))
    text = random_text(200, 1)
    assert encoder.encode(text.encode()) == tokens.pack_ids(reference_token_ids(text))
    assert encoder.by_words and len(encoder) == 10


@pytest.mark.parametrize("path", REFERENCE_TOKENIZERS)
def test_encodes_and_decodes_edge_case_rows(spark, path):
    texts = [*EDGE_CASE_TEXTS, random_text(200_000, 2), "x" * 100_000]
    docs = make_documents_df(spark, [*enumerate(texts), (3, texts[3]), (None, "no id")])
    encoded = bpe.encode_texts(docs, path, round_trip=True)
    rows = records(encoded)
    assert sorted(row["doc_id"] for row in rows) == sorted([*range(len(texts)), 3])
    decoded = {
        row["doc_id"]: row["text"] for row in records(bpe.decode_ids(encoded, path))
    }
    for row in rows:
        assert row["ids"] == reference_token_ids(texts[row["doc_id"]], path)
        expected = REFERENCE_TOKENIZERS[path].decode(
            row["ids"], skip_special_tokens=False
        )
        assert row["decoded"] == decoded[row["doc_id"]] == expected


def test_decoding_skips_null_and_unknown_ids(spark):
    rows = [(0, None), (1, []), (2, [None, 320, -1, 10**6])]
    df = table(spark, rows, doc_id=pa.int64(), tokens=pa.list_(pa.int32()))
    decoded = collect_by_id(
        bpe.decode_ids(df.withColumn("ids", df.tokens), WORD_TOKENIZER)
    )
    assert [decoded[n]["text"] for n in range(3)] == ["", "", "a</w>"]


def test_round_trip_job_digests_match_reference(spark, sample_data):
    actual = collect_by_id(jobs.byte_pair_round_trip(spark, sample_data))
    for doc in read_table_rows(sample_data, "documents"):
        ids = reference_token_ids(doc["text"])
        decoded = REFERENCE_TOKENIZERS[WORD_TOKENIZER].decode(
            ids, skip_special_tokens=False
        )
        digests = [
            hashlib.sha256(s.encode()).hexdigest()
            for s in (" ".join(map(str, ids)), decoded)
        ]
        assert list(actual[doc["doc_id"]].values())[1:] == [len(ids), *digests]


def test_token_store_returns_all_documents_in_order(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(250_000, 3),
        *(random_text(30, seed) for seed in range(300)),
    ]
    rows = [(7 * n - 50, text) for n, text in enumerate(texts)] + [
        (-43, "twice"),
        (-43, "twice"),
    ]
    write_token_store(
        make_documents_df(spark, [*rows, (None, "x")]), str(tmp_path), WORD_TOKENIZER, 1
    )
    stored = sorted(
        records(read_token_store(spark, str(tmp_path))), key=lambda r: r["start"]
    )
    start = 0
    for row, (doc_id, text) in zip(stored, sorted(rows), strict=True):
        ids = [*reference_token_ids(text), 1]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (
            doc_id,
            start,
            len(ids),
        )
        assert row["ids"] == tokens.pack_ids(ids)
        start += len(ids)
    filtered_rows = records(
        read_token_store(spark, str(tmp_path), doc_ids=[90, 2001, 5])
    )
    assert sorted(filtered_rows, key=lambda r: r["start"]) == [
        r for r in stored if r["doc_id"] in (90, 2001)
    ]


def test_token_store_job_matches_reference_and_compresses(spark, sample_data):
    actual = collect_by_id(jobs.stored_token_ids(spark, sample_data))
    start = 0
    for doc in sorted(
        read_table_rows(sample_data, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = [*reference_token_ids(doc["text"]), 1]
        expected = [start, len(ids), zlib.crc32(tokens.pack_ids(ids))]
        assert list(actual[doc["doc_id"]].values())[1:4] == expected
        start += len(ids)
    assert sum(row["n_stored_bytes"] for row in actual.values()) < 1.5 * start


def test_token_store_rejects_mismatched_dictionary(spark, tmp_path):
    write_token_store(
        make_documents_df(spark, [(1, "one")]), str(tmp_path), WORD_TOKENIZER, 1 << 20
    )
    (row,) = records(read_token_store(spark, str(tmp_path)))
    assert row["ids"] == tokens.pack_ids([*reference_token_ids("one"), 1 << 20])
    mismatched = pq.read_table(tmp_path / "dictionary").set_column(
        2, "content", [[bytes(64)]]
    )
    spark.createDataFrame(mismatched).write.parquet(
        str(tmp_path / "dictionary"), mode="overwrite"
    )
    with pytest.raises(PythonException, match="another dictionary"):
        read_token_store(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    empty_df = make_documents_df(spark, [])
    write_token_store(empty_df, str(tmp_path), WORD_TOKENIZER, 1)
    assert read_token_store(spark, str(tmp_path)).isEmpty()
    assert bpe.encode_texts(empty_df, WORD_TOKENIZER).isEmpty()

"""Test held-out accuracy and compare hypervector cosine similarity with exact trigram counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rowsieve.llm import jobs
from rowsieve.llm.language_id import (
    CHANCE_COSINE,
    accumulate_profiles,
    identify_languages,
    train_language_profiles,
)
from tests.llm.corpus import collect_by_id, make_documents_df, random_text, table
from tests.support import records, read_table_rows

ALPHABETS = {"el": "αεικλμνοπστ", "en": "aehinorst", "ru": "аеиклмнопст"}


def make_labelled_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())


def test_profiles_preserve_trigram_cosine_similarity():
    texts = [
        random_text(200, 1, "abcd"),
        random_text(300, 2, "abcd").upper() + "?!",
        random_text(50, 3, "wxyz"),
    ]
    padded = [f" {text.lower().strip('?!')} " for text in texts]
    counts = [Counter(text[i : i + 3] for i in range(len(text) - 2)) for text in padded]
    vectors = accumulate_profiles([text.encode() for text in texts], np.arange(3), 3)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for other in (1, 2):
        dot_product = sum(
            math.sqrt(n * counts[other][trigram]) for trigram, n in counts[0].items()
        )
        exact_cosine = dot_product / math.sqrt(
            counts[0].total() * counts[other].total()
        )
        assert vectors[0] @ vectors[other] == pytest.approx(
            exact_cosine, abs=4 * CHANCE_COSINE
        )


def test_handles_edge_case_rows(spark):
    training_rows = [
        (n, random_text(300, n, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(5)
    ]
    ignored_rows = [(1, random_text(999, 1), None), (2, None, "xx"), (3, "123", "yy")]
    tied_rows = [
        (doc_id, text, "ru2") for doc_id, text, lang in training_rows if lang == "ru"
    ]
    profiles = train_language_profiles(
        make_labelled_df(spark, training_rows + ignored_rows + tied_rows)
    )
    assert profiles.languages == ("el", "en", "ru", "ru2")

    cases = {
        0: (None, "und"),
        1: ("", "und"),
        2: ("12 + 3 = 15 🙂 ²", "und"),
        3: (random_text(8, 50, ALPHABETS["el"]).upper(), "el"),
        4: ("1 " * 600_000 + random_text(30, 51, ALPHABETS["en"]), "en"),
    }
    rows = [(doc_id, text) for doc_id, (text, _) in cases.items()]
    predictions = records(
        identify_languages(
            make_documents_df(spark, [*rows, rows[3], (None, "a")]), profiles
        )
    )
    assert len(predictions) == len(rows) + 1
    for row in predictions:
        assert row["lang_pred"] == cases[row["doc_id"]][1]
        assert 0 <= row["score"] <= 1 and (row["score"] == 0) == (
            row["lang_pred"] == "und"
        )
    (unseen_letter_row,) = records(
        identify_languages(make_documents_df(spark, [(1, "語")]), profiles)
    )
    assert unseen_letter_row["lang_pred"] in profiles.languages


def test_handles_empty_tables(spark):
    profiles = train_language_profiles(make_labelled_df(spark, []))
    assert identify_languages(make_documents_df(spark, []), profiles).isEmpty()
    (row,) = records(
        identify_languages(make_documents_df(spark, [(1, "words")]), profiles)
    )
    assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="more than 2"):
        train_language_profiles(
            make_labelled_df(spark, [(n, "text", str(n)) for n in range(3)]),
            max_languages=2,
        )


def test_job_is_accurate_on_held_out_documents(spark, sample_data):
    predictions = collect_by_id(jobs.document_languages(spark, sample_data))
    is_correct = []
    for doc in read_table_rows(sample_data, "documents"):
        row = predictions[doc["doc_id"]]
        assert row["held_out"] == (zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2)
        is_correct += [row["lang_pred"] == doc["lang"]] * row["held_out"]
    assert np.mean(is_correct) > 0.97

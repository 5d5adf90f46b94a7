"""End-to-end pipeline tests on synthetic documents, with one case targeting each stage."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    collect_by_id,
    apply_random_edits,
    random_text,
)
from tests.llm.test_packing import check_packing_and_get_padding_ratio
from tests.support import records

SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_chars": pa.int64(),
    }
    | {name: pa.string() for name in CONFLICTING_COLUMN_NAMES}
)


def write_documents(output_dir, rows):
    docs = [
        {"doc_id": doc_id, "text": text, "lang": lang, "n_chars": 0}
        for doc_id, text, lang in rows
    ]
    pq.write_table(pa.Table.from_pylist(docs, SCHEMA), output_dir / "documents.parquet")
    return str(output_dir)


def unpack_sequences(sequences_df):
    for sequence in records(sequences_df):
        ends = [*sequence["offsets"][1:], sequence["n_tokens"]]
        assert len(sequence["ids"]) == 4 * 4096 or sequence["n_tokens"].bit_count() == 1
        spans = zip(
            *map(sequence.get, ("doc_ids", "starts", "offsets")), ends, strict=True
        )
        for doc_id, start, offset, end in spans:
            yield {
                **{
                    "doc_id": doc_id,
                    "start": start,
                    "length": end - offset,
                    "offset": offset,
                },
                "ids_crc32": zlib.crc32(sequence["ids"][4 * offset : 4 * end]),
                "sequence_id": sequence["sequence_id"],
            }


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    clean = {n: random_text(20 + 40 * n, n) for n in range(12)} | {
        12: random_text(40_000, 12)
    }
    passage = random_text(70, 100)
    overlapping = {
        20: f"first own words-{passage}",
        21: f"{passage}+{random_text(200, 101)}",
    }
    duplicates = {30: clean[5], 31: apply_random_edits(clean[9], 3, 0)}
    invalid = {
        40: None,
        41: "",
        42: "1234 ... 5678",
        43: random_text(300, 102, "αβγδεζηθ"),
    }
    rows = [
        (doc_id, text, "xx" if 0 < doc_id < 40 else None)
        for doc_id, text in (clean | overlapping | duplicates | invalid).items()
    ]
    data_dir = write_documents(
        tmp_path, [*rows, rows[3], (None, random_text(50, 103), "xx")]
    )

    trimmed = {20: "first own words-", 21: f"+{random_text(200, 101)}"}
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected = [clean | overlapping | duplicates, clean | overlapping, clean | trimmed]
    for (name, stage), texts in zip(corpus_pipeline.STAGES, expected, strict=False):
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert docs_df.columns == SCHEMA.names
        assert {
            doc_id: row["text"] for doc_id, row in collect_by_id(docs_df).items()
        } == texts
    assert all(row["n_chars"] == len(row["text"]) for row in records(docs_df))
    chunks = list(unpack_sequences(corpus_pipeline.run(spark, data_dir)))
    for chunk in chunks:
        chunk["doc_tokens"] = sum(
            c["length"] for c in chunks if c["doc_id"] == chunk["doc_id"]
        )
    assert check_packing_and_get_padding_ratio(chunks, clean | trimmed, 4096) < 0.1


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).isEmpty()


def test_unlabelled_corpus_raises_instead_of_dropping_all_documents(spark, tmp_path):
    with pytest.raises(ValueError, match="no language can be learned"):
        corpus_pipeline.run(
            spark, write_documents(tmp_path, [(1, random_text(50, 0), None)])
        )

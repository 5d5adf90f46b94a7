"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last preserve the columns of `docs`. The first stage drops rows with a null
`doc_id`, and later stages see one row per `doc_id`. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.frames import quote
from rowsieve.llm import jobs
from rowsieve.llm.language_id import (
    CHANCE_COSINE,
    identify_languages,
    train_language_profiles,
)
from rowsieve.llm.near_duplicates import find_near_duplicates
from rowsieve.llm.packing import assemble_sequences
from rowsieve.llm.repeats import remove_repeats
from rowsieve.llm.tables import join_materialized, deduplicate_by_id
from rowsieve.storage import Workspace

# A text's language similarity score must be more than this many standard deviations above chance.
# This gives a false positive rate of about 1 in 30,000 per language for unrelated text.
MIN_EVIDENCE = 4

PAD_ID = 0


def _exclude_docs(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    ids = Workspace(docs.sparkSession, "dropped").save(
        excluded_df.select("doc_id"), "ids"
    )
    return join_materialized(docs, ids, "doc_id", "left_anti").select(
        *map(quote, docs.columns)
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in `lang`.

    Language profiles are trained on the labelled documents. Raises `ValueError` if some texts
    contain letters but none of those is labelled, since the entire corpus would be dropped.
    """
    docs = deduplicate_by_id(docs)
    profiles = train_language_profiles(docs)
    if (
        not profiles.languages
        and not docs.filter(F.col("text").rlike(r"\p{L}")).isEmpty()
    ):
        raise ValueError(
            "no document has both letters and a lang, so no language can be learned"
        )
    predictions = identify_languages(docs, profiles)
    return _exclude_docs(
        docs, predictions.filter(F.col("score") <= MIN_EVIDENCE * CHANCE_COSINE)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate cluster, and all texts without words."""
    docs = deduplicate_by_id(docs)
    return _exclude_docs(docs, find_near_duplicates(docs).filter("NOT kept"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all 200-byte passages that occur more than once, and recompute `n_chars`.

    Documents consisting only of repeated passages are dropped. Null and empty texts are kept.
    """
    cleaned_df = remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its padded token ids and source documents.

    A null text is treated as empty and contributes only its end-of-document token.
    """
    return assemble_sequences(jobs.pack_with_defaults(docs), PAD_ID)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table, materializing the output of each stage."""
    workspace = Workspace(spark, "corpus")
    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = workspace.save(stage(spark, docs, sf_dir), name)
    return docs

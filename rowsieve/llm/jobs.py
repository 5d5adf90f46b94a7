"""Predefined jobs that apply each operator to a full table in a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, source), `embeddings` (vec_id, embedding, label),
`pages` (page_id, url) and `labels` (doc_id, quality, toxic). If an operator's output is as large
as its input, the job returns checksums instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve import storage
from rowsieve.llm.alignment import align_tokens, summarise_alignment
from rowsieve.llm.bpe import encode_texts
from rowsieve.llm.embedding_duplicates import find_embedding_duplicates
from rowsieve.llm.filter_audit import audit_filters
from rowsieve.llm.language_id import identify_languages, train_language_profiles
from rowsieve.llm.language_model import score_documents, train_language_model
from rowsieve.llm.near_duplicates import find_near_duplicates
from rowsieve.llm.neighbours import build_index, nearest_neighbours
from rowsieve.llm.packing import pack_documents
from rowsieve.llm.repeats import find_repeats
from rowsieve.llm.sharding import assign_shards
from rowsieve.llm.tables import in_fold
from rowsieve.llm.token_store import read_token_store, write_token_store
from rowsieve.llm.tokens import tokenizer_path
from rowsieve.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls, extract_path
from rowsieve.operators.skew import lookup_join
from rowsieve.storage import Workspace

TOKENIZER = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# A single-file table below this size yields too few input partitions to use all cores.
_SMALL_FILE_BYTES = 128 << 20


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(storage.join(data_dir, f"{name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read(spark, data_dir, "documents")
    path = storage.join(data_dir, "documents.parquet")
    if (
        len(docs.inputFiles()) == 1
        and storage.size_in_bytes(spark, path) < _SMALL_FILE_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on 80% of the documents and score all of them."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 1)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back each one's offset and checksum."""
    path = Workspace(spark, "token-store").path("store")
    write_token_store(
        read(spark, data_dir, "documents"), path, tokenizer_path(TOKENIZER), end_id=1
    )
    return read_token_store(spark, path).select(
        "doc_id",
        "start",
        "n_tokens",
        F.crc32("ids").alias("ids_crc32"),
        "n_stored_bytes",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return find_near_duplicates(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language profiles on 75% of the documents and predict every document's language."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    predictions = identify_languages(
        docs, train_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def pack_with_defaults(docs: DataFrame) -> DataFrame:
    """Pack `docs` into sequences of 4,096 tokens and return the document pieces."""
    return pack_documents(docs, tokenizer_path(TOKENIZER), end_id=2)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return each piece's position and checksum."""
    return pack_with_defaults(read_documents(spark, data_dir)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings and summarise each document's remaining text."""
    return find_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to host reputation.

    The leading number in a page's last path segment is the id of the document extracted from it.
    A page counts as bad if that document is labelled toxic or low quality.
    """
    pages = read(spark, data_dir, "pages")
    doc_id = F.regexp_extract(
        extract_path(F.col("url")), r"/(\d+)[^/]*/?$", 1
    ).try_cast("long")
    labels = read(spark, data_dir, "labels").select(
        F.col("doc_id").cast("long"),
        ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"),
    )
    doc_urls = pages.select("url", doc_id.alias("doc_id"))
    return classify_urls(
        pages, lookup_join(doc_urls, labels, ["doc_id"], "inner"), URL_RULES
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest_neighbours(build_index(vectors), vectors.filter("vec_id % 50 = 0"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    encoded = encode_texts(
        read_documents(spark, data_dir), tokenizer_path(TOKENIZER), round_trip=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors that have the same label and a cosine similarity of at least 0.93."""
    return find_embedding_duplicates(
        read(spark, data_dir, "embeddings"), 0.93, within="label"
    )


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and report how common its links are."""
    docs = read_documents(spark, data_dir)
    return summarise_alignment(
        align_tokens(docs, *map(tokenizer_path, ALIGNED_TOKENIZERS))
    )


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to eight shards whose row counts differ by at most one.

    With bounded loads, a key's shard depends on the other keys, so `grown_shard` cannot be
    guaranteed and is null.
    """
    return assign_shards(
        read(spark, data_dir, "documents"), 8, balance="rows"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what five quality filters remove from each source under every filter ordering."""
    return audit_filters(
        read_documents(spark, data_dir), read(spark, data_dir, "labels")
    )

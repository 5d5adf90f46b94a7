"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar (+1/-1) vector. A trigram vector binds its three letter
vectors, each rotated by its position. A text profile bundles (sums) its trigram vectors, and a
language prototype bundles the profiles of its texts. The predicted language is the one whose
prototype has the highest cosine similarity. The model is one vector per language.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.llm.arrays import extend, mix64, run_starts
from rowsieve.llm.tables import select_text_bytes
from rowsieve.llm.tasks import ColumnBatch, map_chunks

UNDETERMINED = "und"

DIMENSIONS = 2048

# Standard deviation of the cosine similarity between unrelated profiles, whose mean is 0.
CHANCE_COSINE = DIMENSIONS**-0.5

# All letter code points are below 2**18, so a trigram and its text index fit into 64 bits.
_LETTER_BITS, _TEXT_BITS = 18, 10
_TEXTS_PER_CHUNK = 512
_TRIGRAMS_PER_MATMUL = 2048
_WORD_SEPARATOR = ord(" ")


def _normalize_letters(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points, with one separator around words, and each one's text index."""
    padded = [f" {text.decode(errors='replace').lower()} " for text in texts]
    codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    lengths = np.array(list(map(len, padded)))
    alphabet = np.flatnonzero(np.bincount(codepoints))
    char_map = np.full(alphabet[-1] + 1, _WORD_SEPARATOR, np.uint32)
    char_map[alphabet] = [
        cp if chr(cp).isalpha() else _WORD_SEPARATOR for cp in alphabet.tolist()
    ]
    symbols = char_map[codepoints]
    mask = symbols != _WORD_SEPARATOR
    mask[1:] |= mask[:-1].copy()
    mask[np.cumsum(lengths) - lengths] = True
    return (
        symbols[mask],
        np.repeat(np.arange(len(texts), dtype=np.uint16), lengths)[mask],
    )


def _count_trigrams(
    texts: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of trigram, text index and occurrence count, sorted by trigram."""
    symbols, text_idx = _normalize_letters(texts)
    keys = symbols[:-2].astype(np.uint64)
    for next_symbols, n_bits in (
        (symbols[1:-1], _LETTER_BITS),
        (symbols[2:], _LETTER_BITS),
    ):
        keys <<= n_bits
        keys |= next_symbols
    keys <<= _TEXT_BITS
    keys |= text_idx[:-2]
    keys = np.sort(keys[text_idx[:-2] == text_idx[2:]])
    starts = run_starts(keys)
    unique_keys = keys[starts]
    key_text_idx = (unique_keys & ((1 << _TEXT_BITS) - 1)).astype(np.int64)
    return unique_keys >> _TEXT_BITS, key_text_idx, np.diff(starts, append=len(keys))


def trigram_vectors(trigrams: np.ndarray) -> np.ndarray:
    """Return one bipolar vector per trigram. Signs are multiplied by XORing their bits."""
    sign_bits = np.zeros((len(trigrams), DIMENSIONS // 64), np.uint64)
    lanes = np.arange(DIMENSIONS // 64, dtype=np.uint64)
    for position in range(3):
        letters = (trigrams >> (position * _LETTER_BITS)) & ((1 << _LETTER_BITS) - 1)
        sign_bits ^= np.roll(extend(mix64(letters)[:, None], lanes), position, axis=1)
    return (
        1 - 2 * np.unpackbits(sign_bits.view(np.uint8), axis=1).view(np.int8)
    ).astype(np.float32)


def accumulate_profiles(
    texts: Sequence[bytes], row_idx: np.ndarray, n_rows: int
) -> np.ndarray:
    """Add each text's profile to the output row given by `row_idx`.

    Trigrams are weighted by the square root of their count so that a repeated line does not
    dominate, and weights are normalized so that every text contributes equally.
    """
    trigrams, text_idx, counts = _count_trigrams(texts)
    weights = np.sqrt(counts / np.bincount(text_idx, counts, len(texts))[text_idx])
    starts = np.append(run_starts(trigrams), len(trigrams))
    profiles = np.zeros((n_rows, DIMENSIONS), np.float32)
    for offset in range(0, len(starts) - 1, _TRIGRAMS_PER_MATMUL):
        bounds = starts[offset : offset + _TRIGRAMS_PER_MATMUL + 1]
        n_columns = len(bounds) - 1
        span = slice(bounds[0], bounds[-1])
        flat_idx = row_idx[text_idx[span]] * n_columns + np.repeat(
            np.arange(n_columns), np.diff(bounds)
        )
        weight_sums = np.bincount(flat_idx, weights[span], n_rows * n_columns).astype(
            np.float32
        )
        profiles += weight_sums.reshape(n_rows, n_columns) @ trigram_vectors(
            trigrams[bounds[:-1]]
        )
    return profiles


@dataclass(frozen=True)
class LanguageProfiles:
    """Language labels in ascending order, each with a unit-length prototype vector."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def train_language_profiles(
    labelled_docs: DataFrame, max_languages: int = 4096
) -> LanguageProfiles:
    """Train one prototype per `lang` on the full texts, ignoring rows with no label or no letters.

    Raises ValueError if there are more than `max_languages` labels, which bounds the model size.
    """

    def compute_partial_sums(batch: ColumnBatch):
        langs, lang_idx = np.unique(batch["lang"], return_inverse=True)
        yield {
            "lang": langs,
            "total": list(accumulate_profiles(batch["text"], lang_idx, len(langs))),
        }

    texts = select_text_bytes(labelled_docs, F.col("lang").cast("string")).filter(
        F.col("lang").isNotNull()
    )
    partial_sums = map_chunks(
        texts, compute_partial_sums, "lang string, total array<float>", _TEXTS_PER_CHUNK
    )
    lang_rows = (
        partial_sums.select("lang", F.posexplode("total"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("lang")
        .agg(
            F.array_sort(F.collect_list(F.struct("pos", "total")))["total"].alias(
                "total"
            )
        )
        .filter(F.exists("total", lambda value: value != 0))
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(lang_rows) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    totals = np.array([row.total for row in lang_rows]).reshape(-1, DIMENSIONS)
    prototypes = totals / np.linalg.norm(totals, axis=1, keepdims=True)
    return LanguageProfiles(
        tuple(row.lang for row in lang_rows), prototypes.astype(np.float32)
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return `doc_id`, the predicted language `lang_pred` and its cosine `score` (0 to 1) per row.

    Predictions use the full text and no other column. A text that is null or has no letters gets
    `und` and a score of 0, as does every text if `profiles` is empty. Ties resolve to the first
    language in sort order, and duplicate rows are preserved. No shuffle is required.
    """
    labels = np.array([*profiles.languages, UNDETERMINED], object)
    prototypes_bc = docs.sparkSession.sparkContext.broadcast(profiles.prototypes)

    def predict_batch(batch: ColumnBatch):
        n_texts = len(batch["text"])
        vectors = accumulate_profiles(batch["text"], np.arange(n_texts), n_texts)
        norms = np.linalg.norm(vectors, axis=1)
        cosines = np.full((n_texts, len(labels)), -2.0)
        has_profile = norms > 0
        cosines[has_profile, :-1] = (
            vectors[has_profile] @ prototypes_bc.value.T / norms[has_profile, None]
        )
        best_idx = np.where(has_profile, cosines.argmax(axis=1), len(labels) - 1)
        score = cosines.max(axis=1).clip(0, 1)
        yield {"doc_id": batch["doc_id"], "lang_pred": labels[best_idx], "score": score}

    schema = "doc_id long, lang_pred string, score double"
    return map_chunks(select_text_bytes(docs), predict_batch, schema, _TEXTS_PER_CHUNK)

import hashlib
import random
from collections import Counter
from functools import cache, reduce
from itertools import accumulate, pairwise

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rowsieve.llm import jobs
from rowsieve.llm.alignment import (
    align_tokens,
    split_into_ranges,
    list_groups,
    summarise_alignment,
)
from rowsieve.llm.arrays import ID_DTYPE
from rowsieve.llm.fragments import Fragment
from rowsieve.llm.tokenizer_pair import load_byte_level_vocabulary
from rowsieve.llm.tokens import byte_symbols, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_TOKENIZER,
    collect_by_id,
    make_documents_df,
    random_text,
)
from tests.support import to_multiset, sample_dir, read_table_rows

TOKENIZER_PATHS = tuple(map(tokenizer_path, jobs.ALIGNED_TOKENIZERS))

# Synthetic strings that either tokenizer treats specially, to be placed on both sides of a space.
EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "　",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "7",
]
EDGE_CASE_FRAGMENTS += [
    "the",
    "Über",
    "日本",
    "🙂",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "<|endoftext|>",
    "\x00",
]

TEXTS = [
    *EDGE_CASE_TEXTS,
    *[
        " ",
        "  ",
        "a ",
        " a",
        "a  ",
        "a▁b",
        random_text(90, 1) + " ▁ " + random_text(90, 2),
    ],
    *(
        "".join(random.Random(seed).choices(EDGE_CASE_FRAGMENTS, k=seed))
        for seed in range(1, 120)
    ),
    *[random_text(400, 3)] * 2,
]


@cache
def libraries():
    hf_tokenizer = Tokenizer.from_file(TOKENIZER_PATHS[0])
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer, SentencePieceProcessor(model_file=TOKENIZER_PATHS[1])


def reference_groups(text):
    """Compute the alignment groups of an unsplit text using only the two tokenizer libraries."""
    if not text:
        return []
    (hf_tokenizer, sp_tokenizer), symbol_to_byte = libraries(), {
        s: byte for byte, s in enumerate(byte_symbols())
    }
    a_ids = hf_tokenizer.encode(" " + text, add_special_tokens=False).ids
    b_ids = sp_tokenizer.encode(text)
    a_bytes = [
        bytes(map(symbol_to_byte.get, hf_tokenizer.id_to_token(token_id)))
        for token_id in a_ids
    ]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, sp_tokenizer.id_to_piece(b_ids))
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return []
    a_index, b_index = (
        {end: i for i, end in enumerate(accumulate(map(len, token_bytes), initial=0))}
        for token_bytes in (a_bytes, b_bytes)
    )
    spans = pairwise(sorted(a_index.keys() & b_index.keys()))
    return [
        (a_ids[a_index[start] : a_index[end]], b_ids[b_index[start] : b_index[end]])
        for start, end in spans
    ]


def reference_summaries(texts):
    groups = {doc_id: reference_groups(text) for doc_id, text in texts.items()}
    pair_counts = Counter(
        (a[-1], b[-1]) for doc_groups in groups.values() for a, b in doc_groups
    )
    max_counts = {b: n for (_, b), n in reversed(pair_counts.most_common())}
    for doc_id, doc_groups in groups.items():
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in doc_groups
        )
        yield (
            doc_id,
            *(sum(len(group[side]) for group in doc_groups) for side in (0, 1)),
            len(doc_groups),
            len(doc_groups),
            sum(pair_counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in doc_groups),
            sum(pair_counts[a[-1], b[-1]] for a, b in doc_groups),
            hashlib.sha256(serialized.encode()).hexdigest() if serialized else "",
        )


def test_fragment_composition_is_associative():
    rng = random.Random(0)

    def compose(fragments):
        if len(fragments) == 1:
            return Fragment().then(fragments[0]).then(Fragment())
        split_index = rng.randrange(1, len(fragments))
        return compose(fragments[:split_index]).then(compose(fragments[split_index:]))

    for _ in range(300):
        ids, is_boundary = np.arange(30, dtype=ID_DTYPE), np.array(
            [rng.random() < 0.2 for _ in range(30)]
        )
        bounds = [0, *sorted(rng.choices(range(31), k=8)), 30]
        fragments = [
            Fragment.of(ids[start:end], is_boundary[start:end])
            for start, end in pairwise(bounds)
        ]
        assert (
            compose(fragments)
            == reduce(Fragment.then, fragments)
            == Fragment.of(ids, is_boundary)
        )


@pytest.mark.parametrize(("range_bytes", "fan_in"), [(32 << 10, 8), (7, 5), (100, 2)])
def test_alignment_matches_reference_for_any_range_size(spark, range_bytes, fan_in):
    aligned = align_tokens(
        make_documents_df(spark, enumerate(TEXTS)),
        *TOKENIZER_PATHS,
        range_bytes,
        fan_in,
    )
    assert to_multiset(list_groups(aligned)) == to_multiset(
        (doc_id, group_no, *group)
        for doc_id, text in enumerate(TEXTS)
        for group_no, group in enumerate(reference_groups(text))
    )
    assert to_multiset(summarise_alignment(aligned)) == to_multiset(
        reference_summaries(dict(enumerate(TEXTS)))
    )


def test_aligns_long_text_with_multilevel_tree_reduction(spark):
    texts = {1: random_text(60_000, 4), 2: "x" * 70_000 + " tail", 3: "short"}
    aligned = align_tokens(make_documents_df(spark, texts.items()), *TOKENIZER_PATHS)
    assert to_multiset(summarise_alignment(aligned)) == to_multiset(
        reference_summaries(texts)
    )


def test_span_without_spaces_is_not_copied_into_every_range():
    text = b" a b " + b"x" * 10_000 + b" c d" * 100
    ranges = list(split_into_ranges(text, 50))
    assert b"".join(chunk[start:end] for chunk, start, end in ranges) == text
    assert sum(len(chunk) for chunk, _, _ in ranges) <= 2 * len(text)


@pytest.mark.parametrize(
    ("rows", "texts"),
    [
        ([], {}),
        ([(1, None), (2, "")], {1: "", 2: ""}),
        ([(None, "no id"), (1, "a"), (1, "b c"), (1, "b c")], {1: "b c"}),
    ],
)
def test_handles_empty_tables_empty_texts_and_duplicate_ids(spark, rows, texts):
    aligned = align_tokens(make_documents_df(spark, rows), *TOKENIZER_PATHS)
    assert to_multiset(summarise_alignment(aligned)) == to_multiset(
        reference_summaries(texts)
    )


def test_rejects_tokenizer_that_normalizes_text():
    with open(WORD_TOKENIZER, "rb") as tokenizer_file, pytest.raises(
        ValueError, match="byte-level"
    ):
        load_byte_level_vocabulary(tokenizer_file.read())


def test_job_summarises_every_document(spark):
    data_dir = sample_dir("sf0.001")
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    assert to_multiset(
        collect_by_id(jobs.aligned_tokenizers(spark, data_dir)).values()
    ) == to_multiset(reference_summaries(texts))

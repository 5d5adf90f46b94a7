"""Compare vectorized word hashing with tokenizing each text individually."""

from hypothesis import given, settings
from hypothesis import strategies as st

from rowsieve.llm.arrays import split_words
from rowsieve.llm.words import KEY_BYTES, hash_lowercase_words

FRAGMENTS = st.sampled_from(
    [b" ", b"\t", b"\r", b"\x00", b"a", b"A", b"a" * (KEY_BYTES - 1)]
)
TEXTS = st.lists(FRAGMENTS | st.binary(max_size=3)).map(b"".join)


@settings(max_examples=500)
@given(st.lists(TEXTS, max_size=5))
def test_hashes_match_if_and_only_if_words_match(texts):
    hashes, n_words = hash_lowercase_words(texts)
    assert n_words.tolist() == [len(split_words(text)) for text in texts]
    words = [word for text in texts for word in split_words(text)]
    pairs = set(zip(words, hashes.tolist(), strict=True))
    assert len(pairs) == len(set(words)) == len(set(hashes.tolist()))

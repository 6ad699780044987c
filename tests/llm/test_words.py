import re
from itertools import groupby

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from seriesmart.llm.words import Tokeniser, letters, non_blanks

TEXTS = st.lists(
    st.none() | st.text("aAbÉé \t\n\x0b\x1c\xa0\0.7𝒳", max_size=12), max_size=6
)
BY_BLANKS = Tokeniser(non_blanks)
BY_LETTERS = Tokeniser(letters)


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 30))
def test_hashes_match_iff_tokens_are_equal_for_any_chunk_size(texts, chunk_bytes):
    expected = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    chunks = [
        words
        for _, words in BY_BLANKS.chunks(pa.array(texts, pa.string()), chunk_bytes)
    ]
    assert [count for words in chunks for count in words.counts] == list(
        map(len, expected)
    )
    tokens = sum(expected, [])
    hashes = [value for words in chunks for value in words.hashes]
    assert (
        len(set(tokens))
        == len(set(hashes))
        == len(set(zip(tokens, hashes, strict=True)))
    )


@settings(database=None, deadline=None)
@given(TEXTS)
def test_letter_tokeniser_extracts_lowercase_unicode_words(texts):
    words = BY_LETTERS.split(pa.array(texts, pa.string()))
    char_runs = groupby(" ".join(text or "" for text in texts).lower(), str.isalpha)
    expected = ["".join(chars) for is_word, chars in char_runs if is_word]
    assert words.strings(slice(None)).to_pylist() == expected

"""Tests for batch slicing, word tokenization and per-word caching."""

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm.words import WordCache, split_words
from tillroll.llm.workers import iter_slices

TEXTS = st.lists(
    st.none() | st.text("ab é\t\n\x0b ", max_size=12), min_size=1, max_size=12
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_slices_cover_every_word_exactly_once(texts):
    column, actual = pa.array(texts, pa.string()), []
    for batch_slice in iter_slices(column, max_bytes=16):
        words = split_words(column[batch_slice])
        decoded = words.distinct.take(words.codes).to_pylist()
        actual += [
            decoded[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
        ]
    assert actual == [
        [word.decode() for word in (text or "").encode().split()] for text in texts
    ]


def test_cache_eviction_retains_most_frequently_used_words():
    cache_misses = []

    def compute_lengths(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pc.utf8_length(words)

    cache = WordCache(compute_lengths, capacity=4)
    for size in range(1, 20):
        assert cache(pa.array(["x" * size, "often", "y" * size])).to_pylist() == [
            size,
            5,
            size,
        ]
    assert cache_misses.count("often") == 1

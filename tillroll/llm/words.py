"""Dictionary-encoded words stored in flat arrays, so that each distinct word is processed only once."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.runs import run_offsets
from tillroll.llm.workers import iter_slices

WORD_BATCH_BYTES = 2**17


class Words(NamedTuple):
    """Dictionary-encoded texts. Text ``i`` consists of the words ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. Null texts are treated as empty."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(is_word).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        run_offsets(is_word)[tokens.offsets.to_numpy()],
    )


class WordCache:
    """LFU cache of ``compute`` results per word. Evicts down to half of ``capacity`` once it is exceeded."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array], capacity: int = 2**20):
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)
        self._uses = np.zeros(0, np.int32)

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        """Return the value for each distinct word, computing and caching any misses."""
        if len(self._words) > self._capacity:
            top_indices = np.argsort(-self._uses)[: self._capacity // 2]
            self._words, self._values, self._uses = (
                self._words.take(top_indices),
                self._values.take(top_indices),
                self._uses[top_indices],
            )
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hit_indices = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hit_indices]] = hit_indices
        self._uses[hit_indices] += 1

        misses = distinct_words.filter(cache_indices < 0).cast(pa.string())
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        computed = [
            self._compute(misses[row_slice])
            for row_slice in iter_slices(misses, WORD_BATCH_BYTES)
        ]
        self._words = pa.concat_arrays([self._words, misses])
        self._values = pa.concat_arrays([self._values, *computed])
        self._uses = np.concatenate([self._uses, np.ones(len(misses), np.int32)])
        return self._values.take(cache_indices)

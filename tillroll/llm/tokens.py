"""Tokenize documents and split the token IDs into pieces that fit a training sequence."""

import os
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.runs import run_offsets, pack_runs, positions_in_runs
from tillroll.llm.words import WordCache, split_words
from tillroll.llm.workers import map_slices

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


def vocabulary_file(name: str, directory: str | None = None) -> str:
    """Return a tokenizer file's path in ``directory`` (default ``$TOKENIZER_DIR``). Executors must be able to read it."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@cache
def _make_encoder(
    tokenizer_file: str, by_word: bool
) -> Callable[[pa.Array], pa.ListArray]:
    # Disable tokenizer parallelism by default, since Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> pa.ListArray:
        strings = texts.fill_null("").to_numpy(zero_copy_only=False).tolist()
        return pa.array(
            [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ],
            _TOKEN_IDS_TYPE,
        )

    cached_encode = WordCache(encode)

    def encode_by_word(texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        ids = cached_encode(words.distinct).take(words.codes)
        return pa.ListArray.from_arrays(ids.offsets.take(words.bounds), ids.values)

    return encode_by_word if by_word else encode


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split into pieces of ``max_tokens`` (the last may be shorter).

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (packed little-endian uint32). Null or empty text yields one piece containing only
    ``eos_id``. Every row is processed regardless of its ``doc_id``, and other columns are ignored.

    ``by_word`` tokenizes each distinct word once, which is several times faster. It produces the same
    IDs provided that the tokenizer splits on whitespace and discards it.
    """
    if max_tokens < 1:
        raise ValueError("A piece must hold at least one token.")

    def tokenize_and_split(batch: pa.RecordBatch) -> dict:
        encoded = _make_encoder(tokenizer_file, by_word)(batch["text"])
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id).astype(
            "<u4", copy=False
        )
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // max_tokens)
        doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_idx = positions_in_runs(piece_counts)
        piece_lengths = np.minimum(
            doc_lengths[doc_idx] - piece_idx * max_tokens, max_tokens
        )
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx,
            "start": piece_idx * max_tokens,
            "length": piece_lengths,
            "ids": pack_runs(ids, run_offsets(piece_lengths)),
        }

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return map_slices(
        texts,
        "text",
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )

"""Language identification with unigram models over a fixed vocabulary, marginalized over all segmentations.

Each language has its own probability for every token in a public tokenizer's vocabulary, estimated by
expectation maximization (EM); the vocabulary itself is never changed. A text's likelihood is the sum
over all of its segmentations. Texts are lowercased and whitespace is collapsed to a single space,
which can only occur at the start of a token, so that sum factorizes over the words.
"""

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.lattice import Lattice, load_vocabulary
from tillroll.llm.words import WORD_BATCH_BYTES, WordCache, Words, split_words
from tillroll.llm.workers import make_arrow_udf, map_slices, iter_slices
from tillroll.operators.layout import repartition_for_fanout
from tillroll.sources.scratch import materialize, release

UNDETERMINED = "und"
# Limits the size of the model sent to every task: four bytes per token per language.
MAX_LANGUAGES = 256
# Smoothing weight of the pooled distribution, so that a single unseen token can't rule out a language.
POOLED_SHARE = 0.01
# The forward algorithm takes one step per byte of the longest word, so words over this length are split.
MAX_WORD_LENGTH = 500

_LONG_WORD_PATTERN = re.compile(rf"\S{{{MAX_WORD_LENGTH}}}(?=\S)", re.ASCII)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Unigram model parameters. ``log_probabilities`` has a row per vocabulary token and a column per language."""

    vocabulary_file: str
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def _words(texts: pa.Array) -> Words:
    lowercased = pc.utf8_lower(texts)
    words = split_words(lowercased)
    if (pc.utf8_length(words.distinct).to_numpy() > MAX_WORD_LENGTH).any():
        return split_words(
            pa.array(
                [
                    _LONG_WORD_PATTERN.sub(r"\g<0> ", text)
                    for text in lowercased.to_pylist()
                ]
            )
        )
    return words


def _count_words(batch: pa.RecordBatch) -> dict:
    words = _words(batch["text"])
    lang_ids = np.repeat(batch["language"].to_numpy(), np.diff(words.bounds))
    pairs, counts = np.unique(
        words.codes.astype(np.int64) * MAX_LANGUAGES + lang_ids, return_counts=True
    )
    return {
        "word": words.distinct.take(pairs // MAX_LANGUAGES),
        "language": pairs % MAX_LANGUAGES,
        "count": counts,
    }


def _expected_piece_counts(
    word_counts_df: DataFrame, vocabulary_file: str, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute the expected token counts per language under the given probabilities (the E-step)."""

    def compute_batch_counts(batch: pa.RecordBatch) -> dict:
        counts = np.zeros(log_probabilities.size)
        for chunk in iter_slices(batch["word"], WORD_BATCH_BYTES):
            lattice = Lattice(load_vocabulary(vocabulary_file), batch["word"][chunk])
            word_idx = lattice.word[lattice.source]
            flat_idx = (
                lattice.piece * log_probabilities.shape[1]
                + batch["language"][chunk].to_numpy()[word_idx]
            )
            posteriors = lattice.posteriors(log_probabilities.ravel()[flat_idx])
            np.add.at(
                counts,
                flat_idx,
                posteriors * batch["count"][chunk].to_numpy()[word_idx],
            )
        return {"entry": np.flatnonzero(counts), "uses": counts[counts != 0]}

    totals = (
        map_slices(
            word_counts_df, "word", compute_batch_counts, "entry long, uses double"
        )
        .groupBy("entry")
        .sum("uses")
        .toArrow()
    )
    counts = np.zeros(log_probabilities.size)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts.reshape(log_probabilities.shape)


def train_language_model(
    labeled_df: DataFrame, vocabulary_file: str, num_iterations: int = 3
) -> LanguageModel:
    """Train a model on the full ``text`` of all rows with a ``lang``. Rows are not deduplicated.

    Word counts are aggregated once, so each of the ``num_iterations`` EM iterations reads only the
    distinct words of each language.
    """
    examples_df = labeled_df.select("text", F.col("lang").cast("string")).dropna()
    doc_counts = dict(
        sorted(examples_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"A model can tell at most {MAX_LANGUAGES} languages apart.")
    vocab_size = len(load_vocabulary(vocabulary_file).pieces)
    log_probabilities = np.full(
        (vocab_size, len(doc_counts)), -np.log(vocab_size), np.float32
    )
    if doc_counts:
        indexed_df = examples_df.select(
            "text",
            (F.array_position(F.lit([*doc_counts]), F.col("lang")) - 1).alias(
                "language"
            ),
        )
        partial_counts_df = map_slices(
            indexed_df, "text", _count_words, "word string, language long, count long"
        )
        word_counts_df = materialize(
            repartition_for_fanout(
                partial_counts_df.groupBy("word", "language").agg(
                    F.sum("count").alias("count")
                ),
                "word",
            )
        )
        for _ in range(num_iterations):
            expected_counts = _expected_piece_counts(
                word_counts_df, vocabulary_file, log_probabilities
            )
            lang_probs = expected_counts / np.maximum(expected_counts.sum(axis=0), 1)
            pooled_probs = (1 - POOLED_SHARE) * lang_probs.mean(
                axis=1, keepdims=True
            ) + POOLED_SHARE / vocab_size
            log_probabilities = np.log(
                (1 - POOLED_SHARE) * lang_probs + POOLED_SHARE * pooled_probs
            ).astype(np.float32)
        release(word_counts_df)
    class_counts = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        vocabulary_file,
        tuple(doc_counts),
        np.log(class_counts / class_counts.sum()),
        log_probabilities,
    )


@dataclass
class _LanguageDetector:
    """Applies a model within one task, caching per-word log-likelihoods."""

    model: LanguageModel

    @cached_property
    def _likelihoods(self) -> WordCache:
        def score_words(words: pa.Array) -> pa.Array:
            lattice = Lattice(load_vocabulary(self.model.vocabulary_file), words)
            log_likelihoods = lattice.log_likelihoods(
                self.model.log_probabilities
            ).astype(np.float32)
            return pa.FixedSizeListArray.from_arrays(
                pa.array(log_likelihoods.ravel()), log_likelihoods.shape[1]
            )

        return WordCache(score_words, capacity=2**23 // (len(self.model.languages) + 8))

    def __call__(self, texts: pa.Array) -> list[tuple[str, float]]:
        languages = self.model.languages
        predictions = [(UNDETERMINED, 0.0)] * len(texts)
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        row_indices = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
        if languages and len(row_indices):
            words = _words(texts.take(row_indices))
            word_log_probs = (
                self._likelihoods(words.distinct)
                .flatten()
                .to_numpy()
                .reshape(-1, len(languages))
            )
            text_log_probs = [
                np.add.reduceat(column[words.codes], words.bounds[:-1], dtype=float)
                for column in word_log_probs.T
            ]
            log_joint = np.column_stack(text_log_probs) + self.model.log_priors
            scores = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            for row_idx, lang_idx, score in zip(
                row_indices, log_joint.argmax(axis=1), scores.tolist()
            ):
                predictions[row_idx] = languages[lang_idx], score
        return predictions


def with_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred``, the most likely language of the full ``text``, and its posterior ``score``.

    The result is ``und`` with a score of 0 if the text is null or contains no letters, or if the model
    has no languages. Ties resolve to the alphabetically first language.
    """
    detect_udf = make_arrow_udf(
        docs_df.sparkSession,
        _LanguageDetector(model),
        "struct<language: string, score: double>",
    )
    predictions_df = docs_df.withColumn("lang_pred", detect_udf("text"))
    return predictions_df.withColumns(
        {"lang_pred": F.col("lang_pred.language"), "score": F.col("lang_pred.score")}
    )

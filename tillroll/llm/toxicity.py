"""Score toxicity with a weighted lexicon, and learn the lexicon from labelled documents."""

import math
import zlib
from collections import Counter
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import total
from tillroll.llm.lexicon import ENGLISH_INSULTS, Lexicon, normalize_words
from tillroll.llm.workers import make_arrow_udf, map_slices
from tillroll.operators.layout import repartition_for_fanout
from tillroll.sources.scratch import materialize, release

THRESHOLD = 0.3

USES_PER_DOCUMENT = 3
# Minimum ratio of a term's toxic rate to its clean rate for it to be learned. The weight is 1/2 at half this lift.
MIN_LIFT = 20
STEM_LENGTH_RANGE = (4, 10)
MIN_STEM_BRANCHES = 3
_STEPS_PER_DOUBLING = 8


def _density(docs: DataFrame, lexicon: Lexicon) -> Column:
    def compute_densities(texts: pa.Array) -> list[float]:
        return [lexicon.density(text) for text in texts.to_pylist()]

    return make_arrow_udf(docs.sparkSession, compute_densities, "double")("text")


def _uses(batch: pa.RecordBatch) -> dict:
    """Return each word's first ``USES_PER_DOCUMENT`` occurrences per example, with a hash of the adjacent words."""
    occurrences = {"word": [], "context": [], "example": [], "toxic": []}
    for example in batch.to_pylist():
        words = normalize_words(example["text"] or "")
        word_counts = Counter()
        for prev_word, word, next_word in zip(["", *words], words, [*words[1:], ""]):
            word_counts[word] += 1
            if word_counts[word] <= USES_PER_DOCUMENT:
                occurrences["word"].append(word)
                occurrences["context"].append(
                    zlib.crc32(f"{prev_word} {next_word}".encode())
                )
        num_added = len(occurrences["word"]) - len(occurrences["toxic"])
        occurrences["example"] += [example["doc_id"]] * num_added
        occurrences["toxic"] += [example["toxic"]] * num_added
    return occurrences


def _term_counts(examples: DataFrame) -> DataFrame:
    """Count each word's ``toxic`` and ``clean`` occurrences, deduplicated by context so copies don't inflate counts."""
    schema = "word string, context long, example long, toxic boolean"
    occurrences = map_slices(examples, "text", _uses, schema, max_bytes=2**19)
    contexts = occurrences.groupBy("word", "context", "toxic").agg(
        F.min("example").alias("example")
    )
    toxic_doc_id = F.when(F.col("toxic"), F.col("example"))
    return contexts.groupBy(F.col("word").alias("term")).agg(
        F.count_if("toxic").alias("toxic"),
        F.count_if(~F.col("toxic")).alias("clean"),
        F.min(toxic_doc_id).alias("first"),
        F.max(toxic_doc_id).alias("last"),
    )


def _stem_counts(word_counts: DataFrame) -> DataFrame:
    """Aggregate word counts by prefix, keeping those with at least ``MIN_STEM_BRANCHES`` continuations in toxic text."""
    prefix_length = F.explode(F.sequence(*map(F.lit, STEM_LENGTH_RANGE))).alias(
        "letters"
    )
    prefixes = word_counts.select("*", prefix_length).filter(
        F.length("term") >= F.col("letters")
    )
    next_char = F.when(
        F.col("toxic") > 0, F.substr("term", F.col("letters") + 1, F.lit(1))
    )
    stems = prefixes.groupBy(
        F.concat(F.left("term", "letters"), F.lit("*")).alias("stem")
    ).agg(
        F.sum("toxic"),
        F.sum("clean"),
        F.min("first"),
        F.max("last"),
        F.count_distinct(next_char).alias("branches"),
    )
    return stems.filter(F.col("branches") >= MIN_STEM_BRANCHES).drop("branches")


def _select_discriminative_terms(
    word_counts: DataFrame, max_terms: int
) -> dict[str, float]:
    """Return weights for terms with high lift in toxic text that are significant after multiple-testing correction."""
    toxic_total, clean_total, num_candidates = word_counts.agg(
        total("toxic"), total("clean"), F.count("first")
    ).first()
    if not toxic_total or not clean_total:
        return {}
    toxic = F.col("toxic")
    clean = F.col("clean")
    toxic_prior = toxic_total / (toxic_total + clean_total)
    log_likelihood_ratio = sum(
        F.when(count > 0, count * F.log(count / (toxic + clean) / expected)).otherwise(
            0
        )
        for count, expected in ((toxic, toxic_prior), (clean, 1 - toxic_prior))
    )
    lift = (toxic / toxic_total) / ((clean + 0.5) / clean_total)
    is_discriminative = (
        (lift >= MIN_LIFT)
        & (log_likelihood_ratio >= math.log(num_candidates) + 1)
        & (F.col("first") != F.col("last"))
    )
    terms = (
        word_counts.union(_stem_counts(word_counts))
        .filter(is_discriminative)
        .orderBy(F.desc(log_likelihood_ratio), "term")
        .limit(max_terms)
    )
    return dict(terms.select("term", lift / (lift + MIN_LIFT / 2)).collect())


def _find_best_cutoff(examples: DataFrame, lexicon: Lexicon) -> float:
    """Return the density cutoff with the fewest misclassifications, breaking ties by distance to the current cutoff."""
    density_bin = F.floor(
        F.log2(_density(examples, lexicon) / lexicon.cut) * _STEPS_PER_DOUBLING
    )
    histogram = [
        row
        for row in examples.groupBy(density_bin.alias("step"), "toxic")
        .count()
        .collect()
        if row.step is not None
    ]

    def evaluate_cutoff(cutoff: int) -> tuple[int, int]:
        return sum(
            count for step, is_toxic, count in histogram if (step >= cutoff) != is_toxic
        ), abs(cutoff)

    cutoffs = sorted(
        {0, *(row.step + offset for row in histogram for offset in (0, 1))}
    )
    return lexicon.cut * 2 ** (min(cutoffs, key=evaluate_cutoff) / _STEPS_PER_DOUBLING)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base: Lexicon = ENGLISH_INSULTS,
    max_examples: int = 10_000,
    max_terms: int = 50_000,
) -> Lexicon:
    """Extend ``base`` with words and stems that predict a ``toxic`` label of 1, and tune its cutoff.

    Up to ``max_examples`` documents per class are sampled by ID hash, and the ``max_terms`` most
    discriminative terms are kept. Null labels are ignored, and a document with multiple labels is
    toxic if any label is. Rows are deduplicated by ID, keeping the text that sorts last in code point
    order. No terms are learned unless both classes have examples.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    matched_labels = materialize(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    toxic_sample, clean_sample = (
        matched_labels.filter(F.col("toxic") == is_toxic)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
        for is_toxic in (True, False)
    )
    sampled_labels = materialize(toxic_sample.union(clean_sample))
    grouped_docs = (
        docs.select("doc_id", "text").join(sampled_labels, "doc_id").groupBy("doc_id")
    )
    examples = materialize(
        repartition_for_fanout(
            grouped_docs.agg(
                F.max("text").alias("text"), F.max("toxic").alias("toxic")
            ),
            "doc_id",
        )
    )
    word_counts = materialize(_term_counts(examples))
    lexicon = replace(
        base,
        weights={
            **base.weights,
            **_select_discriminative_terms(word_counts, max_terms),
        },
    )
    lexicon = replace(lexicon, cut=_find_best_cutoff(examples, lexicon))
    release(matched_labels, sampled_labels, examples, word_counts)
    return lexicon


def _score(docs: DataFrame, lexicon: Lexicon) -> Column:
    """Rescale density to a score from 0 to 1, mapping the lexicon's cutoff to ``THRESHOLD``."""
    return 1 - 1 / (
        1 + _density(docs, lexicon) * (THRESHOLD / (1 - THRESHOLD) / lexicon.cut)
    )


def with_toxicity(docs: DataFrame, lexicon: Lexicon = ENGLISH_INSULTS) -> DataFrame:
    """Add or replace a toxicity ``score`` from 0 to 1, based only on the full ``text``. Null or empty text scores 0."""
    return docs.withColumn("score", _score(docs, lexicon))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = ENGLISH_INSULTS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose toxicity score is below ``threshold``, leaving their columns unchanged."""
    return docs.filter(_score(docs, lexicon) < threshold)

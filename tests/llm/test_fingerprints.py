"""Tests that compare MinHash fingerprint estimates with exact Jaccard similarity."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import make_df
from tests.comparing import assert_scalable_plan, physical_plan
from tests.llm.corpus import make_documents, replace_random_words, random_text
from tillroll.llm.fingerprints import MinHash, to_hex, with_fingerprint


def jaccard(*texts: str) -> float:
    tokenized = map(str.split, texts)
    left, right = (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized
    )
    return len(left & right) / len(left | right)


def estimate_similarities(spark, pairs, minhash: MinHash = MinHash()) -> np.ndarray:
    similarity = minhash.likeness(
        minhash.fingerprint("one"), minhash.fingerprint("other")
    )
    return np.array(
        [
            row[0]
            for row in make_df(spark, pairs, "one string, other string")
            .select(similarity)
            .collect()
        ]
    )


def test_each_bin_holds_its_minimum_hash(spark):
    minhash = MinHash(bins=64)
    docs = make_documents(spark, [random_text(size, size) for size in (0, 3, 20, 500)])
    for hashes, minima in docs.select(
        minhash.shingle_hashes("text"), minhash.bin_minima("text")
    ).collect():
        binned = [
            [value for value in hashes if (value >> 58) + 32 == bin_index]
            for bin_index in range(64)
        ]
        assert minima == [min(values, default=None) for values in binned]


@pytest.mark.parametrize("bits", [1, 4, 16])
@pytest.mark.parametrize("words", [16, 60, 1500])
def test_similarity_estimate_is_unbiased_regardless_of_empty_bins(spark, words, bits):
    pairs = [
        (
            text := random_text(seed, words),
            replace_random_words(text, seed, 1 + words // 25),
        )
        for seed in range(150)
    ]
    errors = estimate_similarities(spark, pairs, MinHash(bits=bits)) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.015 and errors.std() < (0.075 if bits == 1 else 0.05)


def test_distinct_single_shingle_texts_have_low_similarity(spark):
    assert (
        estimate_similarities(
            spark, [(f"word{i}", f"other{i}") for i in range(300)]
        ).max()
        < 0.1
    )


def test_fingerprint_normalizes_case_whitespace_and_nulls(spark):
    equivalent_pairs = [
        (None, ""),
        ("", " \n"),
        ("A  b\tC", " a b c "),
        (random_text(1, 900), random_text(1, 900)),
    ]
    assert list(estimate_similarities(spark, equivalent_pairs)) == [1.0] * 4
    assert estimate_similarities(spark, [("", "a"), ("a b c", "c b a")]).max() < 0.1


def test_long_texts_are_not_truncated(spark):
    prefix = random_text(0, 30_000)
    assert (
        0.2
        < estimate_similarities(
            spark,
            [
                (
                    f"{prefix} {random_text(1, 30_000)}",
                    f"{prefix} {random_text(2, 30_000)}",
                )
            ],
        )[0]
        < 0.45
    )


def test_edge_case_rows_are_fingerprinted_in_jvm_without_shuffle(odd_docs):
    fingerprinted = with_fingerprint(odd_docs)
    assert_scalable_plan(fingerprinted)
    assert "Exchange" not in physical_plan(fingerprinted)
    assert fingerprinted.columns == odd_docs.columns
    assert (
        fingerprinted.filter(to_hex("fingerprint").rlike("^[0-9a-f]{256}$")).count()
        == odd_docs.count()
    )
    assert with_fingerprint(odd_docs.filter(F.lit(False))).collect() == []


@pytest.mark.parametrize(
    "options",
    [{"bins": 100}, {"bits": 3}, {"bins": 8, "bits": 1}, {"shingle_words": 0}],
)
def test_rejects_invalid_minhash_options(options):
    with pytest.raises(ValueError):
        MinHash(**options)

"""Tests that check raked sampling probabilities against target marginals and iterative proportional fitting."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import make_df, collect_sorted
from tests.llm.corpus import make_documents
from tillroll.llm.mixing import (
    FixedWeights,
    TemperatureWeights,
    with_mixture_sample,
    rake,
    with_tokens_and_topic,
)

PROFILES_SCHEMA = "doc_id long, source string, lang string, topic string, n_tokens long"


@pytest.fixture(scope="module")
def profiles(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", None], [6, 3, 1])[0]
        lang = rng.choices(["en", "de"], [4, 1] if source == "web" else [2, 1])[0]
        rows.append(
            (
                doc_id,
                source,
                lang,
                rng.choice("abb"),
                rng.randint(1, 300 if source == "books" else 100),
            )
        )
    return make_df(spark, rows, PROFILES_SCHEMA)


def category_shares(df, dimension: str, weight) -> dict:
    totals = dict(
        df.groupBy(dimension).agg(F.sum(F.col("n_tokens") * weight)).collect()
    )
    return {
        category: total / sum(totals.values()) for category, total in totals.items()
    }


def test_marginals_match_targets_in_expectation_and_approximately_in_sample(
    profiles, split_up
):
    source_weights = {"web": 0.4, "books": 0.5, None: 0.1}
    expected = {
        "source": source_weights,
        "lang": {"en": 0.6, "de": 0.4},
        "topic": {"a": 0.5, "b": 0.5},
    }
    targets = {
        "source": FixedWeights(source_weights),
        "lang": FixedWeights({"en": 3, "de": 2, "absent": 9}),
        "topic": TemperatureWeights(0),
    }
    mixed = with_mixture_sample(profiles, targets, token_share=0.2)
    for dimension, marginal in expected.items():
        assert category_shares(mixed, dimension, F.col("probability")) == pytest.approx(
            marginal, abs=1e-3
        )
        assert category_shares(
            mixed, dimension, F.col("sampled").cast("int")
        ) == pytest.approx(marginal, abs=0.03)
    assert category_shares(mixed, "sampled", 1)[True] == pytest.approx(0.2, abs=0.01)
    assert mixed.agg(F.max("probability")).first()[0] <= 1


def test_raking_matches_iterative_proportional_fitting(spark):
    token_counts = np.array([[900, 100], [300, 200], [50, 250]])
    source_shares = [0.5, 0.3, 0.2]
    lang_shares = [0.55, 0.45]
    fitted = token_counts.astype(float)
    for _ in range(100):
        fitted *= (source_shares / fitted.sum(axis=1))[:, None]
        fitted *= lang_shares / fitted.sum(axis=0)
    rows = [
        (0, str(source), str(lang), "", int(count))
        for (source, lang), count in np.ndenumerate(token_counts)
    ]
    targets = {
        "source": FixedWeights(dict(zip("012", source_shares))),
        "lang": FixedWeights(dict(zip("01", lang_shares))),
    }
    cells = collect_sorted(
        rake(make_df(spark, rows, PROFILES_SCHEMA), targets, 0.25, tolerance=1e-5),
        "cell",
        "probability",
    )
    np.testing.assert_allclose(
        [row[1] for row in cells],
        (fitted * 0.25 * token_counts.sum() / token_counts).ravel(),
        rtol=1e-4,
    )


def test_rare_category_is_fully_sampled_and_unlisted_category_is_excluded(spark):
    rows = [
        (1, "rare", "", "", 10),
        (2, "web", "", "", 900),
        (3, "spam", "", "", 90),
        (4, "void", "", "", None),
    ]
    mixed = with_mixture_sample(
        make_df(spark, rows, PROFILES_SCHEMA),
        {"source": FixedWeights({"rare": 1, "web": 1})},
        token_share=0.5,
    )
    assert dict(collect_sorted(mixed, "source", "probability")) == pytest.approx(
        {"rare": 1, "web": 250 / 900, "spam": 0, "void": 0}, abs=1e-3
    )


def test_sample_depends_on_seed_but_not_on_partitioning(profiles):
    def collect_sampled_ids(df, seed: int) -> list[tuple]:
        return collect_sorted(
            with_mixture_sample(
                df, {"lang": TemperatureWeights(1)}, 0.1, seed=seed
            ).filter("sampled"),
            "doc_id",
        )

    assert (
        collect_sampled_ids(profiles.repartition(5), 1)
        == collect_sampled_ids(profiles, 1)
        != collect_sampled_ids(profiles, 2)
    )


def test_counts_tokens_and_assigns_topics(spark):
    texts = [
        None,
        "",
        "Große Häuser, 2 Türen.",
        "LICENSE: all rights, see www",
        "theorem www",
        "x " * 50_000 + "api",
    ]
    actual = collect_sorted(
        with_tokens_and_topic(make_documents(spark, texts)),
        "doc_id",
        "n_tokens",
        "topic",
    )
    expected = [
        (0, "general"),
        (0, "general"),
        (4, "general"),
        (5, "legal"),
        (2, "web"),
        (50_001, "software"),
    ]
    assert [row[1:] for row in actual] == expected


def test_edge_case_rows_preserve_other_columns(odd_docs):
    mixed = with_mixture_sample(
        with_tokens_and_topic(odd_docs),
        {"source": TemperatureWeights(0.5), "lang": TemperatureWeights(0.5)},
        0.5,
    )
    assert sorted(mixed.columns) == sorted(odd_docs.columns)
    assert (
        mixed.filter(
            "probability BETWEEN 0 AND 1 AND cell = 'other' AND row = 'other'"
        ).count()
        == odd_docs.count()
    )

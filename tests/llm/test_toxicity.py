"""Tests for lexicon matching, text normalization and lexicon training. Insults and obfuscations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.building import make_df, collect_sorted
from tests.llm.corpus import make_documents, random_text
from tillroll.llm.lexicon import ENGLISH_INSULTS, Lexicon
from tillroll.llm.queries import toxicity_scores
from tillroll.llm.toxicity import THRESHOLD, drop_toxic, learn_lexicon, with_toxicity
from tillroll.queries.inputs import load

WEIGHTS = {"idiot*": 0.5, "idiots": 1.0, "loser": 1.0, "ass": 1.0, "go away": 0.25}
LEXICON = Lexicon(WEIGHTS, exceptions=("idiot proof", "biggest loser"), extra_words=0)


@pytest.mark.parametrize(
    "disguise",
    [
        "LOSER!!",
        "l0s3r",
        "1oser",
        "lo$er",
        "lоsеr",
        "ｌｏｓｅｒ",
        "𝐥𝐨𝐬𝐞𝐫",
        "lo​ser",
        "l̶oser",
        "!loser",
    ],
)
def test_matches_obfuscated_terms(disguise):
    assert LEXICON.density(f"({disguise})") == 1


@pytest.mark.parametrize(
    ("text", "weight", "words"),
    [
        ("closer classic 455 losers", 0, 4),
        ("loser loser, loser", 3, 3),
        ("idiotic idiots", 1.5, 2),
        ("just go,\n away", 0.25, 3),
        ("an idiot-proof plan by the biggest loser", 0, 8),
        ("idiot proof, idiot", 0.5, 3),
    ],
)
def test_density_is_matched_weight_per_word(text, weight, words):
    assert LEXICON.density(text) == weight / words


def test_density_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        words = rng.choices(
            ["idiot", "idiots", "proof", "biggest", "loser", "go", "away"], k=12
        )
        weight = 0
        for prev_word, word, next_word in zip(["", *words], words, [*words[1:], ""]):
            if (word, next_word) != ("idiot", "proof") and (prev_word, word) != (
                "biggest",
                "loser",
            ):
                weight += max(
                    WEIGHTS.get(entry, 0)
                    for entry in (word, f"{word}*", f"{word} {next_word}")
                )
        assert LEXICON.density(" ".join(words)) == weight / 12


def test_learns_words_and_stems_without_overfitting_to_duplicates(spark):
    suffixes = ["a", "en", "ung", "er", "os"]
    toxic = [
        f"{random_text(n, 40)} zork {random_text(n + 30, 9)} grump{suffixes[n % 5]} {random_text(n + 60, 9)}"
        for n in range(30)
    ]
    toxic += [f"{random_text('copied', 20)} harmless zork zork"] * 30
    clean = [random_text(f"clean {seed}", 60) for seed in range(400)]
    labels = make_df(
        spark,
        [(doc_id, int(doc_id < 60)) for doc_id in range(460)],
        "doc_id long, toxic int",
    )
    lexicon = learn_lexicon(
        make_documents(spark, toxic + clean), labels, base=Lexicon({})
    )
    assert set(lexicon.weights) == {
        "zork",
        "grump*",
        *(f"grump{suffix}" for suffix in suffixes),
    }
    unseen_docs = make_documents(
        spark,
        [
            f"{random_text('new', 50)} grumpish z0rk",
            f"{random_text('new', 50)} harmless",
        ],
    )
    assert collect_sorted(drop_toxic(unseen_docs, lexicon), "doc_id") == [(1,)]


def test_duplicate_doc_ids_count_as_one_training_example(spark):
    rows = [(doc_id, f"idiot {random_text(doc_id, 400)}") for doc_id in range(3)]
    labels = make_df(spark, [(0, 1), (1, 0), (2, 0)], "doc_id long, toxic int")
    unique_docs, duplicated_docs = (
        make_df(spark, rows + rows[:1] * repeats, "doc_id long, text string")
        for repeats in (0, 50)
    )
    assert learn_lexicon(duplicated_docs, labels) == learn_lexicon(unique_docs, labels)


def test_score_uses_full_text_and_is_normalized_by_length(spark):
    long_text = random_text("long", 20_000)
    scores = collect_sorted(
        with_toxicity(
            make_documents(spark, [f"{long_text} idiot", long_text + " idiot" * 200])
        ),
        "doc_id",
        "score",
    )
    assert 0 < scores[0][1] < THRESHOLD < scores[1][1] < 1


def test_edge_case_rows_score_zero_and_single_class_labels_keep_base_lexicon(odd_docs):
    assert collect_sorted(with_toxicity(odd_docs).select("score").distinct()) == [
        (0.0,)
    ]
    assert collect_sorted(drop_toxic(odd_docs)) == collect_sorted(odd_docs)
    assert (
        learn_lexicon(odd_docs, odd_docs.select("doc_id", F.lit(1).alias("toxic")))
        == ENGLISH_INSULTS
    )


def test_recall_and_false_positive_rate_on_held_out_documents(spark, medium_tables):
    labels = load(spark, medium_tables, "labels")
    scored = (
        toxicity_scores(spark, medium_tables).filter("held_out").join(labels, "doc_id")
    )
    positive_rates = dict(scored.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.6 and positive_rates[0] < 0.03

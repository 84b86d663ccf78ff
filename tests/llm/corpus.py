"""Builders for small test corpora. All texts, sites and sources are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
PAGES_SCHEMA = "page_id long, url string, html string"
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """before bucket category cell chunk component_id content count digest file fingerprint group host lang_pred
    leader locator lot n_tokens node offset original page payload population position probability root row sampled score
    secrets sequence_id share size slot tokens topic toxic wanted weight word _metadata _run _serial""".split()


def random_text(
    seed, num_words: int, syllables: str = "ba de ki lo mu ra se ti vo zu"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One",
    "two words   spaced",
    "nul \x00 and 😀 é é İ ß 漢字",
    "1234 ... !!!",
    "x" * 20_000,
    random_text("long", 60_000),
    "again and " * 300,
    random_text("twice", 40),
    random_text("twice", 40),
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from the texts, with sequential ids starting at 0."""
    return make_df(
        spark,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def edge_case_rows() -> list[tuple]:
    """Return rows for the edge-case texts, plus duplicates and rows with null or boundary values in other columns."""
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate_row = (100, random_text("repeated", 30), "de", "books")
    null_rows = [
        (None, random_text("no id", 30), "en", "web"),
        (101, random_text("bare", 30), None, None),
    ]
    boundary_rows = [
        (2**63 - 1, random_text("extreme", 30), "de", "web"),
        (-(2**63), random_text("extreme", 30), "de", "web"),
    ]
    return [*rows, duplicate_row, duplicate_row, *null_rows, *boundary_rows]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with operator columns or require quoting."""
    return df.withColumns(
        {
            name: F.lit("other")
            for name in [*CONFLICTING_COLUMNS, "with.dot"]
            if name not in df.columns
        }
    )

"""Sample a corpus to match target token shares by source, language, topic or any other column.

Token counts are aggregated per cell (a combination of categories). Iterative proportional fitting
(raking) scales the cell weights to each marginal in turn until they converge. A cell's weight is then
the sampling probability of its documents. Only DataFrame operations are used and cells are never
collected to the driver, so dimensions can have arbitrarily high cardinality.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import zero_if_null, safe_divide, total
from tillroll.operators.layout import with_column_evaluated_once
from tillroll.sources.scratch import materialize, release

GENERAL_TOPIC = "general"
# Keywords used to infer a topic for corpora without topic labels.
TOPIC_KEYWORDS = {
    "legal": (
        "copyright",
        "licence",
        "license",
        "licensed",
        "liability",
        "rights",
        "warranty",
    ),
    "science": ("experiment", "hypothesis", "molecule", "protein", "theorem"),
    "software": ("api", "compiler", "database", "password", "server", "token"),
    "web": ("com", "email", "http", "https", "org", "www"),
}

# Without a cap, the weight of a fully sampled cell would grow without bound.
_MAX_WEIGHT = 1e6


@dataclass(frozen=True)
class FixedWeights:
    """Explicit weights for a dimension's categories, normalized to sum to 1 over the categories in the data."""

    weights: Mapping[str | None, float]
    others: float = 0.0

    def __post_init__(self) -> None:
        if min([self.others, *self.weights.values()]) < 0:
            raise ValueError("A target weight can't be negative.")

    def weight(self, category: Column, token_count: Column) -> Column:
        cases = [
            F.when(category.eqNullSafe(name), float(weight))
            for name, weight in self.weights.items()
        ]
        return F.coalesce(*cases, F.lit(float(self.others)))


@dataclass(frozen=True)
class TemperatureWeights:
    """Weights each category by its token count raised to ``exponent``: 1 keeps the original shares, 0 is uniform."""

    exponent: float

    def weight(self, category: Column, token_count: Column) -> Column:
        return F.pow(token_count, self.exponent)


Targets = Mapping[str, FixedWeights | TemperatureWeights]


def with_tokens_and_topic(
    docs_df: DataFrame, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> DataFrame:
    """Add or replace ``n_tokens``, the number of alphanumeric tokens in the full text, and ``topic``.

    The topic with the most distinct keyword matches is chosen; ties resolve to the alphabetically last.
    Text with no matches, including null or empty text, falls back to ``general``.
    """
    words = F.col("topic")
    all_keywords = F.lit(
        sorted({word for terms in keywords.values() for word in terms})
    ).cast("array<string>")
    tokenized_df = with_column_evaluated_once(
        docs_df,
        "topic",
        F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"),
    )
    counted_df = tokenized_df.withColumn(
        "n_tokens", F.size(F.array_remove(words, "")).cast("long")
    )
    matches_df = with_column_evaluated_once(
        counted_df, "topic", F.array_intersect(words, all_keywords)
    )
    match_counts = [
        (F.size(F.array_intersect(words, F.lit(list(terms)))), topic)
        for topic, terms in keywords.items()
    ]
    candidates = [
        F.struct(count.alias("votes"), F.lit(topic).alias("name"))
        for count, topic in match_counts
    ]
    fallback = F.struct(F.lit(0.5).alias("votes"), F.lit(GENERAL_TOPIC).alias("name"))
    return matches_df.withColumn(
        "topic", F.array_max(F.array(fallback, *candidates))["name"]
    )


def _cell_key(targets: Targets) -> Column:
    """Build a null-safe composite key from a document's categories, treating null as its own category."""
    return F.array(*[F.col(name).cast("string") for name in targets])


def _target_marginal(
    cells_df: DataFrame, dimension: int, target: FixedWeights | TemperatureWeights
) -> DataFrame:
    """Return each ``category`` of a dimension with its target ``share`` of the sample."""
    category = F.slice("cell", dimension + 1, 1).alias("category")
    weights_df = cells_df.groupBy(category).agg(F.sum("tokens").alias("tokens"))
    weights_df = weights_df.select(
        "category", target.weight(F.col("category")[0], F.col("tokens")).alias("share")
    )
    return weights_df.withColumn(
        "share",
        zero_if_null(safe_divide("share", weights_df.agg(F.sum("share")).scalar())),
    )


def rake(
    docs_df: DataFrame,
    targets: Targets,
    token_share: float,
    tokens_col: str = "n_tokens",
    tolerance: float = 1e-3,
    max_iterations: int = 200,
) -> DataFrame:
    """Return one row per ``cell`` that has ``tokens``, with the sampling ``probability`` that meets the targets.

    The target sample size is ``token_share`` of all tokens. Sampling is without replacement, so
    probabilities are capped at 1 during fitting. A category too small for its target is fully sampled,
    and the sample may fall short by the deficit. If targets conflict, the last takes precedence.
    Fitting converges when an iteration changes at most a ``tolerance`` fraction of the sample.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "Mixing needs a target, and a share of the tokens above 0 and at most 1."
        )
    token_counts_df = (
        docs_df.filter(F.col(tokens_col) > 0)
        .groupBy(_cell_key(targets).alias("cell"))
        .agg(F.sum(tokens_col).alias("tokens"))
    )
    cells_df = materialize(token_counts_df)
    token_budget = token_share * cells_df.agg(total("tokens")).first()[0]
    probability = F.least("weight", F.lit(1.0))

    def with_category(df: DataFrame, dimension: int) -> DataFrame:
        return df.withColumn("category", F.slice("cell", dimension + 1, 1))

    initial_df = cells_df.withColumns(
        {"weight": F.lit(float(token_share)), "shares": F.array().cast("array<double>")}
    )
    for dimension, target in enumerate(targets.values()):
        initial_df = with_category(initial_df, dimension).join(
            materialize(_target_marginal(cells_df, dimension, target)), "category"
        )
        initial_df = initial_df.withColumn(
            "shares", F.array_append("shares", F.col("share"))
        ).drop("share")
    cells_df = materialize(initial_df)

    for _ in range(max_iterations):
        current_df = cells_df.withColumn("before", probability)
        for dimension in range(len(targets)):
            current_df = with_category(current_df, dimension)
            marginal_df = materialize(
                current_df.groupBy("category").agg(
                    F.sum(F.col("tokens") * probability).alias("drawn")
                )
            )
            scaled_weight = F.col("weight") * zero_if_null(
                safe_divide(F.col("shares")[dimension] * token_budget, "drawn")
            )
            current_df = current_df.join(marginal_df, "category").withColumn(
                "weight", F.least(scaled_weight, F.lit(_MAX_WEIGHT))
            )
            current_df = materialize(current_df.drop("drawn"))
            release(cells_df, marginal_df)
            cells_df = current_df
        if (
            cells_df.agg(
                total(F.col("tokens") * F.abs(probability - F.col("before")))
            ).first()[0]
            <= tolerance * token_budget
        ):
            return cells_df.select("cell", "tokens", probability.alias("probability"))
    raise RuntimeError(f"The weights have not settled after {max_iterations} sweeps.")


def with_mixture_sample(
    docs_df: DataFrame,
    targets: Targets,
    token_share: float,
    tokens_col: str = "n_tokens",
    seed: int = 0,
) -> DataFrame:
    """Add or replace each row's calibrated ``probability`` (see :func:`rake`) and its ``sampled`` flag.

    Sampling hashes ``doc_id`` and ``seed``, so it is deterministic across retries; rows with equal or null
    ids share a random value. A row without tokens uses its cell's rate, or isn't sampled if the cell has no tokens.
    """
    rates_df = rake(docs_df, targets, token_share, tokens_col).select(
        "cell", "probability"
    )
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit("mixing"), F.lit(seed), "row.doc_id"), 11)
        / 2**53
    )
    keyed_df = docs_df.drop("probability", "sampled").select(
        F.struct("*").alias("row"), _cell_key(targets).alias("cell")
    )
    joined_df = keyed_df.join(rates_df, "cell", "left").withColumn(
        "probability", zero_if_null("probability")
    )
    return joined_df.select(
        "row.*", "probability", (uniform_hash < F.col("probability")).alias("sampled")
    )

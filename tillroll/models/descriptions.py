"""Classify descriptions as staff notes or product names, using reviewed descriptions as training data."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import character_ngrams, contains_any, strip
from tillroll.models.fitting import constant_label_probability
from tillroll.operators.prepare import DEFAULT_RULES, ProductRules

HASHED_FEATURES = 2**15
NGRAM_LENGTH = 4


def _with_features(df: DataFrame) -> DataFrame:
    """Add hashed, L2-normalised word and character n-gram features for the full description."""
    text = F.lower(strip(F.col("description")))
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    tokens = df.withColumn(
        "tokens",
        F.concat(F.split(text, r"\s+"), character_ngrams(padded, NGRAM_LENGTH)),
    )
    hashing_tf = HashingTF(
        numFeatures=HASHED_FEATURES, binary=True, inputCol="tokens", outputCol="present"
    )
    return Normalizer(inputCol="present", outputCol="features").transform(
        hashing_tf.transform(tokens)
    )


def with_note_probability(descriptions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the ``probability`` that a ``description`` is a note, using logistic regression trained on ``reviews``."""
    labels = reviews.select(
        "description", F.col("is_admin").cast("double").alias("label")
    ).dropna()
    train_df = labels.groupBy("description", "label").agg(F.count("*").alias("weight"))
    if (constant := constant_label_probability(train_df)) is not None:
        return descriptions.withColumn("probability", F.lit(constant))
    estimator = LogisticRegression(
        regParam=1e-3,
        standardization=False,
        tol=1e-3,
        maxIter=40,
        weightCol="weight",
        probabilityCol="chances",
    )
    scored = estimator.fit(_with_features(train_df)).transform(
        _with_features(descriptions)
    )
    return scored.select(
        *descriptions.columns, vector_to_array("chances")[1].alias("probability")
    )


def classify_descriptions(
    lines: DataFrame,
    reviews: DataFrame,
    hold_out_every: int = 5,
    rules: ProductRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the model prediction and keyword match for each distinct description in ``lines`` or ``reviews``.

    Reviews whose ``label_id`` is a multiple of ``hold_out_every`` are held out as a test set.
    """
    descriptions = (
        lines.select("description")
        .union(reviews.select("description"))
        .dropna()
        .distinct()
    )
    train_df = reviews.filter(F.col("label_id") % hold_out_every != 0)
    return with_note_probability(descriptions, train_df).select(
        "description",
        contains_any(F.col("description"), rules.keywords).alias("keyword_match"),
        "probability",
        (F.col("probability") >= 0.5).alias("predicted_admin"),
    )

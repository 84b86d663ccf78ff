"""Linear models over column expressions.

Models are fitted with Spark ML and returned as column expressions, so scoring stays in generated
code and works on any DataFrame that has the feature columns.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import total
from tillroll.sources.scratch import materialize

# Just enough regularisation to keep coefficients finite under collinearity or perfect separation.
RIDGE_PENALTY = 1e-3


def to_feature_vector(features: Sequence[Column]) -> Column:
    """Assemble columns into the ``features`` vector that Spark ML expects."""
    return array_to_vector(
        F.array(*[feature.cast("double") for feature in features])
    ).alias("features")


def _prepare_training_data(
    df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    """Return each row's ``label``, unit ``weight`` and ``features``, materialized as fitting takes several passes."""
    names = [f"feature_{i}" for i in range(len(features))]
    materialized = materialize(
        df.select([col.cast("double") for col in (label, *features)]).toDF(
            "label", *names
        )
    )
    return materialized.select(
        "label",
        F.lit(1).alias("weight"),
        to_feature_vector([F.col(name) for name in names]),
    )


def _linear_predictor(model, features: Sequence[Column]) -> Column:
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients.toArray(), features)
    )
    return sum(terms, F.lit(model.intercept))


def constant_label_probability(train_df: DataFrame) -> float | None:
    """Return the smoothed mean of the binary ``label`` if it is constant (nothing to fit), otherwise ``None``."""
    total_weight, positive_weight = train_df.agg(
        total("weight"), total(F.col("label") * F.col("weight"))
    ).first()
    return (
        (positive_weight + 1) / (total_weight + 2)
        if positive_weight in (0, total_weight)
        else None
    )


def fit_logistic_regression(
    df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression on a boolean ``label`` and return the predicted probability as a column."""
    train_df = _prepare_training_data(df, features, label)
    if (constant := constant_label_probability(train_df)) is not None:
        return F.lit(constant)
    model = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-5).fit(train_df)
    return 1 / (1 + F.exp(-_linear_predictor(model, features)))


def fit_log_linear_regression(
    df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit least squares on the log of a positive ``label`` and return the label's expected value as a column.

    The log transform limits the influence of outliers. Back-transforming alone would give the median,
    so the prediction is scaled by the mean ratio of actual to predicted (Duan's smearing).
    """
    train_df = _prepare_training_data(df, features, F.log(label))
    if train_df.isEmpty():
        return F.lit(0.0)
    model = LinearRegression(regParam=RIDGE_PENALTY, solver="normal").fit(train_df)
    median = F.exp(_linear_predictor(model, features))
    return median * df.agg(F.avg(label / median)).first()[0]

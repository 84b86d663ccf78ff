"""K-means customer segmentation as an alternative to fixed RFM quintiles."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import as_double
from tillroll.models.fitting import to_feature_vector
from tillroll.operators.rfm import METRICS, rfm_metrics


def rfm_clusters(sales: DataFrame, num_clusters: int = 5, seed: int = 1) -> DataFrame:
    """Return the RFM metrics and k-means ``cluster_no`` for each customer with a dated sale.

    Metrics are log-transformed and standardised so that neither their scale nor a single outlier
    dominates the clustering.
    """
    customers = (
        rfm_metrics(sales)
        .filter(F.col("recency").isNotNull())
        .select("customer_id", "recency", "frequency", as_double("monetary"))
    )
    log_metrics = [F.log1p(name) for name in METRICS]
    count, *stats = customers.agg(
        F.count("*"), *[F.struct(F.avg(col), F.stddev_pop(col)) for col in log_metrics]
    ).first()
    if not count:
        return customers.withColumn("cluster_no", F.lit(0))
    standardised = [
        (col - mean) / stddev if stddev else F.lit(0)
        for col, (mean, stddev) in zip(log_metrics, stats)
    ]
    features_df = customers.select("*", to_feature_vector(standardised))
    # The default block solver fails when there are fewer distinct points than clusters.
    model = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=100,
        tol=0.01,
        solver="row",
        predictionCol="cluster_no",
    ).fit(features_df)
    return model.transform(features_df).drop("features")

"""K-means segmentation of origin accounts by transaction count and amount."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    least,
    lit,
    log1p,
)

from ledgerlake.functions.amounts import is_positive
from ledgerlake.staging import stage

_FEATURE_COLUMNS = ("n_rows", "mean_amount", "max_amount")


def segment_accounts(
    lake_df: DataFrame, n_segments: int = 6, seed: int = 7
) -> DataFrame:
    """Return the row count, mean amount, max amount and ``segment`` of each origin account.

    Features are log-transformed before clustering. Segments are numbered in ascending order of
    their centroid's mean amount.
    """
    # Cap the mean at the max, because the sum inside avg can overflow even with finite amounts.
    mean_amount = least(avg("amount"), F.max("amount"))
    accounts = stage(
        lake_df.where(col("origin_id").isNotNull() & is_positive("amount"))
        .groupBy("origin_id")
        .agg(count("*"), mean_amount, F.max("amount"))
        .toDF("origin_id", *_FEATURE_COLUMNS)
    )
    if not accounts.n_rows:
        return accounts.rows.withColumn("segment", lit(0))
    features_df = accounts.rows.withColumn(
        "features", array_to_vector(array(*map(log1p, _FEATURE_COLUMNS)))
    )
    model = KMeans(k=n_segments, seed=seed, maxIter=30, tol=0.02).fit(features_df)
    center_amounts = [
        center[_FEATURE_COLUMNS.index("mean_amount")]
        for center in model.clusterCenters()
    ]
    cluster_order = sorted(range(len(center_amounts)), key=center_amounts.__getitem__)
    segment = (array_position(lit(cluster_order), col("prediction")) - 1).cast("int")
    return model.transform(features_df).select(
        "origin_id", *_FEATURE_COLUMNS, segment.alias("segment")
    )

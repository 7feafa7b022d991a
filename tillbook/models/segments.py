"""Cluster vendors by sales volume, product range and average sale value."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.missing import all_not_null
from tillbook.functions.numbers import is_positive
from tillbook.sources.scratch import materialize

NUM_SEGMENTS = 5
_MEASURES = ("row_count", "products", "mean_usd")


def build_vendor_profiles(sales: DataFrame) -> DataFrame:
    """Aggregate sales with a positive USD amount by vendor: row count, product count, mean amount."""
    return (
        sales.filter(all_not_null("vendor_id") & is_positive("sale_amount_usd"))
        .groupBy("vendor_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("product_id").alias("products"),
            F.avg("sale_amount_usd").alias("mean_usd"),
        )
    )


def segment(
    profiles: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Add `segment` using k-means on standardised log features. Segment 0 has the lowest volume."""
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    with_features = profiles.withColumn(
        "features", array_to_vector(F.array(*_standardise_features(profiles)))
    )
    model = KMeans(k=num_segments, seed=seed, tol=0.01).fit(with_features)

    volumes = [center[0] for center in model.clusterCenters()]
    clusters_by_volume = F.lit(sorted(range(len(volumes)), key=volumes.__getitem__))
    segment_id = (F.array_position(clusters_by_volume, F.col("prediction")) - 1).cast(
        "int"
    )
    return model.transform(with_features).select(
        *profiles.columns, segment_id.alias("segment")
    )


def _standardise_features(profiles: DataFrame) -> list[Column]:
    log_features = [F.log1p(name) for name in _MEASURES]
    stats = profiles.agg(
        *(F.struct(F.avg(x), F.stddev_pop(x)) for x in log_features)
    ).first()
    return [
        (x - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for x, (mean, stddev) in zip(log_features, stats, strict=True)
    ]

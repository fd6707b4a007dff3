"""Segment buying organisations by purchase frequency, product breadth and value."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.domain import street
from feedmart.domain.feed import open_feed
from feedmart.functions.measures import total
from feedmart.operators.frames import aggregate, with_columns
from feedmart.schemas import VALUE
from feedmart.settings import DEFAULTS, Settings

MEASURES = ("lines", "buying_days", "product_groups", "local_value")
ORGS_PER_PARTITION = 100_000
SEED = 1


def segment_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, segments: int = 5
) -> DataFrame:
    """Return each buying organisation's activity and its k-means segment, numbered from least to most active."""
    feed = open_feed(spark, data_dir, settings)
    activity = aggregate(
        street.get_valid_sales(feed).filter("org_id IS NOT NULL"),
        ["org_id"],
        lines="count(*)",
        buying_days="count(DISTINCT day)",
        product_groups="count(DISTINCT product_group_id)",
        local_value=total("local_value", VALUE),
    )
    return with_segments(feed.tables.scratch.materialize(activity), segments)


def with_segments(activity: DataFrame, segments: int) -> DataFrame:
    """Add a ``segment`` column by clustering the log-transformed, standardised measures."""
    log_exprs = {name: f"log1p(greatest(double({name}), 0D))" for name in MEASURES}
    moments = {
        name: f"array(round(avg({sql}), 9), round(stddev_pop({sql}), 9))"
        for name, sql in log_exprs.items()
    }
    stats = aggregate(activity, [], orgs="count(*)", **moments).first()
    if not stats.orgs:
        return with_columns(activity, segment="0")
    features = [
        f"({sql} - {stats[name][0]}D) / {stats[name][1]}D" if stats[name][1] else "0D"
        for name, sql in log_exprs.items()
    ]

    # K-means initialisation samples by row position, so partition and sort the points deterministically.
    points = activity.select(
        "org_id",
        array_to_vector(F.expr(f"array({', '.join(features)})")).alias("point"),
    )
    training_df = points.repartition(
        stats.orgs // ORGS_PER_PARTITION + 1, "org_id"
    ).sortWithinPartitions("org_id")
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(
        featuresCol="point", k=segments, seed=SEED, maxIter=50, tol=0.02, solver="row"
    ).fit(training_df)

    distances = [
        " + ".join(
            f"pow({feature} - ({coord:.9f}D), 2)"
            for feature, coord in zip(features, centroid, strict=True)
        )
        for centroid in sorted(model.clusterCenters(), key=sum)
    ]
    candidates = ", ".join(
        f"named_struct('distance', {sql}, 'number', {idx})"
        for idx, sql in enumerate(distances)
    )
    return with_columns(activity, segment=f"array_min(array({candidates})).number")

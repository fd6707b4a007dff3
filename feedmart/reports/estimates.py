"""Approximate feed statistics, computed from sketches whose size is bounded regardless of row count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.domain.feed import Feed, open_feed
from feedmart.functions.dates import month_start
from feedmart.functions.measures import LOCAL_VALUE
from feedmart.functions.routes import STREET
from feedmart.operators.frames import aggregate, project, aggregate_grouping_sets
from feedmart.operators.lookups import lookup_join
from feedmart.schemas import VALUE
from feedmart.settings import DEFAULTS, Settings
from feedmart.sources.scratch import make_temp_path

# 2^14 registers give a standard error of 0.8% and use at most 16 kB per sketch.
HLL_LG_CONFIG_K = 14

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The quantile sketch uses doubles. Values with seven decimal places round-trip exactly only below this magnitude.
EXACT_DOUBLE_LIMIT = 10**8


def build_customer_sketches(feed: Feed) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of buying customers per item and month. Sketches are mergeable across loads."""
    lines = feed.lines(STREET).dropna(
        subset=["day", "nordic_item_number", "customer_number_1"]
    )
    keys = ["nordic_item_number", f"{month_start('day')} AS month"]
    return aggregate(
        lines, keys, sketch=f"hll_sketch_agg(customer_number_1, {HLL_LG_CONFIG_K})"
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customer counts per item and month, per item, per month and overall."""
    item, month = "nordic_item_number", "month"
    grouping_sets = {
        "item_month": [item, month],
        "item": [item],
        "month": [month],
        "total": [],
    }
    return aggregate_grouping_sets(
        sketches,
        grouping_sets,
        customers="greatest(hll_sketch_estimate(hll_union_agg(sketch)), 1L)",
    )


def approx_buying_customers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    sketch_dir: str | None = None,
) -> DataFrame:
    """Estimate the distinct customers buying each item, per month and overall, from persisted sketches.

    The feed's sketches are appended to ``sketch_dir``, which defaults to a new directory. Reuse the directory for
    every file to cover the full history; appending the same file twice does not change the counts.
    """
    sketches = build_customer_sketches(open_feed(spark, data_dir, settings))
    sketch_dir = sketch_dir or make_temp_path(spark, "sketches")
    sketches.write.mode("append").parquet(sketch_dir)
    return estimate_distinct_customers(
        spark.read.schema(sketches.schema).parquet(sketch_dir)
    )


def approx_line_value_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the median and upper percentiles of street line values per item, as thresholds for new files.

    Each estimate is a value observed for that item. The rare values that lose precision as doubles are
    recovered by joining back to the original decimals on their double representation.
    """
    feed = open_feed(spark, data_dir, settings)
    keys = ["nordic_item_number"]
    values = project(
        feed.staged(STREET).filter("nordic_item_number IS NOT NULL"),
        *keys,
        value=LOCAL_VALUE,
    )
    quantiles_expr = f"percentile_approx(double(value), array({', '.join(map(str, QUANTILES.values()))}), {QUANTILE_ACCURACY})"
    item_quantiles = aggregate(values, keys, lines="count(value)", found=quantiles_expr)
    estimates = feed.tables.scratch.materialize(
        item_quantiles.selectExpr(
            *keys, "lines", "posexplode(found) AS (place, estimate)"
        )
    )

    value_expr = f"CAST(estimate AS {VALUE})"
    if not estimates.filter(f"abs(estimate) >= {EXACT_DOUBLE_LIMIT}").isEmpty():
        large_values = values.filter(f"abs(value) >= {EXACT_DOUBLE_LIMIT}")
        originals = aggregate(
            large_values, [*keys, "double(value) AS estimate"], original="min(value)"
        )
        estimates, value_expr = (
            lookup_join(estimates, originals, [*keys, "estimate"]),
            f"coalesce(original, {value_expr})",
        )
    columns = {
        name: f"min({value_expr}) FILTER (WHERE place = {index})"
        for index, name in enumerate(QUANTILES)
    }
    return aggregate(estimates, [*keys, "lines"], **columns)


def approx_heavy_keys(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    min_share: float = 0.004,
) -> DataFrame:
    """Find heavy hitters: items, customers and lots that each account for at least ``min_share`` of the data lines.

    A frequent-items sketch selects a small set of candidate keys and only those are counted, which avoids
    shuffling the long tail of keys.
    """
    key_columns = {"item": "item_key", "customer": "customer_key", "lot": "lot"}
    line_keys = project(open_feed(spark, data_dir, settings).lines(), **key_columns)
    frequent = line_keys.freqItems(list(key_columns), support=min_share).toDF(
        *key_columns
    )
    candidates = project(
        frequent.unpivot([], list(key_columns), "kind", "found"),
        "kind",
        key_value="explode(found)",
    )
    occurrences = line_keys.unpivot([], list(key_columns), "kind", "key_value")
    # Safe to broadcast: the sketch keeps at most 1 / min_share keys of each kind.
    matched = lookup_join(
        occurrences, F.broadcast(candidates), ["kind", "key_value"], "left_semi"
    )
    key_counts = aggregate(matched, ["kind", "key_value"], lines="count(*)")
    return key_counts.filter(
        F.expr("lines")
        >= aggregate(line_keys, [], floor=f"count(*) * {min_share}").scalar()
    )

"""Predict an organisation's type from its purchases.

The model is naive Bayes over the features of an organisation's lines. It consists only of per-type sums,
so each organisation is scored with its own contribution subtracted. This gives exact leave-one-out
predictions in a single pass, where a fitted estimator would need a model per fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.domain import crosswalk
from feedmart.domain.feed import Feed, open_feed
from feedmart.functions.routes import STREET
from feedmart.operators.frames import aggregate, with_columns
from feedmart.operators.lookups import lookup_join
from feedmart.settings import DEFAULTS, Settings

FEATURE_EXPRS = {
    "class": "product_class",
    "size": "floor(2 * log2(abs(qty)))",
    "document": "document_type",
}

# Total weight of an organisation's lines. They are correlated, so it is dampened to stop large buyers dominating a type.
ORG_WEIGHT = "pow(ln(1 + lines), 2) + 1"
SMOOTHING = 0.5

# Weights and scores are summed as fixed-point integers, so that results do not depend on row order.
FIXED_POINT_SCALE = 10**6


def learn_org_type(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each buying organisation's known type, the type predicted from its street lines, and a confidence."""
    feed = open_feed(spark, data_dir, settings)
    return predict_org_types(
        feed.tables.scratch.materialize(build_purchase_profiles(feed))
    )


def build_purchase_profiles(feed: Feed) -> DataFrame:
    """Compute a ``weight`` per organisation, ``trait`` and ``value``, with the line count and ``known_type``."""
    feature_exprs = [
        f"coalesce(CAST({sql} AS string), '') AS {name}"
        for name, sql in FEATURE_EXPRS.items()
    ]
    line_counts = aggregate(
        feed.lines(STREET), ["customer_key", *feature_exprs], copies="count(*)"
    )
    purchases = crosswalk.with_customer_link(line_counts, feed.tables).filter(
        "org_id IS NOT NULL"
    )
    unpivoted = purchases.unpivot(
        ["org_id", "copies"], list(FEATURE_EXPRS), "trait", "value"
    )
    counts = aggregate(unpivoted, ["org_id", "trait", "value"], copies="sum(copies)")
    with_lines = with_columns(
        counts, lines=f"sum(copies) OVER (PARTITION BY org_id) DIV {len(FEATURE_EXPRS)}"
    )
    weighted = with_columns(
        with_lines,
        weight=f"bigint({FIXED_POINT_SCALE} * copies * ({ORG_WEIGHT}) / lines)",
    ).drop("copies")
    profiles = with_columns(
        weighted, org_weight="sum(weight) OVER (PARTITION BY org_id)"
    )
    return profiles.join(
        feed.tables.read("org").selectExpr("org_id", "org_type AS known_type"),
        "org_id",
        "left",
    )


def predict_org_types(profiles: DataFrame) -> DataFrame:
    """Predict each organisation's type from the other labelled organisations, or null if there are none."""
    labelled = profiles.filter("known_type IS NOT NULL").withColumnRenamed(
        "known_type", "type"
    )
    feature_weights = aggregate(
        labelled, ["type", "trait", "value"], seen_weight="sum(weight)"
    )
    type_totals = aggregate(
        labelled, ["type"], orgs="count(DISTINCT org_id)", type_weight="sum(weight)"
    )
    # Types are low-cardinality codes, so they fit in a single array.
    types = aggregate(
        type_totals, [], types="collect_list(struct(type, orgs, type_weight))"
    )
    candidates = profiles.withColumn("types", types.scalar()).selectExpr(
        *profiles.columns, "inline_outer(types)"
    )

    def leave_one_out(total_sql: str, own_sql: str) -> str:
        return f"({total_sql} - IF(type = known_type, {own_sql}, 0))"

    numerator = f"{leave_one_out('coalesce(seen_weight, 0)', 'weight')} / {FIXED_POINT_SCALE} + {SMOOTHING}D"
    denominator = f"{leave_one_out('type_weight', 'org_weight')} / {FIXED_POINT_SCALE * len(FEATURE_EXPRS)} + {2 * SMOOTHING}D"
    keys = ["org_id", "known_type", "lines"]
    scores = aggregate(
        lookup_join(candidates, feature_weights, ["type", "trait", "value"]),
        [*keys, "type"],
        score=f"ln(min({leave_one_out('orgs', '1')})) + sum(bigint(weight * ln(({numerator}) / ({denominator})))) / {FIXED_POINT_SCALE}",
    )
    with_odds = with_columns(
        scores,
        odds=f"bigint({FIXED_POINT_SCALE} * exp(score - max(score) OVER (PARTITION BY org_id)))",
    )
    best_type_sql = "max_by(type, (score, type)) FILTER (WHERE score IS NOT NULL)"
    return aggregate(
        with_odds,
        keys,
        predicted_type=best_type_sql,
        confidence=f"{FIXED_POINT_SCALE} / sum(odds)",
    )

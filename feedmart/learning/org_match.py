"""Match customer directory entries to organisations, using valid customer links as training data.

Candidates are organisations with a fuzzy name match in the same postcode, or an exact name match in the
same brick. A logistic regression trained on the valid links estimates each candidate's match probability.
Links created by stewards are excluded from training, so they can serve as a test set.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from feedmart.domain import crosswalk, stewardship
from feedmart.functions.literals import literal
from feedmart.functions.text import blank_to_null, remove_spaces
from feedmart.operators.frames import (
    aggregate,
    with_columns,
    project,
    spread,
    union_by_name,
)
from feedmart.operators.lookups import lookup_join
from feedmart.operators.similarity import fuzzy_match_names
from feedmart.settings import DEFAULTS, Settings
from feedmart.sources.tables import Tables
from feedmart.sources.warehouse import open_tables

# Letters often typed without their diacritics, and their ASCII equivalents.
ACCENTED, PLAIN = "ÅÄÖÉÜ", "AAOEU"

# All features have low cardinality, so the training pairs aggregate to a few hundred weighted rows.
FEATURES = {
    "distance": "min(distance)",
    "same_postcode": "int(bool_or(same_postcode))",
    "same_brick": "int(bool_or(same_brick))",
    "namesakes": "int(ceil(log2(min(namesakes))))",
    "short_name": "int(max(length(name)) < 6)",
}

MIN_SCORE = 0.5

# Additive smoothing: a pseudocount added to both classes, so a feature combination with only matches still scores below 1.
AMBIGUITY_MARGIN = 0.1


def learn_org_match(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train the match model and return a suggested organisation and score for each held or steward-linked customer."""
    tables = open_tables(spark, data_dir, settings)
    entries = tables.scratch.materialize(_entries(tables))
    pairs = tables.scratch.materialize(_build_candidate_pairs(entries, tables))
    scored_pairs = with_columns(
        pairs.filter("role != 'train'"),
        score=_fit_match_model(pairs.filter("role = 'train'")),
    )
    best_matches = aggregate(
        scored_pairs.filter(f"score >= {MIN_SCORE}"),
        ["source_key"],
        suggested_org_id="min_by(org_id, (-score, org_id))",
        score="max(score)",
    )
    prediction_keys = (
        entries.filter("role != 'train'").selectExpr("source_key", "role").distinct()
    )
    return prediction_keys.join(best_matches, "source_key", "left")


def _entries(tables: Tables) -> DataFrame:
    """Return normalised directory entries for the customer keys used in training (train) or prediction (test, held)."""
    org_links = tables.read(
        "xref",
        f"source_system = {literal(tables.settings.feed_system)} AND target_table = 'ORG'",
    )
    link_order = f"IF({crosswalk.IS_USABLE_LINK}, xref_id, NULL)"
    customer_keys = aggregate(
        org_links,
        ["source_key"],
        valid=f"min_by(hold_flag = 'V', {link_order})",
        org_id=f"min_by(target_id, {link_order})",
        held="bool_or(hold_flag = 'H')",
    )
    roles = project(
        lookup_join(
            customer_keys,
            project(tables.scan("org"), "org_id", present="true"),
            ["org_id"],
        ),
        "source_key",
        role="CASE WHEN present THEN IF(valid, 'train', 'test') WHEN valid IS NULL AND held THEN 'held' END",
        true_org_id="IF(valid, org_id, NULL)",
    )
    entries = stewardship.join_directory(
        roles.filter("role IS NOT NULL"),
        stewardship.get_customer_directory(tables),
        "inner",
    )
    normalized_columns = {
        "block": remove_spaces("postcode"),
        "name": _normalize_name("name", tables.settings),
    }
    return project(
        entries, *roles.columns, "brick_number", **normalized_columns
    ).distinct()


def _get_org_sites(tables: Tables) -> DataFrame:
    """Return one row per organisation, name variant and postcode.

    Business names usually end in a business type, such as "clinic", which the directory omits.
    """
    name_variants = (
        "short_name",
        "business_name",
        r"regexp_replace(business_name, r' \S+$', '')",
    )
    names = f"explode(array_distinct(array({', '.join(_normalize_name(name, tables.settings) for name in name_variants)})))"
    orgs = project(
        spread(tables.read("org"), "org_id"),
        "org_id",
        area_id="brick_area_id",
        candidate=names,
    )
    bricks = tables.read("geo_area").selectExpr("area_id", "brick_number AS org_brick")
    orgs_with_brick = lookup_join(
        orgs.filter("candidate IS NOT NULL"), bricks, ["area_id"]
    )
    postcodes = project(
        tables.read("org_address"), "org_id", block=remove_spaces("postcode")
    ).distinct()
    return lookup_join(orgs_with_brick, postcodes, ["org_id"]).drop("area_id")


def _build_candidate_pairs(entries: DataFrame, tables: Tables) -> DataFrame:
    """Build one feature row per customer key and candidate organisation.

    Organisations sharing a name, location and brick are indistinguishable, so they are deduplicated to the lowest id
    with a count. For an entry in another brick, all same-name organisations in the postcode are equally likely.
    """
    sites = tables.scratch.materialize(_get_org_sites(tables))

    def deduplicate_sites(*blocking_keys: str) -> DataFrame:
        return aggregate(
            sites,
            [*blocking_keys, "candidate"],
            org_id="min(org_id)",
            namesakes="count(DISTINCT org_id)",
        )

    by_brick = with_columns(
        deduplicate_sites("block", "org_brick"),
        in_all="sum(namesakes) OVER (PARTITION BY block, candidate)",
    )
    fuzzy_matches = lookup_join(
        fuzzy_match_names(entries, sites, tables.scratch),
        by_brick,
        ["block", "candidate"],
        "inner",
    )
    postcode_pairs = with_columns(
        lookup_join(entries, fuzzy_matches, ["block", "name"], "inner"),
        same_postcode="true",
        same_brick="(brick_number = org_brick) IS TRUE",
        namesakes="IF(brick_number = org_brick, namesakes, in_all)",
    )
    brick_candidates = deduplicate_sites("org_brick AS brick_number").withColumnRenamed(
        "candidate", "name"
    )
    brick_pairs = lookup_join(
        entries, brick_candidates, ["brick_number", "name"], "inner"
    )
    pairs = union_by_name(
        [
            postcode_pairs,
            with_columns(
                brick_pairs, same_postcode="false", same_brick="true", distance="0"
            ),
        ]
    )
    return aggregate(pairs, ["source_key", "role", "true_org_id", "org_id"], **FEATURES)


def _fit_match_model(pairs: DataFrame) -> str:
    """Train on labelled pairs and return SQL for a pair's match probability."""
    pair_counts = aggregate(
        pairs,
        list(FEATURES),
        matches="count_if(org_id = true_org_id)",
        pairs="count(*)",
    )
    weighted = pair_counts.selectExpr(
        *FEATURES,
        f"stack(2, 1D, matches + {AMBIGUITY_MARGIN}D, 0D, pairs - matches + {AMBIGUITY_MARGIN}D) AS (label, weight)",
    )
    # Use a single sorted partition so the optimiser's floating-point sums are deterministic.
    ordered = weighted.repartition(1).sortWithinPartitions(*FEATURES, "label")
    training_data = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(ordered)
    if pairs.isEmpty():
        return "CAST(NULL AS double)"
    model = LogisticRegression(weightCol="weight", maxIter=15, regParam=1e-4).fit(
        training_data
    )
    terms = (
        f"{coefficient:.6f}D * {name}"
        for name, coefficient in zip(FEATURES, model.coefficients, strict=True)
    )
    return f"1 / (1 + exp(-({' + '.join([f'{model.intercept:.6f}D', *terms])})))"


def _normalize_name(name: str, settings: Settings) -> str:
    """Return SQL that uppercases a name and strips common diacritics, legal forms and words containing the noise word."""
    noise_patterns = [
        rf"\S*{re.escape(settings.name_noise_word.upper())}\S*",
        *map(re.escape, settings.legal_forms),
    ]
    noise_regex = literal(rf"(?<!\S)({'|'.join(noise_patterns)})(?!\S)")
    return blank_to_null(
        f"translate(trim(regexp_replace(upper({name}), {noise_regex}, '')), '{ACCENTED}', '{PLAIN}')"
    )

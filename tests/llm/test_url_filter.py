"""Test Bloom filter cascades and URL verdicts against naive matching. All URLs are synthetic."""

from __future__ import annotations

import re
from random import Random

import duckdb

from feedmart.llm.bloom import BloomFilterCascade, filter_listed_keys
from feedmart.llm.queries import url_verdicts
from feedmart.llm.url_filter import apply_url_rules
from feedmart.statements import load_statement
from tests.builders import collect_sorted
from tests.llm.corpus import add_conflicting_columns

RULES_SCHEMA = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "a.b/x",
    "://",
    "http://a.b",
    "HTTP://É.A.B/X?y#z",
    "x://a.b?q=/x",
    "x://a.b#/x",
    "x://a.b:80/x",
]
EDGE_CASE_URLS += [
    "x://b/x://a/",
    "x://\na.b/x\n",
    "x://.b/",
    f"x://{'a.' * 5000}b/{'x' * 50_000}",
]


def reference_url_verdict(url, rules, blocked_sites):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (re.sub("[A-Z]", lambda letter: letter[0].lower(), match[1]), match[2])
        if match
        else ("", "")
    )
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    normalized_host = re.sub(":[0-9]*$", "", host.split("@")[-1]).rstrip(".")
    blocked_site = max(
        (
            domain
            for domain in blocked_sites
            if f".{normalized_host}".endswith(f".{domain}")
        ),
        key=len,
        default=None,
    )
    *_, verdict, rule = max(
        matching_rules, default=("block" if blocked_site else "allow", None)
    )
    return host, path, rule, blocked_site, verdict


def test_multilevel_cascade_is_exact_over_its_universe(spark):
    universe_df = spark.range(100_000).selectExpr(
        "CAST(id % 70000 AS string) AS key", "id"
    )
    cascade = BloomFilterCascade.build(
        spark.range(0, 90_000, 7).selectExpr("CAST(id AS string) AS key"), universe_df
    )
    assert len(cascade.levels) >= 4
    assert sum(8 * len(level.words) for level in cascade.levels) < 2 * 90_000 / 7
    assert universe_df.filter(
        cascade.contains(universe_df.key) != (universe_df.id % 7 == 0)
    ).isEmpty()


def test_key_list_over_limit_is_filtered_correctly_in_multiple_passes(spark):
    df = spark.range(2000).selectExpr(
        "id", "array(CAST(id AS string), CAST(id + 1 AS string)) AS keys"
    )
    filtered_df = filter_listed_keys(
        df,
        "keys",
        spark.range(0, 3000, 3).selectExpr("CAST(id AS string) AS key"),
        keys_per_pass=500,
    )
    assert collect_sorted(filtered_df) == [
        (n, [str(key) for key in (n, n + 1) if key % 3 == 0]) for n in range(2000)
    ]


def test_applies_longest_rule_then_blocklist_without_joins_or_python_udfs(spark):
    rng = Random(1)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))

    def generate_path():
        return rng.choice(["", "/", "/x", "/x/", "/xy", "/X", "/x/y", "/é"])

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(40)
    ]
    rules += [("c.c", "/x", "allow"), ("c.c", "/x", "block"), ("c", "/x/y", "allow")]
    blocked_sites = [generate_host() for _ in range(12)]
    urls = (
        [f"https://{generate_host()}{generate_path()}" for _ in range(1500)]
        + EDGE_CASE_URLS * 2
        + ["x://c.c/x/y"]
    )
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("b", "/", None),
        ("b", "/", "deny"),
        ("a", ".b", "block"),
    ]
    pages_df = add_conflicting_columns(
        spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"),
        "host",
        "name",
        "cut",
    )
    unnormalized_rules = [
        (domain.upper(), path_prefix or None, verdict)
        for domain, path_prefix, verdict in rules
    ]
    verdicts_df = apply_url_rules(
        pages_df,
        spark.createDataFrame(unnormalized_rules + invalid_rules, RULES_SCHEMA),
        spark.createDataFrame(
            [(domain,) for domain in [*blocked_sites, *blocked_sites, None]],
            "host string",
        ),
    )
    actual = collect_sorted(
        verdicts_df, "page_id", "host", "path", "rule", "blocked_site", "verdict"
    )
    assert actual == [
        (page_id, *reference_url_verdict(url, rules, blocked_sites))
        for page_id, url in enumerate(urls)
    ]
    assert not re.search(
        "Join|Exchange|Python",
        verdicts_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_input_dir_blocklist_is_not_bypassed_by_port_trailing_dot_or_userinfo(
    spark, tmp_path
):
    hosts = [
        "bad.test",
        "bad.test:8080",
        "www.bad.test.",
        "u:p@bad.test",
        "bad.test@good.test",
    ]
    pages_df = spark.createDataFrame(
        [(n, f"http://{host}/") for n, host in enumerate(hosts)],
        "page_id int, url string",
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    spark.sql("SELECT 'Bad.Test.' AS host").write.parquet(
        str(tmp_path / "blocked_sites.parquet")
    )
    actual = collect_sorted(
        url_verdicts(spark, str(tmp_path)), "page_id", "host", "verdict"
    )
    assert actual == [
        (n, host, "allow" if "good" in host else "block")
        for n, host in enumerate(hosts)
    ]


def test_empty_lists_allow_all_urls_and_empty_input_returns_no_rows(spark):
    rules_df = spark.createDataFrame([("b", "/", "block")], RULES_SCHEMA)
    pages_df = spark.sql("SELECT 'x://a.b/' AS url")
    assert collect_sorted(
        apply_url_rules(pages_df, rules_df.limit(0), rules_df.limit(0)),
        "rule",
        "verdict",
    ) == [(None, "allow")]
    assert apply_url_rules(pages_df.limit(0), rules_df, rules_df).collect() == []


def test_sample_page_verdicts_match_reference_sql(spark, larger_sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW pages AS SELECT * FROM '{larger_sample_dir}/pages.parquet'"
    )
    expected = connection.execute(load_statement(url_verdicts)).fetchall()
    assert collect_sorted(url_verdicts(spark, larger_sample_dir)) == sorted(expected)

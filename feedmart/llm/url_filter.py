"""Filter URLs with allow/block rules and a site blocklist, without joins or Python UDFs.

Each URL is expanded into the few candidate keys that an entry could match. A single Bloom filter cascade,
built over all candidate keys in the corpus, gives an exact membership test. Pages are never shuffled,
so skew adds no cost, even if one host accounts for a third of them.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame

from feedmart.llm.bloom import KEYS_PER_PASS, filter_listed_keys
from feedmart.llm.tasks import temp_column_name
from feedmart.operators.frames import aggregate, with_columns, project, union_by_name

# One-letter key prefixes that identify the entry type.
_ALLOW, _BLOCK, _SITE = "'a'", "'b'", "'s'"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_sites: DataFrame,
    keys_per_pass: int = KEYS_PER_PASS,
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule``, ``blocked_site`` and ``verdict`` based on each page's ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    continues up to ``?`` or ``#``. If the URL is null or has no ``://``, both are empty and nothing matches.

    A rule (host, path, verdict) matches its host and all subdomains by path prefix. The longest matching
    rule sets the verdict, ``allow`` or ``block``; ties go to the longer host, and then to ``block``.
    If no rule matches, a page is blocked when its host is a ``host`` in ``blocked_sites`` or a subdomain of one.
    For the blocklist only, hosts are normalized as in a browser: user info, port and trailing dots are removed.

    A null rule path is treated as empty and matches every path. Entries with no host or an unknown verdict are
    ignored, and duplicate entries count once. Every row of ``pages`` is preserved, including duplicates.
    """
    entries = _entries(rules, blocked_sites)
    # Safe to collect: n distinct depths or lengths require on the order of n squared characters of input.
    stats_df = aggregate(
        entries,
        [],
        depths="collect_set(size(split(host, '[.]')))",
        lengths="collect_set(length(path))",
    )
    depths, lengths = (
        f"array({', '.join(map(str, sorted(values or [0])))})"
        for values in stats_df.first()
    )
    host_suffixes, site_suffixes = (
        f"array_distinct(transform({depths}, depth -> substring_index({host}, '.', -depth)))"
        for host in ("host", _normalize_host_sql("host"))
    )
    path_prefixes = f"array_distinct(transform({lengths}, cut -> left(path, cut)))"
    rule_keys = f"flatten(transform({host_suffixes}, name -> transform({path_prefixes}, start -> name || start)))"
    keys_by_kind = {_ALLOW: rule_keys, _BLOCK: rule_keys, _SITE: site_suffixes}
    candidates = " || ".join(
        f"transform({keys}, name -> {kind} || name)"
        for kind, keys in keys_by_kind.items()
    )

    keys_col = temp_column_name("keys")
    best_rule_col = temp_column_name("winner")
    keyed_df = with_columns(split_urls(pages), **{keys_col: candidates})
    matched_df = filter_listed_keys(
        keyed_df, keys_col, project(entries, key="kind || host || path"), keys_per_pass
    )
    annotated_df = with_columns(
        with_columns(
            matched_df,
            **{best_rule_col: _longest_match_sql(keys_col, f"IN ({_ALLOW}, {_BLOCK})")},
        ),
        rule=f"substring({best_rule_col}, 2)",
        blocked_site=f"substring({_longest_match_sql(keys_col, f'= {_SITE}')}, 2)",
    )
    is_blocked = (
        f"coalesce(left({best_rule_col}, 1) = {_BLOCK}, blocked_site IS NOT NULL)"
    )
    return with_columns(
        annotated_df, verdict=f"IF({is_blocked}, 'block', 'allow')"
    ).drop(keys_col, best_rule_col)


def split_urls(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` columns parsed from ``url``."""
    parts = [
        f"coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', {group}), '')"
        for group in (1, 2)
    ]
    return with_columns(pages, host=_ascii_lower_sql(parts[0]), path=parts[1])


def _entries(rules: DataFrame, blocked_sites: DataFrame) -> DataFrame:
    """Union the rules and blocklist entries that can match a URL. Their host and path concatenate unambiguously."""
    kind = f"CASE verdict WHEN 'allow' THEN {_ALLOW} WHEN 'block' THEN {_BLOCK} END"
    entry_dfs = [
        project(
            rules, kind=kind, host=_ascii_lower_sql("host"), path="coalesce(path, '')"
        ),
        project(
            blocked_sites,
            kind=_SITE,
            host=_normalize_host_sql(_ascii_lower_sql("host")),
            path="''",
        ),
    ]
    return union_by_name(entry_dfs).filter(
        "kind IS NOT NULL AND host RLIKE '^[^/]+$' AND (path = '' OR path LIKE '/%')"
    )


def _longest_match_sql(keys: str, kind_predicate: str) -> str:
    matches = f"filter({keys}, key -> left(key, 1) {kind_predicate})"
    rank = "named_struct('size', length(key), 'host_size', instr(key || '/', '/'), 'key', key)"
    return f"array_max(transform({matches}, key -> {rank})).key"


def _normalize_host_sql(host: str) -> str:
    return f"trim(TRAILING '.' FROM regexp_replace(substring_index({host}, '@', -1), ':[0-9]*+$', ''))"


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

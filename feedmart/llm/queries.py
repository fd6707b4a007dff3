"""Entry points that run each corpus operator with its production settings on a full table in ``data_dir``."""

from __future__ import annotations

import os
from hashlib import sha256
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from feedmart.functions.literals import literal
from feedmart.llm.decontamination import find_leaks
from feedmart.llm.diagonals import Alignment
from feedmart.llm.language_model import LanguageModel
from feedmart.llm.lexical_search import Bm25Params, search
from feedmart.llm.main_text import extract_main_text
from feedmart.llm.packing import split_into_pieces, pack_pieces
from feedmart.llm.page_archive import archive_pages, read_archived_pages
from feedmart.llm.quality_classifier import QualityClassifier
from feedmart.llm.quality_rules import apply_quality_rules
from feedmart.llm.simhash import SimHash, near_duplicate_groups
from feedmart.llm.token_alignment import (
    SIZES_VIEW,
    AlignmentView,
    align_corpus,
    format_groups,
)
from feedmart.llm.token_bytes import TokenizerPair
from feedmart.llm.token_counts import WordPieceVocabulary, count_tokens
from feedmart.llm.token_ids import TokenizerConfig
from feedmart.llm.toxicity import ToxicityClassifier
from feedmart.llm.url_filter import apply_url_rules
from feedmart.llm.words import as_bytes
from feedmart.operators.frames import with_columns, project
from feedmart.sources.files import Folder
from feedmart.sources.scratch import make_temp_path

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
SIMHASH_CONFIG = SimHash(shingle_words=4, max_distance=4)
SEQUENCE_TOKENS = 4_096
EOS_TOKEN_ID = 1

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# Default blocklist of advertising, adult, gambling and spam sites, used when there is no blocked_sites table.
BLOCKED_SITES = tuple(
    f"{name}.example.{tld}"
    for name in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out one fifth of the labels."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return project(
        scored,
        "doc_id",
        held_out=_fold_predicate(0, of=5),
        score="score",
        predicted="predicted",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and most toxic window, holding out one third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_predicate(1, of=3)
    labels = project(
        read_table(spark, data_dir, "labels").filter(f"NOT {held_out}"),
        "doc_id",
        label="toxic",
    )
    return project(
        ToxicityClassifier.fit(docs, labels).score(docs),
        "doc_id",
        held_out=held_out,
        score="score",
        predicted=f"CAST(score >= {TOXICITY_THRESHOLD} AS int)",
        worst_window="worst_window",
    )


def page_archive_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages to shared storage and return the records read back from the archive."""
    archive_path = make_temp_path(spark, "archive")
    archive_pages(
        read_table(spark, data_dir, "pages"), archive_path, min_revisit_bytes=100
    )
    return read_archived_pages(spark, archive_path).drop("url")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    return tokenize_and_pack(read_table(spark, data_dir, "documents"), tokenizer_dir)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, with the matching rule or ``host`` from ``blocked_sites``."""
    rules_sql = ", ".join(f"({', '.join(map(literal, rule))})" for rule in URL_RULES)
    if Folder(spark, data_dir).exists("blocked_sites.parquet"):
        blocklist = read_table(spark, data_dir, "blocked_sites")
    else:
        blocklist = spark.sql(
            f"VALUES {', '.join(map(literal, BLOCKED_SITES))} AS sites (host)"
        )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts = apply_url_rules(
        pages,
        spark.sql(f"VALUES {rules_sql} AS rules (host, path, verdict)"),
        blocklist,
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "blocked_site")


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words and greedy WordPiece tokens, using a 32,000-token vocabulary."""
    vocabulary = WordPieceVocabulary.load(
        _resolve_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    )
    token_counts = count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and hidden Markov models, holding out one seventh."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_predicate(2, of=7)
    scored = LanguageModel.fit_and_score(docs, learn_from=f"NOT {held_out}")
    return scored.selectExpr("doc_id", f"{held_out} AS held_out", *scored.columns[1:])


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the lowest id in its connected component of near duplicates."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SIMHASH_CONFIG
    )
    return with_columns(groups, fingerprint="lower(lpad(hex(fingerprint), 16, '0'))")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, repetition and compression metrics, and whether it passes the quality rules."""
    verdicts = apply_quality_rules(read_table(spark, data_dir, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    compression_cols = ("ratio", "repetitive_share", "incompressible_share")
    return verdicts.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rule", *compression_cols
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per (document, benchmark item) pair where the document copies or paraphrases the item."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report the corpus frequency of its links."""
    paths = (
        _resolve_tokenizer_path(tokenizer_dir, name)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    view = SIZES_VIEW + AlignmentView("groups_sha256 string", _group_digests)
    aligned = align_corpus(
        read_table(spark, data_dir, "documents"), TokenizerPair.load(*paths), view
    ).documents
    return aligned.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with its length in code points."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return project(
        extracted, "page_id", "url", "text", n_chars="CAST(length(text) AS bigint)"
    )


def benchmark_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    docs = read_table(spark, data_dir, "documents")
    items = read_table(spark, data_dir, "benchmark")
    return search(docs, items, depth=10, ranking=Bm25Params(k1_tenths=8, b_percent=75))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score`` and ``predicted`` using a classifier trained on four fifths of the ``quality`` labels."""
    train_labels = project(
        labels.filter(f"NOT {_fold_predicate(0, of=5)}"), "doc_id", label="quality"
    )
    scored = QualityClassifier.fit(docs, train_labels).score(docs)
    return with_columns(scored, predicted=f"CAST(score >= {QUALITY_THRESHOLD} AS int)")


def tokenize_and_pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and pack the pieces into sequences. A checksum replaces the token ids before any write."""
    path = _resolve_tokenizer_path(tokenizer_dir, "word_bpe_49k.json")
    config = TokenizerConfig.load(
        path, EOS_TOKEN_ID, by_word=True, specials_as_text=False
    )
    pieces = with_columns(
        split_into_pieces(docs, config, SEQUENCE_TOKENS), ids_crc32="crc32(ids)"
    ).drop("ids")
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _group_digests(aligned: Alignment) -> list[list[str]]:
    return [
        [
            sha256(groups).hexdigest() if groups else ""
            for groups in as_bytes(format_groups(aligned))
        ]
    ]


def _fold_predicate(fold: int, of: int) -> str:
    return f"(crc32(CAST(doc_id AS string)) % {of} <=> {fold})"


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename

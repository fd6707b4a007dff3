"""Score texts with a hidden Markov language model trained on the whole corpus.

A text is tokenized into ASCII-lowercased words followed by an end token. Words frequent enough to estimate
per-state emissions are *listed* and get their own probability in each state. All other words are *rare*: they share
one emission symbol, whose probability is split by add-one smoothed counts with an extra slot for unseen words. The
model is therefore a proper distribution over the same tokens as the add-one unigram baseline reported with it.

The vocabulary size is unbounded. Counts and emissions stay in tables that grow with the corpus and are joined to
the texts by :mod:`feedmart.llm.word_blocks`. Only a few values per state are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedmart.llm.hmm import HiddenMarkovModel, PackedSequences
from feedmart.llm.tasks import freeing_shuffles
from feedmart.llm.word_blocks import (
    PARTIAL_SUMS_SCHEMA,
    BLOCK_BYTES,
    COUNT,
    PLACE,
    WEIGHT,
    BlockedCorpus,
    build_partial_sums,
    to_partial_sums,
    non_empty_slots,
    wave_predicate,
    lengths,
    sum_vectors,
    unpack_binaries,
)
from feedmart.llm.words import lengths_to_offsets
from feedmart.operators.frames import aggregate, with_columns, project
from feedmart.sources.scratch import ScratchDir

# Token kinds. Within a block, listed words get symbol ids starting at ``LISTED``.
RARE, END, LISTED = range(3)

# Reserved shard for the expected initial, transition and token kind counts, which are aggregated like word counts.
_TOTALS_SHARD = -1

# Each iteration processes the blocks in this many waves. Only one wave's shuffle files are on disk at a time.
_NUM_WAVES = 2

# Approximate number of tokens per forward-backward batch. Longer texts are not split.
_BATCH_TOKENS = 1 << 19

_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Words seen at least ``least_count`` times are listed. ``block_bytes`` only affects the plan."""

    states: int = 8
    iterations: int = 4
    least_count: int = 3
    block_bytes: int = BLOCK_BYTES


@dataclass(frozen=True)
class TokenKindCounts:
    """Total and distinct token counts in the training texts, by token kind."""

    tokens: np.ndarray
    distinct: np.ndarray

    @property
    def symbols(self) -> np.ndarray:
        """The number of symbols of each kind."""
        return np.array([1, 1, self.distinct[LISTED]])

    def prior(
        self, occurrences: np.ndarray, n_symbols: np.ndarray | int = 1
    ) -> np.ndarray:
        """Return the per-state emission pseudocount for ``n_symbols`` symbols with the given total occurrences."""
        return (
            0.05 * n_symbols
            + 100 * (occurrences + n_symbols) / (self.tokens + self.symbols).sum()
        )


@dataclass(frozen=True)
class SharedModelState:
    """Parameters sent to every task: an HMM over token kinds and each state's expected count of listed words."""

    census: TokenKindCounts
    hmm: HiddenMarkovModel
    listed: np.ndarray

    def emissions(self, counts: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        """Convert the expected counts of listed words to per-state emission probabilities."""
        counts = counts.astype(dtype)
        kind_counts = self.census
        if len(counts):
            total = (
                self.listed
                + kind_counts.prior(kind_counts.tokens, kind_counts.symbols)[LISTED]
            )
            counts += kind_counts.prior(
                counts @ np.ones((len(total), 1), dtype)
            ).astype(dtype)
            counts *= (self.hmm.emissions[LISTED] / total).astype(dtype)
        return counts


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model backed by two materialized tables.

    ``vocabulary`` holds each ``word`` with its ``occurrences``, ``shard`` and ``slot``. ``emitted`` holds the
    ``vectors`` of each ``shard``, one per slot, with the word's expected emission count in each state.
    """

    states: SharedModelState
    vocabulary: DataFrame
    emitted: DataFrame
    shards: int

    @classmethod
    def fit(
        cls, docs_df: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> LanguageModel:
        """Build the vocabulary and train with Baum-Welch, using every text in full in each iteration.

        A null or empty text contributes only the end token, and duplicate rows are all counted. With no texts,
        the model has only the unseen word and the end token, and gives them equal probability.
        """
        with ScratchDir(docs_df.sparkSession) as scratch:
            corpus = BlockedCorpus.of(
                project(docs_df, "text", counted="true"), scratch, config.block_bytes
            )
            return _train(corpus, config, scratch)[0]

    def score(self, docs_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Score every row, including duplicates. Reads only ``doc_id`` and ``text``, and returns ``doc_id`` with:

        - ``n_tokens``, and ``n_known`` for those seen in training. A null or empty text has only the end token;
        - ``train_tokens``: the number N of training tokens;
        - ``base_score``: the sum of log10((count + 1) / (N + V + 1)), with V distinct training tokens;
        - ``score``: the exact log10 probability of the whole text under the hidden Markov model;
        - ``perplexity``: the per-token perplexity, ``10 ** (-score / n_tokens)``.
        """
        scratch = ScratchDir(docs_df.sparkSession)
        with freeing_shuffles(docs_df.sparkSession):
            corpus = BlockedCorpus.of(
                project(docs_df, "doc_id", "text", counted="false"),
                scratch,
                block_bytes,
                self.shards,
            )
            return self._scores(
                corpus, scratch.materialize(corpus.look_up(self.vocabulary))
            )

    @classmethod
    def fit_and_score(
        cls,
        docs_df: DataFrame,
        learn_from: str,
        config: TrainingConfig = TrainingConfig(),
    ) -> DataFrame:
        """Fit on rows matching the SQL predicate ``learn_from``, then score all rows. Each text is tokenized once."""
        scratch = ScratchDir(docs_df.sparkSession)
        flagged_df = project(
            docs_df, "doc_id", "text", counted=f"({learn_from}) IS TRUE"
        )
        corpus = BlockedCorpus.of(flagged_df, scratch, config.block_bytes)
        model, block_words_df = _train(corpus, config, scratch)
        return model._scores(corpus, block_words_df)

    def _scores(self, corpus: BlockedCorpus, block_words_df: DataFrame) -> DataFrame:
        model = self.states
        schema = f"doc_id {dict(corpus.texts.dtypes)['doc_id']}, {_SCORE_SCHEMA}"
        cogrouped = corpus.with_vectors(block_words_df, self.emitted, len(model.listed))
        scored_df = cogrouped.applyInArrow(
            lambda texts, words: _Block(model, texts, words, np.float64).scores(),
            schema,
        )
        return with_columns(scored_df, perplexity="pow(10, -score / n_tokens)")


class _Block:
    """One block's texts and an HMM restricted to the words they contain, using the given dtype."""

    def __init__(
        self, model: SharedModelState, texts: pa.Table, words: pa.Table, dtype: type
    ):
        self._census = model.census
        self._words = words.sort_by("shard")
        # A batch takes as many steps as its longest text, so sort to batch texts of similar length together.
        self._texts = texts.take(np.argsort(-lengths(texts["places"]), kind="stable"))
        self._listed = unpack_binaries(self._words["slots"], PLACE) >= 0
        self._symbols = np.where(
            self._listed, LISTED - 1 + np.cumsum(self._listed, dtype=PLACE), RARE
        )
        counts = unpack_binaries(self._words["vectors"], WEIGHT).reshape(
            -1, len(model.listed)
        )
        emissions = np.vstack(
            [model.hmm.emissions[:LISTED], model.emissions(counts, dtype)], dtype=dtype
        )
        initial = model.hmm.initial.astype(dtype)
        transitions = model.hmm.transitions.astype(dtype)
        self._hmm = HiddenMarkovModel(initial, transitions, emissions)

    def expected_counts(self) -> pa.Table:
        """Return partial sums of expected counts for the listed words' shards and the totals shard."""
        n_states = len(self._hmm.initial)
        counts = np.zeros(self._hmm.size)
        for batch in self._batches():
            self._hmm.expected_counts(batch, counts)
        totals, emission_counts = np.split(
            counts.reshape(-1, n_states), [1 + n_states + LISTED]
        )
        slots, shard_offsets = non_empty_slots(self._words)
        is_nonzero = emission_counts.any(axis=1)
        shard_sums = build_partial_sums(
            self._words["shard"].to_numpy(),
            slots[is_nonzero],
            emission_counts[is_nonzero],
            lengths_to_offsets(is_nonzero)[shard_offsets],
        )
        totals = np.vstack([totals, emission_counts.sum(axis=0)])
        return pa.concat_tables(
            [
                shard_sums,
                build_partial_sums([_TOTALS_SHARD], np.arange(len(totals)), totals),
            ]
        )

    def scores(self) -> pa.Table:
        """Return the id and scores of each text."""
        tokens = self._census.tokens
        distinct = self._census.distinct
        word_ids = unpack_binaries(self._texts["places"], PLACE)
        n_words = lengths(self._texts["places"]).astype(np.int64)
        text_ids = np.repeat(np.arange(len(n_words)), n_words)

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(text_ids, values[word_ids], len(n_words))

        log_counts = np.log10(unpack_binaries(self._words["occurrences"], COUNT) + 1)
        rare_log_probs = np.where(
            self._listed, 0, log_counts - np.log10(tokens[RARE] + distinct[RARE] + 1)
        )
        base_log_denominator = np.log10(tokens.sum() + distinct.sum() + 1)
        columns = {
            "doc_id": self._texts["doc_id"],
            "n_tokens": n_words + 1,
            "n_known": sum_per_text(log_counts > 0).astype(np.int64) + distinct[END],
            "train_tokens": np.full(len(n_words), tokens.sum()),
            "base_score": sum_per_text(log_counts)
            + np.log10(tokens[END] + 1)
            - (n_words + 1) * base_log_denominator,
            "score": np.concatenate(
                list(map(self._hmm.log10_likelihoods, self._batches()))
            )
            + sum_per_text(rare_log_probs),
        }
        return pa.table(columns)

    def _batches(self) -> Iterator[PackedSequences]:
        token_offsets = lengths_to_offsets(lengths(self._texts["places"]) + 1)[:-1]
        _, batch_starts, batch_sizes = np.unique(
            token_offsets // _BATCH_TOKENS, return_index=True, return_counts=True
        )
        for word_ids in map(
            self._texts["places"].slice, batch_starts.tolist(), batch_sizes.tolist()
        ):
            n_words = lengths(word_ids)
            yield PackedSequences.of(
                np.insert(
                    self._symbols[unpack_binaries(word_ids, PLACE)],
                    np.cumsum(n_words),
                    END,
                ),
                n_words + 1,
            )


def _train(
    corpus: BlockedCorpus, config: TrainingConfig, scratch: ScratchDir
) -> tuple[LanguageModel, DataFrame]:
    """Train on the ``counted`` texts and return the model and the vocabulary lookup for every block's words."""
    spark = corpus.texts.sparkSession
    n_states = config.states
    n_waves = min(_NUM_WAVES, corpus.shards)
    model_scratch = ScratchDir(spark)
    train_corpus = replace(
        corpus, texts=corpus.texts.filter("counted").select("block", "places")
    )
    with freeing_shuffles(spark), ExitStack() as cleanup_stack:

        def get_output_scratch(remaining_iterations: int) -> ScratchDir:
            return (
                cleanup_stack.enter_context(ScratchDir(spark))
                if remaining_iterations
                else model_scratch
            )

        vocabulary_df = model_scratch.materialize(
            corpus.vocabulary(config.least_count), compression="zstd"
        )
        kind_counts = _census(vocabulary_df, train_corpus.texts.count())
        block_words_df = scratch.materialize(
            corpus.look_up(vocabulary_df), compression="zstd"
        )
        sums_df = get_output_scratch(config.iterations).materialize(
            sum_vectors(_initialize_counts(vocabulary_df, n_states), n_states)
        )
        emission_counts_df, totals = _split_off_totals(sums_df, n_states)
        model = SharedModelState(
            kind_counts,
            HiddenMarkovModel.guess(kind_counts.tokens + kind_counts.symbols, n_states),
            totals[-1],
        )
        for remaining in reversed(range(config.iterations)):
            # Delete the previous iteration's tables and the per-wave tables once this iteration's output is written.
            with cleanup_stack.pop_all(), ScratchDir(spark) as wave_scratch:
                sums_df = None
                for wave in reversed(range(n_waves)):
                    counts_df = _compute_expected_counts(
                        train_corpus,
                        block_words_df,
                        emission_counts_df,
                        model,
                        wave_predicate(wave, n_waves),
                    )
                    counts_df = (
                        counts_df
                        if sums_df is None
                        else counts_df.union(to_partial_sums(sums_df, n_states))
                    )
                    sums_df = (
                        wave_scratch if wave else get_output_scratch(remaining)
                    ).materialize(sum_vectors(counts_df, n_states))
            emission_counts_df, totals = _split_off_totals(sums_df, n_states)
            hmm = model.hmm.reestimated(
                totals.ravel(),
                kind_counts.prior(kind_counts.tokens, kind_counts.symbols),
            )
            model = SharedModelState(kind_counts, hmm, totals[-1])
    return (
        LanguageModel(model, vocabulary_df, emission_counts_df, corpus.shards),
        block_words_df,
    )


def _compute_expected_counts(
    corpus: BlockedCorpus,
    block_words_df: DataFrame,
    emission_counts_df: DataFrame,
    model: SharedModelState,
    predicate: str,
) -> DataFrame:
    """Return partial sums of expected counts for the blocks matching ``predicate``."""
    wave_corpus = replace(corpus, texts=corpus.texts.filter(predicate))
    words_df = block_words_df.filter(predicate).drop("occurrences")
    cogrouped = wave_corpus.with_vectors(
        words_df, emission_counts_df, len(model.listed)
    )
    return cogrouped.applyInArrow(
        lambda texts, words: _Block(model, texts, words, np.float32).expected_counts(),
        PARTIAL_SUMS_SCHEMA,
    )


def _census(vocabulary_df: DataFrame, texts: int) -> TokenKindCounts:
    tokens, distinct = np.zeros((2, 3), np.int64)
    tokens[END], distinct[END] = texts, texts > 0
    kind_expr = f"if(slot < 0, {RARE}, {LISTED}) AS kind"
    for row in aggregate(
        vocabulary_df, [kind_expr], tokens="sum(occurrences)", words="count(*)"
    ).collect():
        tokens[row.kind], distinct[row.kind] = row.tokens, row.words
    return TokenKindCounts(tokens, distinct)


def _initialize_counts(vocabulary_df: DataFrame, n_states: int) -> DataFrame:
    """Initialize emission counts by splitting each word's occurrences unevenly across states, using its hashes."""
    hash_exprs = {
        f"draw{state}": f"xxhash64(word, {state}) & 4294967295"
        for state in range(n_states)
    }

    def initialize_shard(words: pa.Table) -> pa.Table:
        weights = (
            np.column_stack([words[column].to_numpy() for column in hash_exprs]) / 2**32
        ) ** 6 + 1e-3
        counts = (
            words["occurrences"].to_numpy()[:, None]
            * weights
            / weights.sum(axis=1, keepdims=True)
        )
        total = build_partial_sums(
            [_TOTALS_SHARD],
            np.array([1 + n_states + LISTED]),
            counts.sum(axis=0, keepdims=True),
        )
        return pa.concat_tables(
            [
                build_partial_sums(
                    words["shard"].to_numpy()[:1], words["slot"].to_numpy(), counts
                ),
                total,
            ]
        )

    listed_df = project(
        vocabulary_df.filter("slot >= 0"), "shard", "slot", "occurrences", **hash_exprs
    )
    return listed_df.groupBy("shard").applyInArrow(
        initialize_shard, PARTIAL_SUMS_SCHEMA
    )


def _split_off_totals(
    sums_df: DataFrame, n_states: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the materialized word sums and the totals: an initial row, a transition row per state, a row per kind."""
    totals = np.zeros((1 + n_states + 3, n_states))
    for row in sums_df.filter(f"shard = {_TOTALS_SHARD}").collect():
        totals += np.frombuffer(row.vectors, WEIGHT).reshape(totals.shape)
    return sums_df.filter(f"shard <> {_TOTALS_SHARD}"), totals

"""Select training samples for two compression dictionaries so that they discriminate between two text classes.

A dictionary trainer picks the segments that best compress its samples (Liao et al., WWW 2016). If both classes
are mostly the same prose, it picks the same segments for each. The samples are therefore filtered first: to
discriminative segments for the minority class, and to similar background segments for the majority class.

All operations are byte-level. A segment may be a stem, a phrase, or text in a script without spaces.
"""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator

import ahocorasick
import numpy as np

# Shorter matches are just syllables, which any dictionary contains by chance.
MIN_MATCH_LENGTH = 6

# A segment is discriminative only if its minority-to-majority frequency ratio exceeds this.
MIN_LIFT = 5

# Approximate cost of encoding a match in Zstandard, in bytes.
_MATCH_COST = 3

_MAX_SEED_LENGTH = 8
_HASH_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A seed is extended by up to this many bytes on each side, while this fraction of its texts agree on each byte.
_MAX_EXTENSION = 16
_MIN_AGREEMENT = 0.8

# A seed within this many bytes of a selected segment is just that segment's suffix plus whatever text follows.
_MARGIN = 3


def find_discriminative_segments(
    minority: list[bytes], majority: list[bytes], room: int
) -> list[bytes]:
    """Return segments that compress minority texts far better than majority texts, once per text containing them.

    Seeds are ranked by estimated bytes saved and extended to the segment their texts share, until the distinct
    segments fill the budget of ``room`` bytes. Occurrences in or next to an already selected segment are ignored.
    Returns an empty list if either class has no text.
    """
    if not any(minority) or not any(majority):
        return []
    corpus = np.frombuffer(bytes(_MAX_EXTENSION).join([b"", *minority, b""]), np.uint8)
    text_ends = np.cumsum([len(text) + _MAX_EXTENSION for text in minority])
    seeds = _find_seeds(minority, majority)
    offsets_by_seed = defaultdict(lambda: array("I"))
    for match_end, seed in next(_find_matches(seeds, [corpus.tobytes()]), ()):
        offsets_by_seed[seed].append(match_end + 1 - len(seed))
    covered, selected = np.zeros(len(corpus), bool), []
    for seed in sorted(
        seeds, key=lambda seed: len(offsets_by_seed[seed]) * (_MATCH_COST - len(seed))
    ):
        offsets = np.array(offsets_by_seed[seed], np.int64)
        uncovered = offsets[
            ~covered[offsets[:, None] + np.arange(-_MARGIN, len(seed) + _MARGIN)].any(
                axis=1
            )
        ]
        first_offsets = uncovered[
            np.unique(np.searchsorted(text_ends, uncovered), return_index=True)[1]
        ]
        if room > 0 and len(first_offsets) > 1 and 2 * len(uncovered) >= len(offsets):
            prefix_len, segment = _extend_seed(corpus, first_offsets, len(seed))
            covered[uncovered[:, None] - prefix_len + np.arange(len(segment))] = True
            selected += [
                (offset, segment.strip(b"\0")) for offset in first_offsets.tolist()
            ]
            room -= len(segment)
    return [segment for _, segment in sorted(selected)]


def find_background_segments(
    segments: list[bytes], minority: list[bytes], majority: list[bytes]
) -> list[bytes]:
    """Return substrings of the discriminative ``segments`` found in the majority texts, once per text.

    A dictionary of these offsets the compression gain from chance matches. A substring only one byte short of a
    segment would also mask that segment, so it is included only if it is at least as frequent in the majority class.
    """
    unique_segments = set(segments)
    substrings = {
        segment[start:stop]
        for segment in unique_segments
        for start in range(len(segment))
        for stop in range(start + MIN_MATCH_LENGTH, len(segment) + 1)
    }
    trimmed = {
        sub for segment in unique_segments for sub in (segment[1:], segment[:-1])
    }
    near_full = {
        sub
        for sub, matches in zip(
            substrings, _find_matches(trimmed, substrings), strict=True
        )
        if any(matches)
    }
    minority_freq = _document_frequencies(near_full, minority)
    majority_freq = _document_frequencies(near_full, majority)
    eligible = substrings - {
        sub
        for sub in near_full
        if minority_freq[sub] * len(majority) > majority_freq[sub] * len(minority)
    }
    return [
        sub
        for matches in _find_matches(eligible, majority)
        for sub in dict.fromkeys(sub for _, sub in matches)
    ]


def _find_seeds(minority: list[bytes], majority: list[bytes]) -> list[bytes]:
    """Return byte n-grams significantly overrepresented in the minority texts, by descending log-likelihood ratio.

    A fixed-size table of hashed counts prunes nearly all n-grams. The remaining candidates are counted exactly.
    """
    class_bytes = np.array([[sum(map(len, texts))] for texts in (minority, majority)])
    # Correct for multiple testing: the more n-grams are tested, the higher the ratio one can reach by chance.
    min_llr = 0.8 * np.log(1 + class_bytes[0, 0])
    candidates = set()
    for length in range(MIN_MATCH_LENGTH, _MAX_SEED_LENGTH + 1):
        hashed_counts = np.zeros((2, 1 << _HASH_BITS), np.int32)
        for doc_freq, texts in zip(hashed_counts, (minority, majority), strict=True):
            for text in texts:
                doc_freq[_slots(text, length)] += 1
        passed = hashed_counts[0] > 1
        passed[passed] = (
            _log_likelihood_ratio(hashed_counts[:, passed], class_bytes) >= min_llr
        )
        for text in minority:
            candidates.update(
                text[offset : offset + length]
                for offset in np.flatnonzero(passed[_slots(text, length)])
            )
    ngrams = sorted(candidates)
    exact_counts = np.array(
        [
            [doc_freq[ngram] for ngram in ngrams]
            for doc_freq in (
                _document_frequencies(ngrams, minority),
                _document_frequencies(ngrams, majority),
            )
        ]
    )
    llr = _log_likelihood_ratio(exact_counts, class_bytes)
    return [ngrams[i] for i in np.argsort(-llr, kind="stable") if llr[i] >= min_llr]


def _log_likelihood_ratio(counts: np.ndarray, class_bytes: np.ndarray) -> np.ndarray:
    """Return the log-likelihood ratio of each column of (minority, majority) counts, or 0 if its lift is too low."""
    expected = class_bytes * counts.sum(axis=0) / class_bytes.sum()
    exceeds_min_lift = (
        counts[0] / class_bytes[0] > MIN_LIFT * counts[1] / class_bytes[1]
    )
    return exceeds_min_lift * (counts * np.log(np.maximum(counts, 1) / expected)).sum(
        axis=0
    )


def _extend_seed(
    corpus: np.ndarray, offsets: np.ndarray, seed_len: int
) -> tuple[int, bytes]:
    """Extend a seed to the consensus of its occurrences. Return the number of bytes prepended and the segment."""
    windows = corpus[
        offsets[:, None] + np.arange(-_MAX_EXTENSION, seed_len + _MAX_EXTENSION)
    ]
    # A byte value shared by most occurrences is also their median.
    consensus = np.sort(windows, axis=0)[len(windows) // 2]
    agreed = (windows == consensus).mean(axis=0) >= _MIN_AGREEMENT
    prefix_len, tail_len = (
        int(np.cumprod(side).sum())
        for side in (agreed[_MAX_EXTENSION - 1 :: -1], agreed[_MAX_EXTENSION:])
    )
    return (
        prefix_len,
        consensus[_MAX_EXTENSION - prefix_len : _MAX_EXTENSION + tail_len].tobytes(),
    )


def _document_frequencies(
    patterns: Collection[bytes], texts: list[bytes]
) -> Counter[bytes]:
    return Counter(
        pattern
        for matches in _find_matches(patterns, texts)
        for pattern in {pattern for _, pattern in matches}
    )


def _find_matches(
    patterns: Collection[bytes], texts: Collection[bytes]
) -> Iterator[Iterator[tuple[int, bytes]]]:
    """Yield each text's matches as (inclusive end offset, pattern) pairs. Yield nothing if there are no patterns."""
    automaton = ahocorasick.Automaton()
    for pattern in patterns:
        automaton.add_word(pattern.decode("latin-1"), pattern)
    automaton.make_automaton()
    return (automaton.iter(text.decode("latin-1")) for text in texts if patterns)


def _slots(text: bytes, length: int) -> np.ndarray:
    """Return the hash slot of the ``length``-byte n-gram at each offset. ``length`` must be at most 8."""
    ngrams = np.ndarray(
        max(0, len(text) - length + 1), "<u8", text + bytes(8), strides=1
    )
    return (
        (ngrams & np.uint64((1 << 8 * length) - 1)) * _HASH_MULTIPLIER
        >> np.uint64(64 - _HASH_BITS)
    ).view(np.int64)

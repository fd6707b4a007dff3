"""Small test corpora. All text, including garbled and toxic examples, is synthetic."""

from __future__ import annotations

import re
import string
from itertools import accumulate
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = [
    consonant + vowel
    for consonant in "bdfghklmnprstv"
    for vowel in ("a", "e", "i", "o", "ur")
]
_VOCABULARY_RNG = Random(0)
VOCABULARY = list(
    dict.fromkeys(
        "".join(_VOCABULARY_RNG.choices(_SYLLABLES, k=1 + min(n // 30, 2)))
        for n in range(6000)
    )
)
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(rng: Random, num_words: int) -> str:
    """Generate random text with Zipf-distributed word frequencies, as in natural language."""
    return " ".join(rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words))


LONG_TEXT = generate_text(Random("long"), 200_000)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "Two words",
    "  ÄÖ İ ǅ ΟΔΟΣ  naïve é \u0301x 😀 漢字 a b c\x1fd e\x85f \0 ~ <|endoftext|> it's 42\n",
    "#*$%&|<> \n same \n same \n\n \n \nsame",
    "same " * 300,
    "a" * 5_000,
]


def documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    """Build a documents DataFrame with up to three partitions. IDs are sequential from 0 by default."""
    columns = {
        "doc_id": pa.array(ids or range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus some that may collide with operator internals or need quoting."""
    extra_columns = (*names, "key", "label", "row", "size", "word", "`a.b`")
    return df.selectExpr("*", *(f"'theirs' AS {name}" for name in extra_columns))


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER if lower else {})
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read a sample Parquet table as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()

"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

# Names that the operators use internally for columns and lambda variables.
CONFLICTING_COLUMN_NAMES = (
    """variant rest place kept label score size host line lines words bucket block
    spans start first weight shard pool cuts n_words fingerprint _salt""".split()
)

Document = tuple[int | None, str | None]


def make_corpus(
    spark: SparkSession, documents: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Build a corpus from (doc_id, text[, source]) rows, adding columns to test name collisions."""
    padded_rows = [(*document, None)[:3] for document in documents]
    df = table(spark, "doc_id long, text string, source string", padded_rows).coalesce(
        num_partitions
    )
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def make_random_text(seed: int, num_words: int) -> str:
    """Generate random words, with almost no overlap between different seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = make_random_text(rng.getrandbits(40), 1)
    return " ".join(words)


def make_edge_case_documents(first_id: int = 1000) -> list[Document]:
    """Return null, empty, blank, tiny, non-ASCII and long texts, a duplicate and extreme IDs."""
    long_text = "\n".join(make_random_text(9000 + i, 100) for i in range(500))
    texts = [
        None,
        "",
        " \t\n",
        "x",
        "x",
        "é😀 ü\u00a0ß \u2028 İ " * 9,
        long_text,
        long_text + "\nthe end",
    ]
    duplicate_row = (first_id + len(texts), make_random_text(77, 40))
    extreme_id_rows = [
        (-(2**63), make_random_text(78, 30)),
        (2**63 - 1, make_random_text(78, 30)),
    ]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *extreme_id_rows,
        (None, make_random_text(77, 40)),
    ]


def get_valid_documents(documents: Iterable[Sequence]) -> list[tuple[int, str]]:
    """Return (doc_id, text) for rows with a non-null ID, treating null text as empty."""
    return [(row[0], row[1] or "") for row in documents if row[0] is not None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def jaccard_at_least(left: set, right: set, percent: int) -> bool:
    return 100 * len(left & right) >= percent * len(left | right)

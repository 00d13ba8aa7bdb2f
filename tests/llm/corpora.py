"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Doc = tuple[int | None, str | None]

# Column names the operators also use, added to inputs to test for name collisions.
CLASHING_COLUMNS = "key digest checksum words blob language is_copy spans findings kept block start n_words row_id toxicity"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "a b c d",
    "é ü 😀 \x00 中文",
    "x" * 5000,
]
# Two Thue-Morse strings that collide under any polynomial hash modulo 2^64.
COLLIDING_WORDS = [
    "".join(letters[n.bit_count() % 2] for n in range(1024)) for letters in ("ab", "ba")
]


def prose(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate seeded random text that is unlikely to match text from another seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new, unique words."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def edge_case_documents(first_id: int = 9000) -> list[Doc]:
    """Return null, blank, short and unusual texts, each duplicated under two IDs."""
    return list(enumerate(EDGE_CASE_TEXTS * 2, first_id))


def make_documents_df(spark: SparkSession, rows: Iterable[Doc]) -> DataFrame:
    """Create a multi-partition documents DataFrame that includes ``CLASHING_COLUMNS``."""
    docs_df = spark.createDataFrame(
        list(rows), "doc_id BIGINT, text STRING"
    ).repartition(3)
    return docs_df.withColumns(
        {name: F.lit("clash") for name in CLASHING_COLUMNS.split()}
    )


def to_sorted_tuples(rows: Iterable) -> list[tuple]:
    """Convert rows to tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def write_data_dir(
    spark: SparkSession, folder: Path, rows: Iterable[Doc], **tables: DataFrame
) -> str:
    """Write ``rows`` as the documents table, plus any extra tables, and return the folder path."""
    for name, df in {"documents": make_documents_df(spark, rows), **tables}.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)

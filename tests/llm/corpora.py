"""Helpers for building small test corpora. All generated text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

Document = tuple[int | None, str | None]

# Intermediate and output column names used by the operators.
CONFLICTING_COLUMN_NAMES = (
    "doc version row key start end place line lines kept spans score secrets fingerprint root"
    " n_removed ids slice anchor count own"
).split()


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate synthetic text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    syllables = ("ka", "lo", "mé", "nu", "ri", "so", "tä", "ve", "wi", "zu")
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(n)) for n in word_ids
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with random words deleted or replaced by one or two new words."""
    rng, words = random.Random(seed), text.split(" ")
    for edit_index in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = [f"new{seed}x{edit_index}"] * rng.randrange(3)
    return " ".join(words)


def make_edge_case_rows() -> list[Document]:
    """Return rows with nulls, blanks, duplicate IDs and text, Unicode, and a multi-chunk text."""
    shared_passage = generate_text(1, 120)
    long_text = "\n".join(generate_text(100 + line, 800, 10**6) for line in range(100))
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r\x0b\x0c "),
        (4, "one"),
        (5, "One\u00a0two  THREE\n\nfour \n"),
        (-7, f"\U0001f600 漢字 e\u0301 İ \x00 {generate_text(2, 30)}"),
        (8, f"{generate_text(3, 20)}\n{shared_passage}"),
        (9, f"{shared_passage}\n{generate_text(4, 20)}"),
        (10, generate_text(5, 100)),
        (10, generate_text(5, 100)),
        (11, generate_text(6, 40)),
        (11, f"{generate_text(6, 40)}\n{generate_text(7, 40)}"),
        (None, f"{generate_text(8, 15)} {shared_passage}"),
        (None, generate_text(9, 30)),
        (None, None),
        (2**40, f"{long_text}\n{shared_passage}"),
    ]


def create_documents_df(
    spark: SparkSession, rows: Sequence[Document], clashing: bool = True
) -> DataFrame:
    """Create a multi-partition DataFrame, optionally adding columns to test name collisions."""
    docs_df = create_df(spark, "doc_id bigint, text string", *rows).repartition(3)
    extra_columns = [*CONFLICTING_COLUMN_NAMES, "odd.name"] if clashing else []
    return docs_df.select("*", *(F.lit("extra").alias(name) for name in extra_columns))


def rank(row: Document) -> tuple:
    """Return the row's corpus sort key: document ID (nulls last), then text hash."""
    doc_id, text = row
    digest = xxhash.xxh64_digest((text or "").encode(), 42)
    return doc_id is None, doc_id or 0, int.from_bytes(digest, signed=True)


def read_input_rows(
    data_dir: str, table_name: str = "documents", *columns: str
) -> list[tuple]:
    """Read an input Parquet table as a list of tuples."""
    table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns or ("doc_id", "text"))
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

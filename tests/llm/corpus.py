"""Synthetic test texts and helpers for building DataFrames with conflicting column names."""

import random
from collections.abc import Iterable

import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession

from tableproof.functions.expressions import alias_columns
from tableproof.sources.values import create_local_dataframe

# Names that operators use for temporary columns, and one that needs quoting.
CONFLICTING_COLUMNS = (
    "digest",
    "spans",
    "number",
    "copies",
    "id",
    "_salt",
    "_key_hash",
    "column_0",
    "a.b c",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "word",
    "It's  5 o'clock ,  isn't it?!\r\n\tYes:\x00 12,345.67  ",
    "Grüße aus Köln\u00a0 \u3000 漢字かな 🙂🙂 e\u0301\u2028 x\x1c y\x85 z",
    "before<|endoftext|>after",
    "x" * 3000,
    "the same words again " * 6000,
)

# Made-up words that stand in for toxic terms.
TOXIC_WORDS = ("zorkhead", "quaxwit", "plonkjaw", "vexbrick", "twerpych")


def generate_text(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    """Generate synthetic text that is unlikely to share word n-grams across seeds."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocab_size) for _ in range(num_words))
    syllables = ("ba", "de", "fi", "go", "ku", "lé", "mo", "ni", "ra", "su")
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def make_near_duplicate(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def insert_toxic_words(text: str, seed: int) -> str:
    """Return the text with three toxic words inserted at random positions."""
    rng, words = random.Random(seed), text.split()
    for toxic_word in rng.sample(TOXIC_WORDS, 3):
        words.insert(rng.randrange(len(words)), toxic_word)
    return " ".join(words)


def examples(seeds: Iterable[int]) -> list[tuple[int, str]]:
    """Generate an (id, text) row per seed, with toxic text for seeds divisible by four."""
    texts = {seed: generate_text(seed, 20 + seed % 150) for seed in seeds}
    return [
        (seed, text if seed % 4 else insert_toxic_words(text, seed))
        for seed, text in texts.items()
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame from (id, text) rows and add `CONFLICTING_COLUMNS`."""
    df = create_local_dataframe(spark, rows, "doc_id bigint, text string").repartition(
        3
    )
    return df.select(
        "*", *alias_columns(**dict.fromkeys(CONFLICTING_COLUMNS, "'mine'"))
    )


def collect_and_check_passthrough(df: DataFrame) -> list:
    """Collect all rows and assert that `CONFLICTING_COLUMNS` passed through unchanged."""
    rows = df.collect()
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def read_stored_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples, without using Spark."""
    arrow_table = pyarrow.parquet.read_table(f"{folder}/{table_name}.parquet")
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))

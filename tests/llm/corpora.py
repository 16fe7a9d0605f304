"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from smeltlake.session import create_small_df
from tests.support import records

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba ke li mo nu ra se ti vo zu an el or um pé gü".split()
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Ünï ÇÖDÉ K İ ΣΑΣ J̌ é ́x 漢字 🙂 a b c\x1cd",
    "nul\x00inside <|endoftext|> it's 12.50, isn't it?",
    "x" * 3000,
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "words n_words score kept start length ids shard bucket spans row count piece stratum term label".split()


def generate_text(seed: int, n_words: int, syllables: Iterable[str] = SYLLABLES) -> str:
    """Generate random words, grouped into sentences and lines."""
    rng, syllables = random.Random(seed), list(syllables)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [86, 6, 6, 2], k=n_words)
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + sep for sep in separators
    ).strip()


def with_edge_case_texts(texts: Iterable[str]) -> dict[int, str | None]:
    """Add the edge cases and a very long text, and key all texts by non-contiguous IDs starting below zero."""
    return {
        7 * index - 20: text
        for index, text in enumerate(
            [*texts, *EDGE_CASE_TEXTS, generate_text(-1_000_003, 30_000)]
        )
    }


def corpus(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    """Create a DataFrame of documents with multiple partitions."""
    rows = [
        (doc_id, text, "en", "web", text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    return create_small_df(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def make_dirty_documents(docs: DataFrame) -> DataFrame:
    """Add duplicate rows, rows with a null text or ID, and columns with conflicting names."""
    duplicates = docs.filter(col("doc_id") % 3 == 0)
    null_text_docs = docs.filter(col("doc_id") % 5 == 0).withColumn(
        "text", lit(None).cast("string")
    )
    null_id_docs = docs.filter(col("doc_id") % 4 == 0).withColumn(
        "doc_id", lit(None).cast("long")
    )
    dirty_docs = (
        docs.union(duplicates).union(null_text_docs).union(null_id_docs).coalesce(4)
    )
    return dirty_docs.withColumns(
        {name: create_map(lit("a"), lit(1)) for name in CONFLICTING_COLUMNS}
    )


def read_sample_table(data_dir: str, name: str = "documents") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_sample_texts(data_dir: str) -> dict[int, str]:
    """Read the sample document texts, keyed by document ID."""
    return {row["doc_id"]: row["text"] for row in read_sample_table(data_dir)}


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by document ID, asserting that the IDs are unique."""
    rows = records(df)
    assert len(rows) == len({row["doc_id"] for row in rows})
    return {row["doc_id"]: row for row in rows}


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on non-alphanumeric ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

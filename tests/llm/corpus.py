"""Small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

DETERMINISTIC_SETTINGS = settings(
    max_examples=300,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def frame(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not require a Python worker."""
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
        )
    )


def prose(seed: int, n_words: int) -> str:
    """Generate sentences that mix random words with English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice("the of and to in is that for with on as by".split())
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))

    sentence_lengths = [min(12, n_words - offset) for offset in range(0, n_words, 12)]
    sentences = [
        " ".join(generate_word() for _ in range(length)).capitalize() + "."
        for length in sentence_lengths
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def write_edge_case_corpus(output_dir: Path) -> str:
    """Write documents and a benchmark with nulls, duplicates, repetitive or very long texts, and unusual characters."""
    item_text = prose(1, 30)
    shared_text = prose(2, 70)
    base_text = prose(3, 900)
    texts = [
        *(
            None,
            "",
            " \t\r\n\x0b\x0c",
            "one",
            "One  TWO",
            "one two",
            "a\x00b   c d \x1c e\x85f",
        ),
        *(
            base_text,
            base_text,
            base_text.upper(),
            base_text.replace(words(base_text)[400], "changed", 1),
        ),
        *(f"{prose(10 + n, 40)} {shared_text} {prose(20 + n, 40)}" for n in range(4)),
        *(
            f"{prose(30, 50)} {item_text.upper()}",
            f"{prose(31, 2000)} {item_text}",
            "É😀 " + item_text.replace(" ", " -- "),
        ),
        *(
            "spam " * 300,
            "a" * 500,
            "日本語のテキスト😀" * 40,
            "same line here\n" * 9 + "\n\n \nsame line here\r",
        ),
        "Buy### now$$$ <b>cheap</b> | " * 30,
        f"{prose(40, 60)} Write to jo.doe@mail.example.org or call +1 (555) 010-2345 from 192.0.2.7 today.",
        f"😀 {prose(41, 60)} The cards 4111 1111 1111 1111 and 4111111111111112 were cancelled.",
        prose(50, 30_000),
        *(prose(100 + n, 60 + 7 * n) for n in range(24)),
    ]
    sources = [None, "web", "web", "Web", "books", "é", "web", ""]
    documents = {
        "doc_id": pa.array([n * 3 - 7 for n in range(len(texts))], pa.int64()),
        "text": texts,
        "lang": ["en" if n % 5 else None for n in range(len(texts))],
        "source": [sources[n % len(sources)] for n in range(len(texts))],
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    items = {
        "item_id": [10, 9, 9, 2, 3, 4],
        "text": [item_text, item_text, prose(4, 20), "One, two!", None, "?!"],
    }
    pq.write_table(pa.table(documents), output_dir / "documents.parquet")
    pq.write_table(pa.table(items), output_dir / "benchmark.parquet")
    return str(output_dir)

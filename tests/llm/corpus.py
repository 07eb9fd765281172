"""Synthetic test documents covering typical inputs and edge cases."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_NAMES = (
    "key row lot size count group words lines spans base_spans fingerprint shard slot task kept "
    "origin target position score ids start offset content payload original _route x a.b"
).split()

_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
_SYLLABLES = "ka lo mi ne su ta vi ro pe du an er in os ul".split()


class Document(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate text from random pseudo-words, 12 per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, num_words, 12)
    )


def generate_documents(count: int) -> list[Document]:
    """Generate documents of varying length, with a third of them from a single source."""
    sources = ("web", "books", "web", "news", "code", "wiki")
    return [
        Document(
            i,
            generate_text(i, 20 + i * 37 % 200),
            ("en", "de")[i % 5 == 0],
            sources[i % 6],
        )
        for i in range(count)
    ]


EDGE_CASE_DOCUMENTS = [
    Document(1001, None),
    Document(1002, ""),
    Document(1003, " \t\r\n\x0b\x0c"),
    Document(1004, "One"),
    Document(1005, "Ünïcode 😀 words with wide spaces, 日本語 and \x00 inside.\r\nEnd"),
    Document(1006, generate_text(1006, 70_000)),
    Document(1007, "x" * 30_000),
    Document(1008, generate_text(1008), None, None),
    Document(None, generate_text(1009)),
    Document(None, generate_text(1010)),
    Document(None, None, None, None),
    *[Document(1011, generate_text(1011))] * 3,
    Document(1012, generate_text(1012)),
    Document(1012, generate_text(1013)),
    Document(1014, generate_text(1012)),
    Document(-(2**62), generate_text(1015)),
    Document(2**62, generate_text(1016)),
]


def table(
    spark: SparkSession, documents: Iterable[Document], clashing: bool = False
) -> DataFrame:
    """Create a documents DataFrame with ``n_chars`` and, optionally, columns with colliding names."""
    rows = [
        {**d._asdict(), "n_chars": None if d.text is None else len(d.text)}
        for d in documents
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(rows, _SCHEMA))
    extra_cols = [lit("extra").alias(name) for name in CLASHING_NAMES]
    map_col = create_map(lit("k"), lit(1)).alias("values")
    return df.select("*", *extra_cols, map_col) if clashing else df


def make_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, [Document(i, text) for i, text in enumerate(texts)])


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Collect rows into a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def documents_in(rows: DataFrame) -> Counter:
    return to_multiset(rows.select(*Document._fields))


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()

"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  WORDS",
    "nul \x00 and \x1c\x1f separators\x85",
    "no\xa0break\u2003em \u3000 wide",
    "İstanbul STRAẞE ΣΟΦΟΣ e\u0301",
    "漢字かな交じり文 📦📦 👩\u200d👩\u200d👧",
    "it's  they'll 1234567 <|endoftext|>\n\n  x ",
    "a b c a b c a b\na b c a b c a b\n \n \n#*$%&|<>",
]


def generate_prose(
    seed: int, num_words: int = 120, syllables: str = "ka lo mi ne su ta ri vo"
) -> str:
    """Generate sentences of synthetic words, with short words the most frequent."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = [
        "".join(rng.choices(syllable_pool, k=rng.choice([1, 1, 2, 2, 3])))
        for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, num_words, 11)
    )
    return " ".join(sentences)


def documents(
    spark: SparkSession, rows: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Build a three-partition DataFrame from ``{id: text}`` or ``(id, text[, lang[, source]])`` rows."""
    rows = rows.items() if isinstance(rows, Mapping) else rows
    records = [
        {"lang": "xx", "source": "web"} | dict(zip(_SCHEMA.names, row)) for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, _SCHEMA)).repartition(3)


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def collect_by_id(df: DataFrame, column: str) -> dict:
    return dict(df.select("doc_id", column).collect())

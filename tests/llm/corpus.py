"""Small synthetic test corpora and reference implementations of word splitting and shingling."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.functions.arrow import create_local_df

# Extra input columns whose names collide with the operators' own columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "found",
    "new",
    "text_hash",
    "digest",
    "node",
    "serial",
    "score",
    "kept",
    "length",
    "count",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "One  two\tTHREE",
    "one two three",
    "12345 67890 !!!",
    "É é é ß İ  no-break em\x1cfile \x00nul",
    "日本語のテキスト 🧬🧬 नमस्ते ▁marked▁ ",
    "   leading and trailing    ",
    "a" * 5000,
    "ab " * 3000,
]


def generate_text(
    seed: int, num_words: int, syllables: str = "th er an in on re ed ou st ea"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering edge-case texts, a very long text, a duplicate row, duplicate ids and null ids."""
    rows = [*enumerate(EDGE_CASE_TEXTS), (-5, generate_text(1, 60_000))]
    rows += [(50, generate_text(2, 30))] * 2 + [
        (51, generate_text(3, 30)),
        (51, generate_text(4, 30)),
    ]
    return rows + [(None, generate_text(2, 30)), (None, generate_text(5, 9))]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return (
        create_local_df(spark, rows, schema)
        .repartition(3)
        .withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
    )


def split_words(text: str | None) -> list[str]:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def id_order(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0

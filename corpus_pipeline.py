"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Every stage except the
last preserves its input columns, including extra columns of any name. Texts are never truncated. Only `doc_id`,
`text` and `lang` are read, and all three are nullable. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from volute.llm import (
    exact_dedup,
    jaccard_join,
    language_id,
    packing,
    queries,
    surrogates,
)
from volute.llm.steps import materialise


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Relabel documents with language models fit on their labels, dropping null, letterless and ambiguous texts."""
    return language_id.filter_identified_documents(
        docs, language_id.fit_languages(docs)
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Prefer the longest text, then the smallest id. Treat null as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, Jaccard >= 0.8) and all null or blank texts."""
    return jaccard_join.drop_near_duplicates(docs, width=5, threshold=0.8)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with surrogate values. No rows are dropped, and null texts remain null."""
    return surrogates.anonymise(docs, queries.get_surrogate_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces, each with its token `ids` and position in a sequence. Treat null as empty."""
    return packing.pack_pieces(
        queries.tokenize_documents(docs), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("jaccard_join", drop_near_duplicates),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `sf_dir/documents.parquet`. Each result is written as Parquet and read by the next stage."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs

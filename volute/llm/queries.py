"""Predefined corpus queries. Each takes `(spark, data_dir)` and applies one operator to a whole table.

Tokenizer files are loaded from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.llm import (
    exact_dedup,
    jaccard_join,
    language_id,
    packing,
    sentence_pieces,
    suffix_tree,
    surrogates,
    warc,
)
from volute.storage import scratch_path

SEQUENCE_TOKENS = 2048
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
# Spark redacts settings with "secret" in their name from its logs.
SURROGATE_SECRET_CONF = "spark.volute.surrogateSecret"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus; the rest is marked `held_out`."""
    docs = read_documents(spark, data_dir)
    held_out = _is_in_fold(2, folds=4)
    prediction = language_id.predict_language(
        spark, F.col("text"), language_id.fit_languages(docs.filter(~held_out))
    )
    identified = docs.select("doc_id", prediction.alias("found"))
    return identified.select("doc_id", held_out.alias("held_out"), "found.*")


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's position and token id checksum."""
    return packing.pack_pieces(
        tokenize_documents(read_documents(spark, data_dir), tokenizer_dir).drop("ids"),
        SEQUENCE_TOKENS,
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise documents into pieces no longer than one training sequence, with token `ids` and their checksum."""
    tokenizer_path = _get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packing.tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, PACKING_END_ID, by_word=True
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def replace_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogates, and report the number and kinds of replacements per document."""
    return surrogates.replace_entities(
        read_documents(spark, data_dir), get_surrogate_key(spark)
    ).select(
        "doc_id",
        "text",
        F.size("spans").cast("long").alias("n_replaced"),
        F.array_join(F.array_sort(F.array_distinct("spans.kind")), " ").alias("kinds"),
    )


def get_surrogate_key(spark: SparkSession) -> bytes | None:
    """Return the secret key from the session's `spark.volute.surrogateSecret`, or None if it is unset or empty."""
    return spark.conf.get(SURROGATE_SECRET_CONF, "").encode() or None


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first in its near-duplicate cluster (four-word shingles, Jaccard threshold 0.85)."""
    clusters = jaccard_join.near_duplicates(
        read_documents(spark, data_dir), width=4, threshold=0.85
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document likelihood with a suffix tree trained on 90% of the corpus; the rest is marked `held_out`."""
    docs = read_documents(spark, data_dir)
    held_out = _is_in_fold(0, folds=10)
    tree = suffix_tree.fit(docs.filter(~held_out))
    train_tokens = F.lit(tree.tokens).cast("long").alias("train_tokens")
    scores = suffix_tree.score(docs, tree)
    count_columns = "n_tokens", "n_known", train_tokens
    return scores.select(
        "doc_id", held_out.alias("held_out"), *count_columns, "base_score", "score"
    )


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text, ignoring whitespace differences."""
    return exact_dedup.exact_duplicates(read_documents(spark, data_dir)).drop(
        "text_hash"
    )


def encode_sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    model = sentence_pieces.PieceModel.load(
        _get_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    )
    round_trip = sentence_pieces.round_trip(F.col("text"), model).alias("coded")
    return (
        read_documents(spark, data_dir)
        .select("doc_id", round_trip)
        .select(
            "doc_id",
            F.size("coded.ids").cast("long").alias("n_tokens"),
            F.sha2(
                F.concat_ws(" ", F.col("coded.ids").cast("array<string>")), 256
            ).alias("ids_sha256"),
            F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives in scratch space, then read them back and summarise each record."""
    index = warc.write_archives(
        spark.read.parquet(f"{data_dir}/pages.parquet"), scratch_path(spark, "archives")
    )
    summary = F.struct(
        F.length("payload").cast("long").alias("payload_bytes"),
        warc.sha1_base32(F.col("payload")).alias("payload_digest"),
    )
    records = warc.read_records(index).withColumn("payload", summary)
    resolved = warc.resolve_revisits(records)
    return resolved.select(
        "page_id",
        "payload.*",
        "record_type",
        F.col("refers_to_page").alias("refers_to"),
    )


def _is_in_fold(fold: int, folds: int) -> Column:
    """Test fold membership using only a hash of `doc_id`. Documents with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _get_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)

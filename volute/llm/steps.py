"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.llm.arrays import SLICE_BYTES
from volute.settings import overridden
from volute.storage import scratch_path

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def materialise(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage, clean up its upstream shuffle files, and read it back.

    The result survives executor loss. Joins broadcast it only if its measured size allows, and otherwise use a plain
    shuffle join whose skewed partitions AQE can split. AQE cannot do that when joining directly to an aggregate.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "corpus")
    with overridden(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few slices for the rest of the session, unless a limit is already configured.

    At Spark's 64 MB default, the JVM and Python copies of a batch use hundreds of megabytes off-heap per task.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(3 * SLICE_BYTES))


def text_or_empty(column_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, treating null text as empty, and limit the Arrow batch size for Python UDFs."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def text_digest() -> Column:
    """Return the SHA-256 digest of the text, used to join per-text results back to their rows."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def nulls_last(column_name: str) -> list[Column]:
    """Return struct fields that sort by the given column with nulls last."""
    return [
        F.col(column_name).isNull().alias(f"lacks_{column_name}"),
        F.col(column_name),
    ]


def filter_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row of `docs` per `doc_id` and `text_hash` (the `xxhash64` of `text_or_empty`) in `keys`.

    The hash only distinguishes rows with duplicate or null ids. Rows with equal keys are deduplicated deterministically.
    """
    metadata_columns = [
        docs[f"`{name.replace('`', '``')}`"] for name in docs.columns if name != "text"
    ]
    row_and_tiebreaker = F.struct("*").alias("row"), F.to_json(
        F.struct(*metadata_columns)
    ).alias("others")
    keyed_docs = docs.select(
        *_join_key(F.xxhash64(text_or_empty())), *row_and_tiebreaker
    )
    deduplicated = keyed_docs.groupBy("id", "hash").agg(
        F.min_by("row", "others").alias("row")
    )
    return deduplicated.join(
        keys.select(*_join_key(F.col("text_hash"))), ["id", "hash"], "left_semi"
    ).select("row.*")


def _join_key(text_hash: Column) -> tuple[Column, Column]:
    """Build non-null numeric key columns so that the join can reuse the partitioning from the aggregation."""
    doc_id = F.col("doc_id").cast("long")
    return F.coalesce(doc_id, F.lit(0)).alias("id"), F.xxhash64(
        doc_id.isNull(), text_hash
    ).alias("hash")

"""PII replacement with surrogates: keyed, realistic pseudonyms that are consistent across a corpus.

Every mention of an entity gets the same surrogate, no two entities share one, and no surrogate matches a real value
anywhere in the corpus. A surrogate is determined by the key, the entity and an attempt number, so tasks can generate it
independently. Only the few entities whose first attempt collided have to be joined back to their documents.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volute.llm.arrays import slice_batches
from volute.llm.entities import (
    PREFILTER_PATTERN,
    generate_surrogate,
    find_mentions,
    match_formatting,
)
from volute.llm.hot_keys import salted_join
from volute.llm.steps import materialise, limit_arrow_batch_size

_ENTITY_KEY = ["kind", "value"]
_ENTITIES_TYPE = pa.list_(pa.struct({"kind": pa.string(), "value": pa.string()}))
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def replace_entities(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """Replace PII in every row, returning `doc_id`, the rewritten `text`, and the `spans` of its surrogates.

    Texts are scanned in full, regardless of length. Null, empty and PII-free texts are unchanged. Duplicate rows get
    identical results, other columns are ignored, and empty input produces empty output.

    If `key` is omitted, it is derived from all entities in the corpus. Surrogates are then stable across reruns but
    differ between corpora, and the key is easy to guess for a corpus with very few entities.
    """
    return _rewrite_documents(docs.select("doc_id", "text"), key).select(
        "row.doc_id", "new.*"
    )


def anonymise(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """Rewrite `text` as in `replace_entities`, preserving all rows and columns and updating `n_chars` if present."""
    row = F.col("row").withField("text", F.col("new.text"))
    if "n_chars" in docs.columns:
        length = F.when(
            F.size("new.spans") > 0,
            F.length("new.text").cast(docs.schema["n_chars"].dataType),
        )
        row = row.withField("n_chars", length.otherwise(F.col("row.n_chars")))
    return _rewrite_documents(docs, key).select(row.alias("row")).select("row.*")


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique `surrogate` to each distinct `kind` and `value`, recording the `attempt` that produced it.

    When several entities generate the same unused value, the first in sort order gets it and the others retry.
    """

    @F.arrow_udf("string")
    def generate_candidates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        rows = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())
        return pa.array([generate_surrogate(key, *row) for row in rows], pa.string())

    pending = entities.select(*_ENTITY_KEY, F.lit(0).alias("attempt"))
    reserved_values = entities.select(F.col("value").alias("surrogate"))
    assignments = pending.limit(0).withColumn("surrogate", F.col("value"))
    while not pending.isEmpty():
        candidates = pending.withColumn(
            "surrogate", generate_candidates.asNondeterministic()(*pending.columns)
        )
        deduplicated = candidates.groupBy("surrogate").agg(
            F.min(F.struct(*pending.columns)).alias("winner")
        )
        accepted = materialise(
            deduplicated.join(reserved_values, "surrogate", "left_anti").select(
                "winner.*", "surrogate"
            )
        )
        pending = materialise(
            pending.join(accepted, _ENTITY_KEY, "left_anti").withColumn(
                "attempt", F.col("attempt") + 1
            )
        )
        reserved_values = reserved_values.union(accepted.select("surrogate"))
        assignments = assignments.union(accepted)
    return assignments


def _rewrite_documents(docs: DataFrame, key: bytes | None) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    text = F.col("text").cast("string")
    # Include the id in the hash so that heavily duplicated texts don't skew a single partition.
    doc_hash = F.xxhash64("doc_id", text).alias("doc_hash")
    mentions = materialise(
        docs.select(doc_hash, _detect_entities(text).alias("found")).select(
            "doc_hash", F.inline("found")
        )
    )
    entities = materialise(mentions.groupBy(_ENTITY_KEY).count())
    key = key or _derive_key(entities)

    retried_entities = assign_surrogates(entities, key).filter(F.col("attempt") > 0)
    retried_mentions = salted_join(
        mentions, retried_entities, _ENTITY_KEY, "count", counts=entities
    )
    # Hash collisions are harmless: a document just receives extra entries for entities it doesn't mention.
    attempts = retried_mentions.groupBy("doc_hash").agg(
        F.collect_set(F.struct(*_ENTITY_KEY, "attempt")).alias("attempts")
    )
    return (
        docs.select(doc_hash, F.struct("*").alias("row"))
        .join(materialise(attempts), "doc_hash", "left")
        .select(
            "row",
            _rewrite_text(
                F.col("row.text").cast("string"), F.col("attempts"), key
            ).alias("new"),
        )
    )


def _derive_key(entities: DataFrame) -> bytes:
    checksums = entities.agg(
        *(F.bit_xor(F.xxhash64(F.lit(seed), *_ENTITY_KEY)) for seed in range(4))
    ).first()
    return repr(tuple(checksums)).encode()


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
    return zip(row_indices.to_pylist(), texts.take(row_indices).to_pylist())


def _detect_entities(text: Column) -> Column:
    @F.arrow_udf("array<struct<kind: string, value: string>>")
    def detect(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches):
            entities = [[]] * len(texts)
            for row, text in _prefilter_texts(texts):
                entities[row] = sorted(
                    {(mention.kind, mention.value) for mention in find_mentions(text)}
                )
            yield pa.array(entities, _ENTITIES_TYPE)

    # Mark the UDF nondeterministic so that Spark doesn't evaluate it again to filter out texts without entities.
    return detect.asNondeterministic()(text)


def _rewrite_text(text: Column, attempts: Column, key: bytes) -> Column:
    @F.arrow_udf("text string, spans array<struct<kind: string, start: int, end: int>>")
    def rewrite(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            (pa.record_batch(list(pair), ["text", "attempts"]) for pair in batches),
            "text",
        ):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            spans = [[]] * len(batch)
            for row, text in _prefilter_texts(batch["text"]):
                attempt_by_entity = {
                    (entry["kind"], entry["value"]): entry["attempt"]
                    for entry in batch["attempts"][row].as_py() or ()
                }
                texts[row], spans[row] = _substitute(text, attempt_by_entity, key)
            yield pa.StructArray.from_arrays(
                [pa.array(texts, pa.string()), pa.array(spans, _SPANS_TYPE)],
                ["text", "spans"],
            )

    return rewrite(text, attempts)


def _substitute(
    text: str, attempt_by_entity: dict[tuple[str, str], int], key: bytes
) -> tuple[str, list[tuple]]:
    parts = []
    spans = []
    input_offset = 0
    output_offset = 0
    for start, end, kind, value in find_mentions(text):
        surrogate = generate_surrogate(
            key, kind, value, attempt_by_entity.get((kind, value), 0)
        )
        surrogate = match_formatting(surrogate, kind, text[start:end])
        parts += text[input_offset:start], surrogate
        output_offset += start - input_offset + len(surrogate)
        spans.append((kind, output_offset - len(surrogate), output_offset))
        input_offset = end
    return "".join(parts) + text[input_offset:], spans

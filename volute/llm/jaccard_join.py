"""An exact self-join of documents on the Jaccard similarity of their word shingles, using PartEnum signatures.

1. Deduplicate identical texts into one node.
2. Compute each node's signatures and drop those that no other node shares.
3. Prune as many of each node's most frequent signatures as is safe, so boilerplate generates no candidates.
4. Assign the nodes sharing a signature to the neighbourhood of the smallest one, so two near-duplicates are compared
   once rather than once per signature.
5. Verify neighbourhoods in tiles of bounded size, each emitting at most one row per member.
6. For multi-tile neighbourhoods, use `crowds` to find the few members that could still connect two components.

No edge that could change a component is missed, and the full set of pairs is never enumerated.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volute.llm.arrays import slice_batches
from volute.llm.components import connected_components, relabel
from volute.llm.crowds import remaining_candidates
from volute.llm.hot_keys import salted_join
from volute.llm.part_enum import PartEnum
from volute.llm.repeats import find_duplicate_keys
from volute.llm.steps import (
    select_id_and_text,
    filter_documents_by_key,
    nulls_last,
    materialise,
    text_digest,
)
from volute.llm.tiles import (
    all_links,
    build_tiles,
    pair_tiles,
    stars,
    lookup_candidate_texts,
    assign_tile,
    tile_fraction,
    verify_candidate_pairs,
)
from volute.llm.words import shingle_sets


def near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents connected, directly or transitively, by a Jaccard similarity of at least `threshold`.

    Each document is represented by the distinct `width`-word shingles of its full text; a text with fewer words forms
    a single shingle. For every row, returns `doc_id`, `n_shingles`, `component_id` (the smallest id in its cluster),
    `kept` (whether it is that document) and `text_hash`.

    Null and blank texts never match. Duplicate rows get equal results, and null ids sort last. Rows that share an id
    are evaluated separately by text, with ties broken by the smaller hash. Other columns are ignored, and empty input
    gives an empty result.
    """
    scheme = PartEnum(Fraction(threshold).limit_denominator(10**6))
    texts = _deduplicate_texts(docs, width, scheme)
    components = _find_components(texts, width, scheme)

    labelled = relabel(
        texts.drop("text").withColumn("component", F.col("node")),
        "component",
        components,
    )
    canonical_doc = F.min(F.struct(*nulls_last("doc_id"), "text_hash")).alias("first")
    canonical_docs = materialise(
        labelled.groupBy("component").agg(canonical_doc, F.count("*").alias("size"))
    )
    with_canonical = salted_join(labelled, canonical_docs, ["component"], "size")
    text_lookup = materialise(
        with_canonical.select("digest", "copies", "text_hash", "n_shingles", "first")
    )
    is_blank = F.col("n_shingles") == 0
    is_canonical = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
        F.col("text_hash") == F.col("first.text_hash")
    )
    doc_digests = select_id_and_text(docs).select(
        "doc_id", text_digest().alias("digest")
    )
    return salted_join(doc_digests, text_lookup, ["digest"], "copies").select(
        "doc_id",
        "n_shingles",
        F.when(is_blank, F.col("doc_id"))
        .otherwise(F.col("first.doc_id"))
        .alias("component_id"),
        (is_blank | is_canonical).alias("kept"),
        "text_hash",
    )


def similar_pairs(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Return each pair of similar but distinct texts once, as `doc_id`, `partner_id` and `jaccard`.

    Identical texts are represented by their smallest id. The number of pairs is quadratic in the size of a
    near-duplicate cluster, so prefer `near_duplicates` if only the clusters are needed.
    """
    scheme = PartEnum(Fraction(threshold).limit_denominator(10**6))
    texts = _deduplicate_texts(docs, width, scheme)
    members, candidate_texts = _generate_candidates(texts, width, scheme)
    edges = verify_candidate_pairs(
        pair_tiles(members, members, candidate_texts),
        width,
        scheme.threshold,
        all_links,
    )
    ids = texts.select("node", "doc_id")
    pairs = edges.join(ids, "node").join(ids.toDF("partner", "partner_id"), "partner")
    ordered_ids = F.least("doc_id", "partner_id").alias("doc_id"), F.greatest(
        "doc_id", "partner_id"
    ).alias("partner_id")
    return pairs.select(*ordered_ids, "jaccard").distinct()


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return one row per `near_duplicates` cluster: its canonical document, with all its columns."""
    return filter_documents_by_key(
        docs, near_duplicates(docs, width, threshold).filter("kept")
    )


def _deduplicate_texts(docs: DataFrame, width: int, scheme: PartEnum) -> DataFrame:
    @F.arrow_udf("n_shingles long, spare_even long, spare_odd long")
    def compute_stats(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches):
            sizes = np.diff(shingle_sets(texts, width)[1])
            yield pa.StructArray.from_arrays(
                [sizes, *scheme.spare(sizes)], ["n_shingles", "spare_even", "spare_odd"]
            )

    texts = (
        select_id_and_text(docs)
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    metadata = {
        "node": F.monotonically_increasing_id(),
        "digest": text_digest(),
        "text_hash": F.xxhash64("text"),
        "bytes": F.octet_length("text"),
    }
    return materialise(
        texts.withColumn("set", compute_stats("text"))
        .select(*texts.columns, "set.*")
        .withColumns(metadata)
    )


def _generate_candidates(
    texts: DataFrame, width: int, scheme: PartEnum
) -> tuple[DataFrame, DataFrame]:
    """Return each neighbourhood's members, with its number of `tiles` and its `hub`, and the texts of all members."""
    members = materialise(_build_neighbourhoods(texts, width, scheme))
    candidate_texts = lookup_candidate_texts(members, texts)
    stats = members.groupBy("pivot").agg(
        F.ceil(F.sum(tile_fraction(members))).alias("tiles"),
        F.max_by("node", "weight").alias("hub"),
        F.count("*").alias("size"),
    )
    return (
        salted_join(
            members, materialise(stats.filter(F.col("size") > 1)), ["pivot"], "size"
        ),
        candidate_texts,
    )


def _find_components(texts: DataFrame, width: int, scheme: PartEnum) -> DataFrame:
    members, candidate_texts = _generate_candidates(texts, width, scheme)
    # Replicate the member with the most frequent signatures to every tile to connect most near-duplicates in one pass.
    all_tile_ids = F.sequence(F.lit(0), F.col("tiles") - 1)
    tile_ids = F.when(F.col("node") == F.col("hub"), all_tile_ids).otherwise(
        F.array(assign_tile(F.col("tiles")))
    )
    tiled_members = members.withColumn("tile", F.explode(tile_ids))
    components = connected_components(
        verify_candidate_pairs(
            build_tiles(tiled_members, candidate_texts), width, scheme.threshold, stars
        )
    )

    multi_tile_members = members.filter(F.col("tiles") > 1).withColumn(
        "component", F.col("node")
    )
    if multi_tile_members.isEmpty():
        return components
    candidate_texts = lookup_candidate_texts(multi_tile_members, candidate_texts)
    samples = build_tiles(
        tiled_members.filter((F.col("tiles") > 1) & (F.col("tile") == 0)),
        candidate_texts,
    )
    join_sides = remaining_candidates(
        relabel(multi_tile_members, "component", components),
        samples,
        candidate_texts,
        width,
        scheme.threshold,
    )
    extra_edges = verify_candidate_pairs(
        pair_tiles(*join_sides, candidate_texts), width, scheme.threshold, stars
    )
    return connected_components(extra_edges.select("node", "partner").union(components))


def _build_neighbourhoods(texts: DataFrame, width: int, scheme: PartEnum) -> DataFrame:
    """Return the members of each `pivot`'s neighbourhood, with their `bytes` and their signature `weight` in it.

    All nodes rank signatures in the same order, so the rarest signature shared by two similar nodes is never pruned.
    """
    total_shingles = texts.agg(F.sum("n_shingles")).first()[0] or 0
    frequency_window = Window.partitionBy("node", "is_even").orderBy(
        F.desc("frequency"), F.desc("pivot")
    )
    return (
        find_duplicate_keys(
            texts,
            "text",
            lambda batch: scheme.signatures(*shingle_sets(batch, width)),
            about=total_shingles,
        )
        .groupBy("node", (F.col("key") % 2 == 0).alias("is_even"), "frequency", "pivot")
        .count()
        .join(texts.select("node", "spare_even", "spare_odd", "bytes"), "node")
        .withColumn("so_far", F.sum("count").over(frequency_window))
        .filter(
            F.col("so_far")
            > F.when(F.col("is_even"), F.col("spare_even")).otherwise(
                F.col("spare_odd")
            )
        )
        .groupBy("pivot", "node", "bytes")
        .agg(F.sum(F.col("count") * F.col("frequency")).alias("weight"))
    )

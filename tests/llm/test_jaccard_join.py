import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    id_order,
    make_edge_case_rows,
    generate_text,
    get_shingles,
)
from tests.llm.shuffles import shuffles_of
from volute.functions.arrow import create_local_df
from volute.llm import queries
from volute.llm.components import connected_components
from volute.llm.crowds import remaining_candidates
from volute.llm.jaccard_join import drop_near_duplicates, near_duplicates, similar_pairs
from volute.llm.part_enum import PartEnum
from volute.llm.tiles import (
    BITMAP_WORDS,
    TILE_TEXTS,
    build_tiles,
    lookup_candidate_texts,
)
from volute.settings import overridden


def brute_force(rows, width, threshold_pct):
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    inverted_index = defaultdict(list)
    components = [{i} for i in range(len(rows))]
    for i, shingles in enumerate(shingle_sets):
        for j, overlap in Counter(
            j for shingle in shingles for j in inverted_index[shingle]
        ).items():
            if 100 * overlap >= threshold_pct * (
                len(shingles) + len(shingle_sets[j]) - overlap
            ):
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
        for shingle in shingles:
            inverted_index[shingle].append(i)
    for (doc_id, _), shingles, component in zip(rows, shingle_sets, components):
        yield doc_id, len(shingles), min(
            (rows[member][0] for member in component), key=id_order
        )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"w{rng.getrandbits(40)}"
    return " ".join(words)


def numbered(start, end):
    return " ".join(f"n{number}" for number in range(start, end))


@pytest.mark.parametrize("threshold", ["1/3", "4/5", "17/20", "1"])
@pytest.mark.parametrize(("cells", "omitted"), [(1, 0), (3, 1), (5, 2)])
def test_sets_at_threshold_exceed_signature_overlap_bound(threshold, cells, omitted):
    scheme = PartEnum(Fraction(threshold), cells, omitted)
    rng = np.random.default_rng(0)
    for union_size in [*range(1, 60), 499, 5000]:
        features = rng.integers(0, 2**64, union_size, np.uint64)
        max_distance = union_size - int(-(-union_size * scheme.threshold // 1))
        for num_missing in {0, max_distance // 2}:
            feature_sets = (
                features[num_missing:],
                features[: union_size - max_distance + num_missing],
            )
            sizes = np.array([len(feature_set) for feature_set in feature_sets])
            signatures, set_ids = scheme.signatures(
                np.concatenate(feature_sets), np.cumsum([0, *sizes])
            )
            shared = np.intersect1d(signatures[set_ids == 0], signatures[set_ids == 1])
            assert (
                np.bincount((shared % 2).astype(int), minlength=2)
                > scheme.spare(sizes).max(axis=1)
            ).any()


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_rows):
    assert_same_rows(
        queries.find_near_duplicates(spark, sample_dir), brute_force(sample_rows, 4, 85)
    )


def test_edge_cases_chains_and_threshold_boundary_match_brute_force(spark):
    rows = make_edge_case_rows() + [
        (60, apply_random_edits(generate_text(1, 60_000), 900, random.Random(0)))
    ]
    rows += [
        (61, numbered(0, 103)),
        (62, numbered(0, 88)),
        (63, numbered(200, 303)),
        (64, numbered(200, 287)),
    ]
    rows += [
        (100 + step * 7 % 40, numbered(1000 + 6 * step, 1100 + 6 * step))
        for step in range(40)
    ]
    expected = list(brute_force(rows, 4, 85))
    assert {(60, -5), (62, 61), (64, 64), (139, 100)} <= {
        (doc_id, component_id) for doc_id, _, component_id in expected
    }
    assert_same_rows(
        near_duplicates(create_documents_df(spark, rows), 4, 0.85).drop(
            "kept", "text_hash"
        ),
        expected,
    )


def test_large_cluster_split_across_tiles_matches_brute_force(strained):
    rng = random.Random(1)
    texts = [generate_text(7, 120)]
    for _ in range(250):
        texts.append(apply_random_edits(rng.choice(texts[:30]), rng.randint(1, 4), rng))
    shared_prefix = generate_text(8, 80)
    texts += [
        f"{shared_prefix} {generate_text(100 + n, rng.randint(1, 30))}"
        for n in range(100)
    ] + [texts[9]] * 150
    rows = list(zip(rng.sample(range(len(texts)), len(texts)), texts))
    with overridden(strained, {TILE_TEXTS.key: "6"}):
        result = near_duplicates(create_documents_df(strained, rows), 5, 0.8).drop(
            "kept", "text_hash"
        )
    assert_same_rows(result, brute_force(rows, 5, 80))


def test_candidate_pruning_keeps_similar_pairs_and_drops_independent_edits(spark):
    rng = random.Random(3)
    base_text = numbered(0, 100)
    texts = [
        apply_random_edits(base_text, rng.randint(12, 25), rng) for _ in range(150)
    ]
    texts += [apply_random_edits(text, 3, rng) for text in texts[:10]] + [
        f"{base_text} {numbered(100, 130)}"
    ]
    texts += [
        f"{numbered(0, end)} {numbered(10 * end, 10 * end + end % 7)}"
        for end in range(50, 100, 4)
    ]
    nodes = create_local_df(spark, list(enumerate(texts)), "node long, text string")
    members = nodes.selectExpr(
        "0L AS pivot", "0 AS tile", "node", "1 AS bytes", "node AS component"
    )
    probe_df, build_df = remaining_candidates(
        members, build_tiles(members, nodes), nodes, 1, Fraction(4, 5)
    )

    joined_df = probe_df.join(
        build_df.withColumnRenamed("node", "host"), "pivot"
    ).select("node", "host")
    candidate_pairs = {(min(pair), max(pair)) for pair in to_tuples(joined_df)}
    all_pairs = combinations(enumerate(get_shingles(text, 1) for text in texts), 2)
    expected_pairs = {
        (i, j) for (i, a), (j, b) in all_pairs if 5 * len(a & b) >= 4 * len(a | b)
    }
    assert len(expected_pairs) > 20 and expected_pairs <= candidate_pairs
    assert not any(i < j < 150 for i, j in candidate_pairs)


def test_similar_pairs_returns_each_pair_of_distinct_texts_once(spark):
    texts = [numbered(start, end) for start in range(6) for end in range(20, 26)]
    shingle_sets = list(enumerate(get_shingles(text, 1) for text in texts))
    expected = [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(shingle_sets, 2)
    ]
    with overridden(spark, {TILE_TEXTS.key: "5"}):
        pairs = similar_pairs(
            create_documents_df(spark, list(enumerate(texts * 2))), width=1
        )
    assert_same_rows(pairs, [pair for pair in expected if pair[2] >= 0.8])


def test_non_candidate_texts_are_shuffled_once_without_broadcast_joins(strained):
    rng = random.Random(4)
    # Synthetic words of random hex digits don't compress and produce few signatures for their size.
    texts = [" ".join(rng.randbytes(500).hex() for _ in range(10)) for _ in range(200)]
    rows = list(enumerate([*texts, numbered(0, 100), numbered(0, 99)]))
    docs = create_documents_df(strained, rows).localCheckpoint()
    with shuffles_of(strained) as shuffle_metrics:
        assert_same_rows(
            near_duplicates(docs, 4, 0.85).drop("kept", "text_hash"),
            brute_force(rows, 4, 85),
        )
    assert 0.5 < shuffle_metrics.bytes.total() / sum(map(len, texts)) < 1.5


@pytest.mark.parametrize("words", [1, BITMAP_WORDS.default])
def test_candidate_text_lookup_is_exact_regardless_of_bitmap_size(strained, words):
    rows = [
        (start + n, f"text {start + n}")
        for start in (0, 2**33, 2**62)
        for n in range(200)
    ]
    members = create_local_df(strained, rows[::7] * 2, "node long, text string").select(
        "node"
    )
    with overridden(strained, {BITMAP_WORDS.key: str(words)}):
        assert_same_rows(
            lookup_candidate_texts(
                members, create_local_df(strained, rows, "node long, text string")
            ),
            rows[::7],
        )


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(1, 100)
    rows = [
        (3, text + " more"),
        (None, text),
        (2, text),
        (2, text),
        (2, "other"),
        (4, None),
        (5, " "),
        (None, "alone"),
    ]
    assert_same_rows(
        drop_near_duplicates(create_documents_df(spark, rows)),
        [row + CONFLICTING_COLUMNS for row in rows[3:]],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_randomly_ordered_chain_forms_one_component(spark):
    nodes = random.Random(2).sample(range(60), 60)
    edges = create_local_df(
        spark, [*zip(nodes, nodes[1:]), (70, 71), (80, 80)], "node long, partner long"
    )
    assert_same_rows(
        connected_components(edges), [(node, 0) for node in range(1, 60)] + [(71, 70)]
    )

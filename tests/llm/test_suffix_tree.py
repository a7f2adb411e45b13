import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import create_documents_df, make_edge_case_rows, split_words
from tests.llm.shuffles import shuffles_of
from volute.llm import queries, runs, suffix_tree
from volute.settings import overridden

END_TOKEN = "the end"


class ReferenceSuffixTree:
    """Pure-Python reference implementation of the suffix tree model, using dicts keyed by word tuples."""

    def __init__(self, texts, depth):
        self.depth = depth
        self.following = defaultdict(Counter)
        for text in texts:
            for history, token in self.events(text):
                for start in range(len(history) + 1):
                    self.following[history[start:]][token] += 1
        self.unigrams, self.tokens = self.following[()], self.following[()].total()
        self.listed = {
            context: {
                token: (count - 0.75) / counts.total()
                for token, count in counts.items()
                if count >= 3
            }
            for context, counts in self.following.items()
            if context
        }
        significant_contexts = [
            context for context in self.listed if self.diverges(context)
        ]
        self.states = {
            context[start:]
            for context in significant_contexts
            for start in range(len(context))
        }

    def events(self, text):
        tokens = [END_TOKEN, *split_words(text), END_TOKEN]
        return [
            (tuple(tokens[max(i - self.depth, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def backoff(self, context):
        probs = self.listed[context]
        return (1 - sum(probs.values())) / (
            1 - sum(self.probability(context[1:], token) for token in probs)
        )

    def probability(self, context, token):
        if not context:
            return (self.unigrams[token] + 0.1) / (
                self.tokens + 0.1 * (len(self.unigrams) + 1)
            )
        return self.listed[context].get(token) or self.backoff(
            context
        ) * self.probability(context[1:], token)

    def diverges(self, context):
        probs = self.listed[context]
        divergence = sum(
            prob * math.log(prob / self.probability(context[1:], token))
            for token, prob in probs.items()
        )
        divergence += (1 - sum(probs.values())) * math.log(self.backoff(context))
        return self.following[context].total() * divergence > 0.5 * math.log(
            self.tokens
        ) * len(probs)

    def scores(self, text):
        base_score = score = 0.0
        for history, token in (events := self.events(text)):
            state = next(
                (
                    history[start:]
                    for start in range(len(history))
                    if history[start:] in self.states
                ),
                (),
            )
            base_score += math.log10(self.probability((), token))
            score += math.log10(self.probability(state, token))
        return (
            len(events),
            sum(token in self.unigrams for _, token in events),
            base_score,
            score,
        )


def generate_context_dependent_text(seed):
    """Generate synthetic text in which the word after "middle way" depends on the word before it."""
    rng = random.Random(seed)
    phrases = [
        "red middle way stop",
        "green middle way go",
        "Red light",
        "way",
        f"rare{rng.randrange(400)}",
    ]
    return " ".join(["once", *rng.choices(phrases, k=rng.randrange(12))])


@pytest.fixture(scope="module")
def training():
    return [
        (n, generate_context_dependent_text(n)) for n in range(300)
    ] + make_edge_case_rows()[:11]


@pytest.fixture(scope="module")
def tree(strained, training):
    return suffix_tree.fit(create_documents_df(strained, training))


def test_scores_match_reference_implementation(strained, training, tree):
    reference = ReferenceSuffixTree([text for _, text in training], depth=3)
    assert ("red", "middle", "way") in reference.states and (
        "way",
        "go",
    ) not in reference.states
    rows = make_edge_case_rows() + [
        (100 + n, generate_context_dependent_text(n)) for n in range(280, 340)
    ]
    expected = [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    assert_same_rows(
        suffix_tree.score(create_documents_df(strained, rows), tree), expected
    )


def test_learns_rare_phrase_in_large_corpus(spark):
    texts = ["ab " * 4000] * 800 + ["red middle way stop", "green middle way go"] * 3
    reference = ReferenceSuffixTree(texts, depth=3)
    tree = suffix_tree.fit(create_documents_df(spark, list(enumerate(texts))))
    assert ("red",) in reference.states
    rows = [
        (1, "red middle way stop"),
        (2, "way red stop middle"),
        (3, "ab ab green middle way go"),
    ]
    expected = [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    assert_same_rows(
        suffix_tree.score(create_documents_df(spark, rows), tree), expected
    )


@pytest.mark.parametrize("broadcast", [0, 25])
def test_scores_are_independent_of_broadcast_limit(strained, training, broadcast):
    reference = ReferenceSuffixTree([text for _, text in training], depth=3)
    rows = make_edge_case_rows() + [
        (100 + n, generate_context_dependent_text(n)) for n in range(280, 340)
    ]
    with overridden(
        strained, {runs.BROADCAST_RUNS.key: str(broadcast), runs.BUCKET_RUNS.key: "20"}
    ):
        scores_df = suffix_tree.score(
            create_documents_df(strained, rows),
            suffix_tree.fit(create_documents_df(strained, training)),
        )
        assert_same_rows(
            scores_df, [(doc_id, *reference.scores(text)) for doc_id, text in rows]
        )


@pytest.fixture(scope="module")
def joined(spark):
    """Return documents whose n-grams span every bucket, and a tree fitted on them with broadcasting disabled."""
    words = [f"w{n}" for n in range(500)]
    texts = [
        " ".join(random.Random(seed).sample(words, len(words))) for seed in range(4)
    ]
    docs_df = create_documents_df(spark, list(enumerate(texts * 500))).localCheckpoint()
    with overridden(spark, {runs.BROADCAST_RUNS.key: "0"}):
        return docs_df, suffix_tree.fit(docs_df, depth=1)


def test_scoring_does_not_shuffle_a_row_per_document_and_bucket(spark, joined):
    with overridden(spark, {runs.BUCKET_RUNS.key: "100"}), shuffles_of(
        spark
    ) as shuffles:
        assert len(suffix_tree.score(*joined).collect()) == 2000
    assert 0 < shuffles.rows.total() < 2000


def test_multiple_passes_reduce_peak_shuffle_size_without_changing_scores(
    spark, joined
):
    max_shuffle_bytes, scores = {}, {}
    for num_passes in (1, 3):
        with overridden(spark, {runs.TEXT_WAVES.key: str(num_passes)}), shuffles_of(
            spark
        ) as shuffles:
            scores[num_passes] = sorted(suffix_tree.score(*joined).collect())
        max_shuffle_bytes[num_passes] = max(shuffles.bytes.values())
    assert scores[3] == scores[1] and max_shuffle_bytes[3] < 0.7 * max_shuffle_bytes[1]


def test_document_index_does_not_overflow_16_bits_in_large_batch(spark, joined):
    rows = [(n, "w1 " * (n % 3)) for n in range(70_000)]
    with overridden(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "100000",
            runs.TEXT_WAVES.key: "1",
        },
    ):
        scores = suffix_tree.score(
            create_documents_df(spark, rows).coalesce(1), joined[1]
        ).collect()
    assert sorted(row[:3] for row in scores) == [
        (n, n % 3 + 1, n % 3 + 1) for n, _ in rows
    ]


def test_group_by_hash_separates_hashes_differing_only_in_low_bits():
    keys = np.array([5, 2**64 - 1, 4, 5, 2**64 - 2, 4, 2**64 - 1], np.uint64)
    order, offsets = runs._group_by_hash(keys)
    assert order.tolist() == [2, 5, 0, 3, 4, 1, 6] and offsets.tolist() == [
        0,
        2,
        4,
        5,
        7,
    ]


def test_supports_over_100k_contexts_per_level(spark):
    rows = [
        (start, " ".join(f"w{n}" for n in range(start, start + 1000)))
        for start in range(0, 101_000, 1000)
    ]
    reference = ReferenceSuffixTree([text for _, text in rows * 3], depth=1)
    assert len(reference.states) > 100_000
    scores_df = suffix_tree.score(
        create_documents_df(spark, rows[::10]),
        suffix_tree.fit(create_documents_df(spark, rows * 3), depth=1),
    )
    assert_same_rows(
        scores_df, [(doc_id, *reference.scores(text)) for doc_id, text in rows[::10]]
    )


def test_probabilities_sum_to_one_for_every_state(training):
    reference = ReferenceSuffixTree([text for _, text in training], depth=3)
    for state in reference.states | {()}:
        assert sum(
            reference.probability(state, token)
            for token in [*reference.unigrams, "unknown"]
        ) == pytest.approx(1)


def test_longest_context_distinguishes_texts_with_same_unigrams(spark, strained, tree):
    rows = [
        (1, "once red middle way stop green middle way go"),
        (2, "once red middle way go green middle way stop"),
    ]
    typical, swapped = sorted(
        suffix_tree.score(create_documents_df(strained, rows), tree).collect()
    )
    assert (
        typical.base_score == pytest.approx(swapped.base_score)
        and typical.score > swapped.score + 4
    )


def test_counts_are_exact_and_tree_beats_unigram_baseline_on_held_out_text(
    spark, sample_dir, sample_rows
):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in sample_rows
    }
    unigram_model = ReferenceSuffixTree(
        [text for doc_id, text in sample_rows if not held_out[doc_id]], depth=0
    )
    expected = [
        (doc_id, held_out[doc_id], *scores[:2], unigram_model.tokens, scores[2])
        for doc_id, scores in (
            (doc_id, unigram_model.scores(text)) for doc_id, text in sample_rows
        )
    ]
    rows = queries.score_documents(spark, sample_dir).collect()
    assert_same_rows([row[:-1] for row in rows], expected)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_empty_input_yields_root_only_tree_and_no_scores(spark):
    empty_df = create_documents_df(spark, [])
    tree = suffix_tree.fit(empty_df)
    assert_same_rows(
        suffix_tree.score(create_documents_df(spark, [(1, "any words")]), tree),
        [(1, 3, 0, 0.0, 0.0)],
    )
    assert suffix_tree.score(empty_df, tree).count() == 0

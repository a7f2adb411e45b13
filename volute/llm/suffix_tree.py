"""Language-model scoring with a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Each text is tokenized into words followed by an EOS token. The root is the smoothed unigram distribution of the
training data. A longer context becomes a state if its next-token distribution diverges from that of its suffix, and
each token is scored in the longest state that ends just before it. A state stores discounted counts for the next tokens
that meet a minimum count, and distributes the remaining probability mass by backing off to its suffix.

Counts cover the full training corpus and the tree grows with it, so it is built, pruned and stored as DataFrames. Only
the most frequent n-grams are broadcast; the rest are looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volute.llm.arrays import slice_batches
from volute.llm.runs import (
    compute_broadcast_threshold,
    count_ngrams,
    broadcast_vocabulary,
    sum_weights,
    token_columns,
    hash_tokens,
)
from volute.llm.steps import select_id_and_text, materialise

_PREAGGREGATE_KEYS = 2**22
_WEIGHT_COLUMNS = ("known", "lift", "gain")
# Weights are rounded to multiples of this, so that sums below 2^17 are exact and independent of row order.
_WEIGHT_RESOLUTION = 2.0**-36


@dataclass(frozen=True)
class SuffixTree:
    """A trained suffix tree, stored as n-gram weights that sum to a text's score."""

    # Each n-gram (`run`) with its `count`. `known` flags a vocabulary word, and `lift` is its unigram log10 probability
    # minus that of an unknown word. For a state, `gain` is the log10 backoff weight applied to any next token. For a
    # token stored under a state, `gain` corrects the backed-off estimate to the token's own probability.
    weights: DataFrame
    tokens: int
    types: int
    pseudo_count: float
    depth: int
    # The words encoded as integer ids, and the count above which n-grams are broadcast. Neither affects scores.
    numbered: Broadcast
    broadcast_above: int


def fit(
    docs: DataFrame,
    depth: int = 3,
    min_count: int = 3,
    penalty_factor: float = 0.5,
    discount: float = 0.75,
    pseudo_count: float = 0.1,
) -> SuffixTree:
    """Train a suffix tree on the full text of every row, including duplicates. Null text is treated as empty.

    A context has at most `depth` tokens and stores every token that follows it at least `min_count` times, regardless
    of corpus size. It becomes a state if its count times its Kullback-Leibler divergence from its suffix exceeds
    `penalty_factor` times the log of the total token count per stored token; 0.5 gives the Bayesian information
    criterion. Empty input produces a root-only tree in which every word is unknown.
    """
    texts = select_id_and_text(docs).select("text")
    vocabulary = materialise(_count_words(texts))
    n_tokens, vocab_size = vocabulary.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    vocab_broadcast = broadcast_vocabulary(vocabulary)
    root_total = F.lit(n_tokens + pseudo_count * (vocab_size + 1))
    levels = {
        1: vocabulary.filter(F.col("count") >= min_count).withColumn(
            "total", root_total
        )
    }
    for order in range(2, depth + 2):
        ngrams = count_ngrams(texts, vocab_broadcast, order, min_count, n_tokens)
        levels[order] = materialise(
            _with_lower_order_counts(ngrams, levels[order - 1], order)
        )
    broadcast_threshold = compute_broadcast_threshold(
        reduce(
            DataFrame.unionByName, (level.select("count") for level in levels.values())
        )
    )

    lift = F.log10(1 + F.col("count") / pseudo_count)
    weights = [
        _build_weight_rows(vocabulary, token_columns(1), "count", known=1.0, lift=lift)
    ]
    penalty = penalty_factor * math.log(max(n_tokens, 1))
    states = None
    for order in range(depth + 1, 1, -1):
        ngram_columns = token_columns(order)
        suffix_adjustment = pseudo_count if order == 2 else -discount
        context_prob, suffix_prob = _probabilities(1, discount, suffix_adjustment)
        states = materialise(
            _select_states(
                levels[order],
                ngram_columns[1:],
                states,
                discount,
                suffix_adjustment,
                penalty,
            )
        )
        # Keep frequent n-grams even with zero gain, so that they are broadcast and never become hot join keys.
        stored_ngrams = levels[order].join(
            states.drop("total"), ngram_columns[1:], "left"
        )
        stored_ngrams = stored_ngrams.filter(
            F.col("backoff").isNotNull() | (F.col("count") > broadcast_threshold)
        )
        gain = F.coalesce(
            F.log10(context_prob / suffix_prob / F.col("backoff")), F.lit(0.0)
        )
        weights += [
            _build_weight_rows(stored_ngrams, ngram_columns, "count", gain=gain),
            _build_weight_rows(
                states, ngram_columns[1:], "total", gain=F.log10("backoff")
            ),
        ]
    weight_table = materialise(reduce(DataFrame.unionByName, weights))
    return SuffixTree(
        weight_table,
        n_tokens,
        vocab_size,
        pseudo_count,
        depth,
        vocab_broadcast,
        max(broadcast_threshold, min_count - 1),
    )


def score(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Score each row's full text, returning `doc_id`, `n_tokens`, `n_known`, `base_score` and `score`.

    `score` is the log10 probability of the text under the tree, and `base_score` under its root alone. `n_known` counts
    the tokens seen in training; all others map to a single unknown token. Null or blank text is just the EOS token.
    Rows are scored independently, including duplicates and rows with null ids. Scores are summed in log space, so long
    texts cannot underflow. Other columns are ignored, and empty input produces empty output.
    """
    unknown_log_prob = math.log10(
        tree.pseudo_count / (tree.tokens + tree.pseudo_count * (tree.types + 1))
    )
    base_score = F.col("n_tokens") * unknown_log_prob + F.col("lift")
    return sum_weights(
        docs,
        tree.weights,
        _WEIGHT_COLUMNS,
        tree.numbered,
        tree.depth + 1,
        tree.broadcast_above,
    ).select(
        "doc_id",
        "n_tokens",
        F.col("known").cast("long").alias("n_known"),
        base_score.alias("base_score"),
        (base_score + F.col("gain")).alias("score"),
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Return the `count` of each token. Tasks pre-aggregate a few million tokens at a time in Python."""

    def flush_counts(buffer: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(buffer)
        buffer.clear()
        return pa.record_batch(
            list(np.unique(keys, return_counts=True)), ["back0", "count"]
        )

    def preaggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slice_batches(batches, "text"):
            buffer.append(hash_tokens(batch["text"])[0])
            if sum(map(len, buffer)) >= _PREAGGREGATE_KEYS:
                yield flush_counts(buffer)
        if buffer:
            yield flush_counts(buffer)

    return (
        texts.mapInArrow(preaggregate, "back0 long, count long")
        .groupBy("back0")
        .agg(F.sum("count").alias("count"))
    )


def _with_lower_order_counts(
    ngrams: DataFrame, lower_order_ngrams: DataFrame, order: int
) -> DataFrame:
    """Add the count of each n-gram's context as `total`, and the `suffix_count` and `suffix_total` of its suffix."""
    ngram_columns = token_columns(order)
    contexts = lower_order_ngrams.select(*ngram_columns[:-1], "count").toDF(
        *ngram_columns[1:], "total"
    )
    suffixes = lower_order_ngrams.select(*ngram_columns[:-1], "count", "total").toDF(
        *ngram_columns[:-1], "suffix_count", "suffix_total"
    )
    # Every n-gram matches in both joins. Left joins stop Spark from broadcasting `ngrams`, whose size it cannot know.
    return ngrams.join(suffixes, ngram_columns[:-1], "left").join(
        contexts, ngram_columns[1:], "left"
    )


def _probabilities(
    n_stored: Column | int, discount: float, suffix_adjustment: float
) -> tuple[Column, Column]:
    """Return the total probability of `n_stored` stored tokens given their context, and given its suffix.

    `suffix_adjustment` is added to each token's suffix count.
    """
    context_prob = (F.col("count") - n_stored * discount) / F.col("total")
    return context_prob, (F.col("suffix_count") + n_stored * suffix_adjustment) / F.col(
        "suffix_total"
    )


def _select_states(
    level: DataFrame,
    context_columns: list[str],
    child_states: DataFrame | None,
    discount: float,
    suffix_adjustment: float,
    penalty: float,
) -> DataFrame:
    """Return contexts that pass the divergence test or are suffixes of `child_states`, with `total` and `backoff`."""
    context_prob, suffix_prob = _probabilities(1, discount, suffix_adjustment)
    contexts = level.groupBy(*context_columns).agg(
        F.count("*").alias("listed"),
        F.sum(context_prob * F.log(context_prob / suffix_prob)).alias("divergence"),
        *(F.sum(name).alias(name) for name in ("count", "suffix_count")),
        *(F.max(name).alias(name) for name in ("total", "suffix_total")),
    )
    context_prob, suffix_prob = _probabilities(
        F.col("listed"), discount, suffix_adjustment
    )
    backoff = (1 - context_prob) / (1 - suffix_prob)
    is_state = F.col("total") * (
        F.col("divergence") + (1 - context_prob) * F.log(backoff)
    ) > penalty * F.col("listed")
    if child_states is not None:
        contexts = contexts.join(
            child_states.select(*context_columns)
            .distinct()
            .withColumn("needed", F.lit(True)),
            context_columns,
            "left",
        )
        is_state |= F.col("needed").isNotNull()
    return contexts.filter(is_state).select(
        *context_columns, "total", backoff.alias("backoff")
    )


def _build_weight_rows(
    df: DataFrame,
    ngram_columns: list[str],
    count_column: str,
    **weights: Column | float
) -> DataFrame:
    """Project `df` onto the weight table schema, defaulting unspecified weights to 0."""
    rounded = (
        (
            F.rint(F.lit(weights.get(name, 0.0)) / _WEIGHT_RESOLUTION)
            * _WEIGHT_RESOLUTION
        ).alias(name)
        for name in _WEIGHT_COLUMNS
    )
    return df.select(
        F.array(*ngram_columns).alias("run"),
        F.col(count_column).alias("count"),
        *rounded,
    )

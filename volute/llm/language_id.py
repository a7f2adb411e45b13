"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's reference text, in a single pass using a
suffix automaton. Each phrase costs the number of bits needed to encode its position, which makes reference texts of
different sizes comparable. The lowest-cost language is predicted. Prediction is a single scan with no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volute.llm.arrays import flatten_bytes, sizes_to_offsets, slice_batches
from volute.llm.steps import text_or_empty, limit_arrow_batch_size

UNDETERMINED = "und"
# Texts are split into lanes of this many bytes for vectorised parsing. A phrase always ends at a lane boundary.
LANE_BYTES = 256
_LETTER_PATTERN = r"\p{L}"
_PADDING, _SPACE = 0, ord(" ")
_LETTER_OR_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)
_MAX_LANGUAGES = 1000
_MAX_MODEL_BYTES = 2**30


@dataclass(frozen=True)
class Language:
    """The suffix automaton of a reference text. `edges` holds its transitions and `columns` maps bytes to symbols."""

    name: str
    columns: np.ndarray
    edges: np.ndarray
    bits_per_phrase: float

    @classmethod
    def of(cls, name: str, reference: np.ndarray) -> "Language":
        """Build the automaton from the bytes of a reference text."""
        alphabet = np.unique(reference)
        columns = np.ones(256, np.uint8)
        columns[_PADDING], columns[alphabet] = 0, np.arange(2, len(alphabet) + 2)
        # A phrase encodes either a position in the reference text or a literal byte that is missing from it.
        return cls(
            name,
            columns,
            _build_suffix_automaton(columns[reference].tolist()),
            math.log2(len(reference) + 256),
        )

    @property
    def shape(self) -> tuple[int, int]:
        """The number of states and the number of symbols."""
        return int(self.edges[2].max()) + 1, int(self.columns.max()) + 1

    @cached_property
    def moves(self) -> np.ndarray:
        """The dense transition table, in which a symbol that ends a match starts the next phrase.

        The entry at `state + symbol` is twice the next state, plus one if a new phrase starts. The table is about ten
        times the size of `edges`, so each task builds it locally.
        """
        matches = np.zeros(self.shape, np.int32)
        matches[self.edges[0], self.edges[1]] = self.edges[2] * 2 * matches.shape[1]
        transitions = np.where(matches, matches, matches[0] + 1)
        transitions[0], transitions[:, 0] = matches[0] + 1, 0
        return transitions.ravel()

    def count_phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of a byte matrix."""
        states, phrase_counts = np.zeros((2, lanes.shape[1]), np.int32)
        for row in lanes:
            transitions = self.moves.take(states + self.columns.take(row))
            phrase_counts += transitions & 1
            states = transitions >> 1
        return phrase_counts


def fit_languages(
    labelled_docs: DataFrame, specimen_bytes: int = 2**16, sample_docs: int = 256
) -> list[Language]:
    """Fit a model per `lang` on up to `specimen_bytes` of reference text, sampled from up to `sample_docs` documents.

    Rows and their excerpts are sampled deterministically by hash. Rows with no label or no letters are ignored, and
    duplicate texts count once. Returns an empty list if there are no usable rows. Raises `ValueError` if the model is
    too large for a task.
    """
    rows = labelled_docs.select(
        "doc_id", F.col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna(subset="lang")
    lang_counts = rows.groupBy("lang").count().take(_MAX_LANGUAGES + 1)
    if len(lang_counts) > _MAX_LANGUAGES:
        raise ValueError(
            f"`lang` has more than {_MAX_LANGUAGES} values; it should hold language codes."
        )
    if not lang_counts:
        return []

    n_docs = F.create_map(*(F.lit(value) for row in lang_counts for value in row))[
        F.col("lang")
    ]
    sample_key = F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**52)) / 2**52
    excerpt_length = F.ceil(
        2 * specimen_bytes / F.least(n_docs, F.lit(sample_docs))
    ).cast("int")
    start = F.pmod(
        F.hash("text"), F.greatest(F.length("text") - excerpt_length + 1, F.lit(1))
    )
    reference_texts = (
        rows.filter(
            (sample_key * n_docs < 2 * sample_docs)
            & F.col("text").rlike(_LETTER_PATTERN)
        )
        .groupBy(
            "lang", F.substring("text", start + 1, excerpt_length).alias("excerpt")
        )
        .agg(F.min(sample_key).alias("lot"))
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("lang").orderBy("lot", "excerpt")),
        )
        .filter(F.col("place") <= sample_docs)
        .groupBy("lang")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("place", "excerpt")))["excerpt"],
                " ",
            )
        )
    )
    languages = []
    for name, text in sorted(reference_texts.collect()):
        languages.append(
            Language.of(name, _normalise_texts(pa.array([text]))[0][:specimen_bytes])
        )
        if (
            sum(4 * math.prod(language.shape) for language in languages)
            > _MAX_MODEL_BYTES
        ):
            raise ValueError(
                f"The automata of {len(lang_counts)} languages exceed 1 GiB; lower `specimen_bytes`."
            )
    return languages


def predict_language(
    spark: SparkSession, text: Column, languages: list[Language]
) -> Column:
    """Predict the language of each full text, returning a struct with these fields.

    - `lang_pred`: the lowest-cost language, with ties broken by name. It is `und`, with both metrics 0, if the text is
      null or has no letters, or if `languages` is empty.
    - `score`: the fraction of bits saved over the second-best language, from 0 to 1; 1 if there is only one language.
    - `match_bytes`: the mean phrase length for the predicted language. Near 1, the text matches no fitted language.
    """
    limit_arrow_batch_size(spark)
    # Broadcast plain tuples so executors can deserialise them without this package.
    model = spark.sparkContext.broadcast([astuple(language) for language in languages])

    @F.arrow_udf("lang_pred string, score double, match_bytes double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automata = [Language(*fields) for fields in model.value]
        for texts in slice_batches(batches):
            yield _predict_batch(texts, automata)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on the result.
    return predict.asNondeterministic()(text.cast("string"))


def filter_identified_documents(
    docs: DataFrame,
    languages: list[Language],
    min_score: float = 0.05,
    min_match_bytes: float = 1.5,
) -> DataFrame:
    """Set `lang` to the predicted language, dropping documents with no letters or with a weak or ambiguous match.

    Rows are evaluated independently, so duplicates are all kept or all dropped. If `languages` is empty, only documents
    with no letters are dropped.
    """
    if not languages:
        return docs.filter(text_or_empty().rlike(_LETTER_PATTERN))
    prediction = predict_language(docs.sparkSession, F.col("text"), languages)
    return (
        docs.select(F.struct("*").alias("row"), prediction.alias("found"))
        .filter(F.col("found.lang_pred") != UNDETERMINED)
        .filter(
            (F.col("found.score") >= min_score)
            & (F.col("found.match_bytes") >= min_match_bytes)
        )
        .select(F.col("row").withField("lang", F.col("found.lang_pred")).alias("row"))
        .select("row.*")
    )


def _predict_batch(texts: pa.Array, languages: list[Language]) -> pa.StructArray:
    predictions, (score, match_bytes) = np.full(
        len(texts), UNDETERMINED, object
    ), np.zeros((2, len(texts)))
    valid_indices = pc.indices_nonzero(
        pc.match_substring_regex(texts, _LETTER_PATTERN)
    ).to_numpy()
    if languages and len(valid_indices):
        data, offsets = _normalise_texts(texts.take(valid_indices))
        sizes = np.diff(offsets)
        padded = np.insert(data, np.repeat(offsets[1:], -sizes % LANE_BYTES), _PADDING)
        lanes = np.ascontiguousarray(padded.reshape(-1, LANE_BYTES).T)
        lane_offsets = sizes_to_offsets(-(-sizes // LANE_BYTES))[:-1]
        phrase_counts = np.array(
            [
                np.add.reduceat(language.count_phrases(lanes), lane_offsets)
                for language in languages
            ]
        )
        costs = phrase_counts * np.array(
            [[language.bits_per_phrase] for language in languages]
        )
        best_indices = costs.argmin(axis=0)
        sorted_costs = np.sort(costs, axis=0)
        predictions[valid_indices] = [languages[index].name for index in best_indices]
        score[valid_indices] = (
            1 - sorted_costs[0] / sorted_costs[1] if len(languages) > 1 else 1
        )
        match_bytes[valid_indices] = (
            sizes / phrase_counts[best_indices, np.arange(len(valid_indices))]
        )
    return pa.StructArray.from_arrays(
        [predictions, score, match_bytes], ["lang_pred", "score", "match_bytes"]
    )


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts and collapse each run of non-letter ASCII characters into one space."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    data = _LETTER_OR_SPACE[data]
    keep_mask = (data != _SPACE) | (np.roll(data, 1) != _SPACE)
    keep_mask[offsets[:-1]] = True
    return data[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )


def _build_suffix_automaton(symbols: list[int]) -> np.ndarray:
    """Build a sequence's suffix automaton and return its transitions as three rows: state, symbol and next state."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]

    return np.array(
        [
            (state, *edge)
            for state, row in enumerate(transitions)
            for edge in row.items()
        ],
        np.int32,
    ).T

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from volute.llm import queries
from volute.llm.language_id import (
    Language,
    fit_languages,
    filter_identified_documents,
    predict_language,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
NORTH = "th er an in on re ed ou st ea"
SOUTH = "ción os la ue ll ado mente ñ ra"


@pytest.fixture(scope="module")
def languages(spark):
    # Imbalanced classes: "north" has 30 times as much text as "south", and "tiny" has almost none.
    rows = [(n, generate_text(n, 200, NORTH), "north") for n in range(30)] + [
        (30, generate_text(30, 200, SOUTH), "south")
    ]
    rows += [
        (31, "tha", "tiny"),
        (32, generate_text(32, 50, SOUTH), None),
        (33, None, "silent"),
        (None, "123", "digits"),
    ]
    return fit_languages(create_documents_df(spark, rows, LABELLED_SCHEMA))


def predict_languages(spark, texts, languages):
    docs = create_documents_df(spark, list(enumerate(texts))).withColumn(
        "found", predict_language(spark, F.col("text"), languages)
    )
    return [row.found for row in sorted(docs.select("doc_id", "found").collect())]


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=40), st.text("abcd", max_size=40))
def test_automaton_phrase_count_matches_greedy_parse(training_text, text):
    expected, remaining = 0, text
    while remaining:
        longest_match = max(
            size
            for size in range(len(remaining) + 1)
            if remaining[:size] in training_text
        )
        expected, remaining = expected + 1, remaining[max(longest_match, 1) :]
    language = Language.of("any", np.frombuffer(training_text.encode(), np.uint8))
    assert language.count_phrases(
        np.frombuffer(text.encode() + b"\0\0", np.uint8)[:, None]
    ) == [expected]


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    labels = dict(zip(table["doc_id"].to_pylist(), table["lang"].to_pylist()))
    rows = queries.identify_languages(spark, sample_dir).collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.99
    )


def test_fit_ignores_unlabelled_and_letterless_texts(languages):
    assert [language.name for language in languages] == ["north", "south", "tiny"]


def test_prediction_uses_full_text_and_tolerates_class_imbalance(spark, languages):
    texts = [
        generate_text(40, 12, SOUTH),
        generate_text(41, 12, NORTH),
        f"{generate_text(42, 2000, NORTH)} {generate_text(43, 50_000, SOUTH)}",
    ]
    assert [
        prediction.lang_pred
        for prediction in predict_languages(spark, texts, languages)
    ] == ["south", "north", "south"]


def test_language_is_undetermined_iff_text_has_no_letters(spark, languages):
    texts = [text for _, text in make_edge_case_rows()]
    for text, prediction in zip(texts, predict_languages(spark, texts, languages)):
        assert (tuple(prediction) == ("und", 0, 0)) == (
            not any(map(str.isalpha, text or ""))
        )


def test_tie_predicts_first_language_with_zero_confidence_and_is_filtered_out(spark):
    identical_models = fit_languages(
        create_documents_df(
            spark,
            [(1, generate_text(1, 50), "b"), (1, generate_text(1, 50), "a")],
            LABELLED_SCHEMA,
        )
    )
    assert predict_languages(spark, [generate_text(2, 20)], identical_models)[0][
        :2
    ] == ("a", 0)
    assert (
        filter_identified_documents(
            create_documents_df(spark, [(1, generate_text(2, 20))]), identical_models
        ).count()
        == 0
    )


def test_filter_relabels_identified_documents_and_drops_unidentified(spark, languages):
    rows = [(1, generate_text(1, 9, SOUTH), "north")] * 2 + [
        (None, generate_text(2, 9, NORTH), None)
    ]
    rows += [
        (3, None, "north"),
        (4, "2 + 2", "north"),
        (5, "日本語のテキストです", "north"),
    ]
    docs = create_documents_df(spark, rows, LABELLED_SCHEMA)
    filtered_df = filter_identified_documents(docs, languages)
    assert filtered_df.columns == docs.columns
    assert sorted((row.lang, row.doc_id, row[3:]) for row in filtered_df.collect()) == [
        ("north", None, CONFLICTING_COLUMNS),
        *[("south", 1, CONFLICTING_COLUMNS)] * 2,
    ]


def test_empty_training_set_fits_no_models_and_drops_only_letterless_texts(
    spark, languages
):
    empty_df = create_documents_df(spark, [], LABELLED_SCHEMA)
    assert fit_languages(empty_df) == []
    assert predict_languages(spark, ["words"], [])[0].lang_pred == "und"
    assert (
        filter_identified_documents(
            create_documents_df(spark, [(1, "words"), (2, "42")]), []
        ).count()
        == 1
    )
    assert filter_identified_documents(empty_df, languages).count() == 0

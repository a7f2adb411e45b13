import re

from pyspark.sql import functions as F

from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from volute.llm.fingerprints import fingerprint, fingerprint_similarity

PAIRS_SCHEMA = "doc_id long, left string, right string"


def compute_similarities(spark, pairs, fingerprint_fn=fingerprint):
    pairs_df = create_documents_df(
        spark, [(doc_id, *pair) for doc_id, pair in enumerate(pairs)], PAIRS_SCHEMA
    )
    scored_df = pairs_df.select(
        "doc_id",
        fingerprint_similarity(
            fingerprint_fn(F.col("left")), fingerprint_fn(F.col("right"))
        ),
    )
    return [score for _, score in sorted(scored_df.collect())]


def test_compares_signatures_at_common_block_sizes(spark):
    others = [
        "6:abcd:wx",
        "6:abXd:YZ",
        "6:QRST:wZ",
        "12:wxyz:q",
        "3:zzzzzzzz:bcd",
        "24:abcd:wx",
        None,
    ]
    pairs = [("6:abcd:wx", other) for other in others] + [
        ("3::", "3::"),
        ("3::", "3:a:a"),
    ]
    assert compute_similarities(spark, pairs, lambda column: column) == [
        1,
        0.75,
        0.5,
        0.5,
        0.75,
        0,
        None,
        1,
        0,
    ]


def test_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 3000)
    other = generate_text(2, 3000)
    half = len(text) // 2
    variants = [
        text,
        f"A new opening. {text}",
        text[:half] + other[:half],
        text[: half + 1],
        other,
    ]
    identical, shifted, spliced, truncated, unrelated = compute_similarities(
        spark, [(text, variant) for variant in variants]
    )
    assert (
        identical == 1
        and 0.9 < shifted < 1
        and 0.3 < spliced < 0.7
        and 0.3 < truncated < 0.7
        and unrelated < 0.2
    )


def test_edits_anywhere_in_long_text_change_fingerprint(spark):
    text = generate_text(3, 400_000)
    variants = [
        f"?{text[1:]}",
        text.replace(text[1_000_000:1_000_050], "?"),
        f"{text[:-1]}?",
    ]
    docs = create_documents_df(spark, list(enumerate([text, *variants])))
    assert docs.select(fingerprint(F.col("text"))).distinct().count() == 4


def test_edge_case_fingerprints_are_short_and_deterministic(strained):
    rows = make_edge_case_rows()
    result = (
        create_documents_df(strained, rows + rows[::-1])
        .select("text", fingerprint(F.col("text")))
        .collect()
    )
    assert len(result) == 2 * len(rows) and len(set(result)) == len(
        {text for _, text in rows}
    )
    assert dict(result)[None] == dict(result)[""] == "3::"
    assert all(
        re.fullmatch(r"\d+(:[A-Za-z0-9+/]{0,128}){2}", value) for _, value in result
    )


def test_empty_input_returns_no_rows(spark):
    assert compute_similarities(spark, []) == []

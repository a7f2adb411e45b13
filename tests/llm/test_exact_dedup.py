import hashlib
import itertools
import re
from collections import defaultdict

import pyarrow as pa

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    id_order,
    make_edge_case_rows,
    generate_text,
)
from volute.llm import queries
from volute.llm.exact_dedup import _rank_sorted, drop_exact_duplicates, exact_duplicates


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text or ""))
    for normalised_text, members in groups.items():
        members.sort(key=lambda row: (-len(row[1]), id_order(row[0])))
        for rank, (doc_id, _) in enumerate(members):
            yield doc_id, members[0][0], len(members), rank == 0, hashlib.sha256(
                normalised_text.encode()
            ).hexdigest()


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_rows):
    assert_same_rows(
        queries.find_exact_duplicates(spark, sample_dir), brute_force(sample_rows)
    )


def test_edge_cases_match_brute_force(spark):
    long_text = generate_text(1, 60_000)
    rows = make_edge_case_rows() + [
        (60, long_text.replace(" ", "\n")),
        (61, long_text + " "),
        (62, long_text[:-1] + "?"),
    ]
    assert_same_rows(
        exact_duplicates(create_documents_df(spark, rows), block_bytes=2**16).drop(
            "text_hash"
        ),
        brute_force(rows),
    )


def test_short_texts_match_brute_force_when_blocks_span_partitions(strained):
    texts = [
        "".join(letters)
        for size in range(8)
        for letters in itertools.product("ab", repeat=size)
    ]
    rows = list(
        enumerate(texts + [" ".join(text) for text in texts[::5]] + ["abababa"] * 150)
    )
    assert_same_rows(
        exact_duplicates(create_documents_df(strained, rows), block_bytes=2).drop(
            "text_hash"
        ),
        brute_force(rows),
    )


def test_blocks_with_colliding_hashes_get_distinct_ranks():
    batches = [
        pa.record_batch({"hash": [7, 7], "block": blocks})
        for blocks in ([b"a", b"b"], [b"b", b"c"])
    ]
    ranked = pa.Table.from_batches(_rank_sorted(iter(batches), 0)).to_pydict()
    assert ranked == {
        "name": [1, 2, 2, 3, 1, 2, 3],
        "block": [None] * 4 + [b"a", b"b", b"c"],
    }


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [
        (1, "a b", "x"),
        (2, "a  b", "y"),
        (2, "a  b", "x"),
        (2, "c", None),
        (None, "d", "z"),
        (None, None, "z"),
    ]
    docs = create_documents_df(spark, rows, "doc_id long, text string, source string")
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df, [row + CONFLICTING_COLUMNS for row in rows[2:]])


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).count() == 0

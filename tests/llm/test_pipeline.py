import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from volute.llm.queries import PACKING_TOKENIZER

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_output_feeds_next_stage(spark, tmp_path, tokenizer_dir):
    text = generate_text(1, 200)
    long_text = generate_text(2, 30_000)
    # The email address is synthetic.
    texts = dict(
        enumerate(
            [
                text,
                f"{text}\n",
                f"{text} more",
                f"{generate_text(3, 50)} jo@mail.example",
                None,
                "1",
                long_text,
            ],
            1,
        )
    )
    rows = [
        (doc_id, text, "north", "web", len(text or ""))
        for doc_id, text in texts.items()
    ]
    docs = create_documents_df(
        spark,
        [*rows, rows[3], (None, generate_text(4, 40), None, None, None)],
        DOCUMENTS_SCHEMA,
    )

    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        input_df = docs
        docs = spark.read.parquet(str(tmp_path / name))
        assert name == "packing" or docs.dtypes == input_df.dtypes
        outputs[name] = sorted(docs.collect(), key=lambda row: row.doc_id or 0)

    ids = {name: [row.doc_id for row in rows] for name, rows in outputs.items()}
    assert ids["language_id"] == [None, 1, 2, 3, 4, 4, 7]
    assert ids["exact_dedup"] == [None, 2, 3, 4, 7]
    assert (
        ids["jaccard_join"]
        == ids["pii"]
        == list(dict.fromkeys(ids["packing"]))
        == [None, 2, 4, 7]
    )
    assert all(
        row.lang == "north"
        and row[5:] == CONFLICTING_COLUMNS
        and "jo@mail" not in row.text
        for row in outputs["pii"]
    )

    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{PACKING_TOKENIZER}")
    [piece] = (row for row in outputs["packing"] if row.doc_id == 4)
    assert np.frombuffer(piece.ids, "<u4").tolist() == [
        *tokenizer.encode(outputs["pii"][2].text).ids,
        1,
    ]


# Of the 19 edge-case rows, four have no letters, three are blank, three share a text, and two more differ only in case.
@pytest.mark.parametrize(
    ("name", "kept"),
    [("language_id", 15), ("exact_dedup", 15), ("jaccard_join", 16), ("pii", 19)],
)
def test_each_stage_handles_unfiltered_edge_case_rows(spark, name, kept):
    docs = create_documents_df(
        spark,
        [(*row, None, None, None) for row in make_edge_case_rows()],
        DOCUMENTS_SCHEMA,
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "unused").collect()
    assert len(result) == kept and set(result) <= set(docs.collect())


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None)]])
def test_corpus_without_text_returns_no_sequences(spark, tmp_path, tokenizer_dir, rows):
    create_documents_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

"""Tests for salted joins on skewed keys. All addresses and pages are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpus import generate_text
from volute.llm import warc
from volute.llm.entities import generate_surrogate
from volute.llm.exact_dedup import exact_duplicates
from volute.llm.hot_keys import ROWS_PER_SALT, salted_join
from volute.llm.jaccard_join import near_duplicates
from volute.llm.surrogates import replace_entities


@pytest.fixture(scope="module")
def salting(spark):
    """Return a session that treats keys with six or more rows as hot, with broadcast joins and AQE disabled."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_SALT.key, "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def numbered(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_hot_key_and_matches_unsalted_join(salting, how):
    join_key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 50 != 1, F.col("id"))
    skewed_df = salting.range(0, 300, numPartitions=12).select(
        join_key.alias("key"), "id"
    )
    lookup_df = skewed_df.filter(F.col("key") < 200).groupBy("key").count()
    joined = (
        salted_join(skewed_df, lookup_df, ["key"], "count", how)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert_same_rows(
        [row[:3] for row in joined], skewed_df.join(lookup_df, "key", how).collect()
    )
    partition_ids = [row.task for row in joined if row.key == 0]
    assert (
        len(partition_ids) == 100 and max(map(partition_ids.count, partition_ids)) <= 60
    )


def test_exact_dedup_keeps_one_row_for_hot_key(salting):
    result = exact_duplicates(numbered(salting, ["a b"] * 30 + ["a  b", "c"])).collect()
    expected = [(doc_id, 30, 31, doc_id == 30) for doc_id in range(31)] + [
        (31, 31, 1, True)
    ]
    assert_same_rows([row[:4] for row in result], expected)


def test_skewed_exact_and_near_duplicates_form_one_component(salting):
    text = generate_text(1, 200)
    texts = (
        [text] * 20
        + [f"{text} ending{number}" for number in range(20)]
        + [generate_text(2, 200)]
    )
    result = (
        near_duplicates(numbered(salting, texts))
        .select("doc_id", "component_id")
        .collect()
    )
    assert_same_rows(result, [(doc_id, 0) for doc_id in range(40)] + [(40, 40)])


def test_hot_entity_gets_consistent_surrogate_after_collision_retry(salting):
    key, address = b"made-up key", "192.0.2.17"
    first_surrogate, retry_surrogate = (
        generate_surrogate(key, "ipv4", address, attempt) for attempt in (0, 1)
    )
    result = sorted(
        replace_entities(
            numbered(salting, [address] * 30 + [first_surrogate]), key
        ).collect()
    )
    assert [row.text for row in result] == [retry_surrogate] * 30 + [
        generate_surrogate(key, "ipv4", first_surrogate, 0)
    ]


def test_hot_payloads_use_revisit_records_unless_too_small(salting, tmp_path):
    pages = numbered(salting, ["<p>often</p>"] * 20 + [""] * 20).toDF("page_id", "html")
    index = warc.write_archives(
        pages.withColumn("url", F.lit("https://a.example/")), str(tmp_path), 1
    )
    expected = [
        (page_id, "revisit" if 0 < page_id < 20 else "response")
        for page_id in range(40)
    ]
    assert_same_rows(index.select("page_id", "record_type").collect(), expected)

"""Batch audits of the topic: payload profiling, latency and reconciliation against the logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.functions import payloads
from volute.functions.clock import date_of, micros_between
from volute.functions.status import is_broken
from volute.operators import distributions
from volute.operators.messages import payload_digest, decode_timestamped_messages
from volute.storage import materialize


def profile_fields(messages: DataFrame) -> DataFrame:
    """Count messages and machines per top-level key and JSON type, with first and last arrival times."""
    entry = F.col("entry")
    entries = messages.withColumn(
        "entry", F.explode(payloads.parse_entries(F.col("payload")))
    )
    return entries.groupBy(
        payloads.entry_key(entry).alias("field"),
        payloads.entry_type(entry).alias("json_type"),
    ).agg(
        F.count("*").alias("messages"),
        F.count_distinct("machine_id").alias("machines"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )


def compute_latency_percentiles(
    messages: DataFrame, late_threshold_ms: int = 60_000
) -> DataFrame:
    """Compute exact event-to-arrival latency percentiles per arrival date, separately for alerts and other messages.

    Messages are deduplicated to their first occurrence, since replays don't reflect the original delivery latency.
    """
    deduplicated = (
        decode_timestamped_messages(messages)
        .select(
            "machine_id",
            payload_digest(),
            "ts",
            is_broken().alias("is_alert"),
            "message_id",
            "arrived_at",
        )
        .groupBy("machine_id", "digest", "ts", "is_alert")
        .agg(F.min_by("arrived_at", "message_id").alias("arrived_at"))
    )
    latencies = deduplicated.select(
        date_of("arrived_at"),
        "is_alert",
        micros_between(F.col("ts"), F.col("arrived_at")).alias("micros"),
    ).withColumn("value", F.expr("micros div 1000"))
    keys = ["date", "is_alert"]
    return (
        distributions.with_cumulative_counts(
            distributions.compute_value_counts(latencies, keys), keys
        )
        .groupBy(*keys)
        .agg(
            F.sum("weight").alias("messages"),
            F.sum(
                F.when(F.col("value") > late_threshold_ms, F.col("weight")).otherwise(0)
            ).alias("late_messages"),
            distributions.percentile(50).alias("p50_ms"),
            distributions.percentile(95).alias("p95_ms"),
            F.max("value").alias("max_ms"),
        )
    )


def reconcile(messages: DataFrame, readings: DataFrame) -> DataFrame:
    """Compare the distinct timestamps in the topic and the logs, for each machine and date with messages."""
    # Each source's flag is null if it lacks the timestamp, and otherwise indicates whether it recorded a breakdown.
    topic = materialize(
        decode_timestamped_messages(messages).select(
            "machine_id", "ts", is_broken().alias("topic")
        )
    )
    # Materialize so that Spark can broadcast the days if they are few, which avoids shuffling other days' readings.
    topic_days = materialize(topic.select("machine_id", date_of()).distinct())
    batch = readings.select("machine_id", "ts", date_of(), is_broken().alias("batch"))
    batch = batch.join(topic_days, ["machine_id", "date"], "left_semi").drop("date")
    timestamp_flags = (
        topic.unionByName(batch, allowMissingColumns=True)
        .groupBy("machine_id", "ts")
        .agg(F.max("topic").alias("topic"), F.max("batch").alias("batch"))
    )
    in_topic = F.col("topic").isNotNull()
    in_batch = F.col("batch").isNotNull()
    broken_in_topic = F.col("topic").eqNullSafe(True)
    broken_in_batch = F.col("batch").eqNullSafe(True)
    daily_counts = timestamp_flags.groupBy("machine_id", date_of()).agg(
        F.count_if(in_topic & in_batch).alias("in_both"),
        F.count_if(~in_batch).alias("topic_only"),
        F.count_if(~in_topic).alias("batch_only"),
        F.count_if(broken_in_batch & ~broken_in_topic).alias("missed_alerts"),
        F.count_if(broken_in_topic & ~broken_in_batch).alias("unconfirmed_alerts"),
    )
    return daily_counts.filter(F.col("in_both") + F.col("topic_only") > 0)

"""Salted joins for attaching per-key results to rows with skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.llm.steps import materialise
from volute.settings import Setting

# Target number of rows per salt value of a hot key.
ROWS_PER_SALT = Setting("spark.volute.rowsPerSalt", 10_000)
_MAX_HOT_KEYS = 1000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    count_col: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join `df` to a materialised `lookup_df`, salting hot keys to spread their rows across tasks.

    Row counts per key are read from `count_col` in `counts`, which defaults to `lookup_df`. At most the 1,000 most
    frequent keys are salted; any other key has under 0.1% of the rows and is left to adaptive query execution. The
    counts affect only the plan, never the result. Neither side may have a column named `salt`.
    """
    rows_per_salt = ROWS_PER_SALT.get(df.sparkSession)
    key_hash = F.xxhash64(*join_keys)
    hot_keys = (
        (lookup_df if counts is None else counts)
        .filter(F.col(count_col) > rows_per_salt)
        .select(key_hash, count_col)
    )
    salt_counts = {
        key: math.ceil(n_rows / rows_per_salt)
        for key, n_rows in hot_keys.orderBy(F.desc(count_col)).take(_MAX_HOT_KEYS)
    }
    if not salt_counts:
        return df.join(lookup_df, list(join_keys), how)

    salt_count_map = F.create_map(
        *(F.lit(value) for entry in salt_counts.items() for value in entry)
    )
    n_salts = F.when(key_hash.isin(*salt_counts), salt_count_map[key_hash]).otherwise(1)
    # Salting by partition id spreads even identical rows and is stable across task retries.
    salted_df = df.withColumn("salt", F.spark_partition_id() % n_salts)
    replicated_df = materialise(
        lookup_df.withColumn("salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"], how).drop("salt")

"""Brute-force pandas helpers for computing expected values from the readings table."""

import numpy as np
import pandas as pd

from volute.schema import LIVE_SENSORS, NORMAL, READING_KEY

LIVE = list(LIVE_SENSORS)


def load_distinct_readings(data_dir: str) -> pd.DataFrame:
    """Load deduplicated readings, indexed and sorted by key, with non-finite values replaced by NaN."""
    readings = pd.read_parquet(f"{data_dir}/readings.parquet").drop_duplicates(
        READING_KEY
    )
    return (
        readings.set_index(READING_KEY).sort_index().replace([np.inf, -np.inf], np.nan)
    )


def load_normal_readings(data_dir: str) -> pd.DataFrame:
    readings = load_distinct_readings(data_dir)
    return readings[readings.machine_status == NORMAL]


def z_scores(values: pd.DataFrame, data_dir: str) -> pd.DataFrame:
    """Return sensor z-scores against each machine's NORMAL baseline, or NaN if the baseline is missing or constant."""
    by_machine = load_normal_readings(data_dir)[LIVE].groupby("machine_id")
    stddevs = by_machine.std().where(by_machine.min() < by_machine.max())
    return (
        values[LIVE]
        .sub(by_machine.mean(), level="machine_id")
        .div(stddevs, level="machine_id")
    )


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )

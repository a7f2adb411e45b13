"""Supervised models trained on reported statuses: breakdown risk, remaining useful life and status imputation.

All three use only the scored reading's own sensor values as features. They train on the earlier dates and are tested
on the latest 25% of dates. Each writes `model.json`, `predictions` and `quality.json` to its output folder.
"""

import json
import logging
import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volute import storage
from volute.functions.clock import date_of
from volute.functions.status import down_flag, is_known, is_normal
from volute.models.linear import LinearModel, fit_classifier, fit_regressor
from volute.operators.context import get_breakdown_anchors, with_rows_left
from volute.operators.readings import pack_sensors, deduplicate
from volute.schema import READING_KEY
from volute.sinks.folders import collect_distinct_dates, replace_folder

logger = logging.getLogger(__name__)

TEST_FRACTION = 0.25
PLANNING_HORIZON = 240


def is_in_test_split(readings: DataFrame) -> Column:
    """Return a predicate for readings in the latest 25% (rounded up) of distinct dates; null if `ts` is null."""
    dates = sorted(collect_distinct_dates(readings.select(date_of())) - {None})
    first_test_date = dates[-math.ceil(len(dates) * TEST_FRACTION)] if dates else None
    return F.col("ts") >= F.lit(first_test_date).cast("timestamp_ntz")


def fit_risk_model(readings: DataFrame) -> LinearModel:
    """Fit a classifier on NORMAL readings to predict whether a breakdown follows within the run-up window."""
    return fit_classifier(
        _with_risk_label(pack_sensors(readings.filter(is_normal())), readings)
    )


def predict_breakdowns(readings: DataFrame, folder: str) -> DataFrame:
    """Predict `risk` for each NORMAL test reading, with a `label` indicating whether a breakdown actually followed."""
    is_test = is_in_test_split(readings)
    model = fit_risk_model(readings.filter(~is_test))
    scored_df = model.risks(pack_sensors(readings.filter(is_test & is_normal())))
    predictions = _save_model_and_predictions(
        model,
        _with_risk_label(scored_df, readings).select(*READING_KEY, "label", "risk"),
        folder,
    )

    test_count, positive_count = predictions.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    # Bin risks that are within about 1% of each other so that the evaluator can aggregate ties before sorting.
    binned_df = predictions.select(
        "label", F.round(F.log(F.col("risk") + 1e-300), 2).alias("rawPrediction")
    )
    roc_auc = (
        BinaryClassificationEvaluator().evaluate(binned_df)
        if 0 < positive_count < test_count
        else None
    )
    _write_quality_metrics(
        predictions,
        folder,
        {
            "test_readings": test_count,
            "run_up_readings": positive_count,
            "roc_auc": roc_auc,
        },
    )
    return predictions


def predict_remaining_life(
    readings: DataFrame, folder: str, horizon: int = PLANNING_HORIZON
) -> DataFrame:
    """Return predicted and actual rows until the next breakdown, capped at `horizon`, for NORMAL test readings."""
    is_test = is_in_test_split(readings)
    train_df = readings.filter(~is_test)
    examples = _with_remaining_life(
        pack_sensors(train_df.filter(is_normal())), train_df, horizon
    )
    model = fit_regressor(
        examples.withColumnRenamed("actual_rows", "label").filter("label IS NOT NULL")
    )

    predicted_rows = F.greatest(
        F.lit(1.0), F.least(F.lit(float(horizon)), "score")
    ).alias("predicted_rows")
    scored_df = model.scores(pack_sensors(readings.filter(is_test & is_normal())))
    output_df = _with_remaining_life(scored_df, readings, horizon).select(
        *READING_KEY, "actual_rows", predicted_rows
    )
    predictions = _save_model_and_predictions(model, output_df, folder)

    # Unlike the model, the constant baseline may look past the last training date for a reading's next breakdown.
    baseline_df = _with_remaining_life(
        train_df.filter(is_normal()).select(*READING_KEY), readings, horizon
    )
    baseline_prediction = baseline_df.agg(F.avg("actual_rows")).first()[0]

    def compute_rmse(prediction: Column) -> Column:
        return F.sqrt(F.avg((prediction - F.col("actual_rows")) ** 2))

    metrics_df = predictions.agg(
        F.count("actual_rows").alias("test_readings"),
        compute_rmse(F.col("predicted_rows")).alias("rmse"),
        compute_rmse(F.lit(baseline_prediction).cast("double")).alias(
            "constant_guess_rmse"
        ),
    )
    _write_quality_metrics(predictions, folder, metrics_df.first().asDict())
    return predictions


def predict_missing_status(readings: DataFrame, folder: str) -> DataFrame:
    """Predict whether the machine was down, for test readings and all readings with an unknown status."""
    is_test = is_in_test_split(readings)
    examples = deduplicate(
        pack_sensors(readings.filter(is_known() & ~is_test), down_flag().alias("label"))
    )
    model = fit_classifier(examples, balanced=True)

    predicted_down = (F.col("score") > 0).cast("int").alias("predicted_down")
    scored_df = deduplicate(
        model.scores(pack_sensors(readings.filter(is_test | ~is_known()), down_flag()))
    )
    predictions = _save_model_and_predictions(
        model, scored_df.select(*READING_KEY, "is_down", predicted_down), folder
    )

    confusion_counts = [
        F.count_if(
            (F.col("is_down") == actual) & (F.col("predicted_down") == predicted)
        ).alias(f"{state}_{outcome}")
        for actual, state in enumerate(("running", "down"))
        for predicted, outcome in ((actual, "right"), (1 - actual, "wrong"))
    ]
    _write_quality_metrics(
        predictions, folder, predictions.agg(*confusion_counts).first().asDict()
    )
    return predictions


def _with_risk_label(df: DataFrame, readings: DataFrame) -> DataFrame:
    df = with_rows_left(deduplicate(df), get_breakdown_anchors(readings))
    return df.withColumn("label", F.col("rows_left").isNotNull().cast("int"))


def _with_remaining_life(df: DataFrame, readings: DataFrame, horizon: int) -> DataFrame:
    anchors = get_breakdown_anchors(readings)
    last_anchors = anchors.groupBy("machine_id").agg(
        F.max("anchor_row_id").alias("last_anchor")
    )
    df = with_rows_left(
        deduplicate(df.join(last_anchors, "machine_id", "left")), anchors, horizon
    )
    capped_rows_left = F.when(F.col("last_anchor") > F.col("row_id"), horizon)
    return df.withColumn("actual_rows", F.coalesce("rows_left", capped_rows_left))


def _save_model_and_predictions(
    model: LinearModel, predictions: DataFrame, folder: str
) -> DataFrame:
    model.save(predictions.sparkSession, f"{folder}/model.json")
    return replace_folder(predictions, f"{folder}/predictions")


def _write_quality_metrics(
    predictions: DataFrame, folder: str, metrics: dict[str, float | None]
) -> None:
    logger.info("Test quality of the model in %s: %s", folder, metrics)
    storage.write_text(
        predictions.sparkSession, f"{folder}/quality.json", json.dumps(metrics)
    )

"""Jobs that validate and score submitted forecasts and evaluation runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomcast.operators import metrics, panel, submissions
from roomcast.plans.log import events, table
from roomcast.session import scratch_dir
from roomcast.sources.publish import publish


def _subs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, base_dir, "submissions"), table(spark, base_dir, "submitted_forecasts")


def submission_checks(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Format checks per submission; the rejected rows are written to a quarantine table on the way."""
    submission_quarantine(spark, base_dir, quarantine_path)
    return submissions.validate_submissions(*_subs(spark, base_dir))


def _check_quarantine(rejected: DataFrame) -> None:
    if not rejected.where("reason is null").isEmpty():
        raise ValueError("a rejected row has no reason")


def submission_quarantine(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """The rejected rows of all submissions with their reason, written as a table that replaces the last one.

    Without ``quarantine_path`` the table goes to a new folder under ``spark.checkpoint.dir``.
    """
    path = quarantine_path or scratch_dir(spark, "quarantine")
    rejected = submissions.rejected_forecast_rows(*_subs(spark, base_dir))
    publish(spark, path, lambda staging: rejected.write.parquet(staging),
            lambda staging: _check_quarantine(spark.read.parquet(staging)))
    return spark.read.parquet(path)


def scored_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted predictions with the state observed in the whole log's panel."""
    subs, rows = _subs(spark, base_dir)
    accepted = submissions.accepted_forecasts(subs, rows)
    ev = events(spark, base_dir)
    log = panel.hourly_log(ev)
    b = log.bounds
    lo, hi = b.slot_range("cover")
    return submissions.observed_states(accepted, log.rollup(), log.devices(), b.origin, lo, hi)


def submission_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    subs, _ = _subs(spark, base_dir)
    return submissions.score_forecast(subs, scored_predictions(spark, base_dir))


def accuracy_by_lead_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    subs, _ = _subs(spark, base_dir)
    return submissions.forecast_accuracy_by_lead_hour(subs, scored_predictions(spark, base_dir))


def leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    subs, _ = _subs(spark, base_dir)
    return submissions.submission_leaderboard(subs, submission_scores(spark, base_dir))


def room_type_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return submissions.accuracy_by_room_type(scored_predictions(spark, base_dir),
                                             table(spark, base_dir, "sensors"),
                                             table(spark, base_dir, "rooms"))


def submitted_forecast_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    accepted = submissions.accepted_forecasts(*_subs(spark, base_dir))
    return submissions.forecast_json(accepted)


def run_roc_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.roc_curve(table(spark, base_dir, "scored_hours"), ["run_id"])


def run_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.roc_auc(table(spark, base_dir, "scored_hours"), ["run_id"])


def run_device_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.roc_auc(table(spark, base_dir, "scored_hours"), ["run_id", "device"])


def run_threshold_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.threshold_metrics(table(spark, base_dir, "scored_hours"), ["run_id"])

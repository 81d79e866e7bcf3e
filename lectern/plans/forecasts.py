"""Plans that train a model on an export's history, save it, and score with the saved model.

Evaluation metrics are logged and written alongside the model as ``metrics.json``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.models import (
    acceptance,
    audience,
    grades,
    no_shows,
    recommendations,
    segments,
)
from lectern.plans.settings import RECOMMENDATION_LIMIT, SAMPLE_SETTINGS, Settings
from lectern.sources.exports import Export
from lectern.sources.scratch import freeing_scratch, new_folder


@freeing_scratch
def recommended_talks(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Recommend five talks from the test period to each participant."""
    return recommendations.backtest(
        Export(spark, data_dir),
        settings.training_end,
        settings.recommendation_end,
        RECOMMENDATION_LIMIT,
        new_folder(spark, "recommendation_model"),
    ).predictions


@freeing_scratch
def predict_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual grades for a 20% holdout of graded (user, talk) pairs."""
    export = Export(spark, data_dir)
    return grades.backtest(
        export.ratings, export.talks, new_folder(spark, "grade_model")
    ).predictions


@freeing_scratch
def predict_no_shows(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Return the no-show probability and outcome of each registration for a test-period event."""
    export = Export(spark, data_dir)
    return no_shows.backtest(
        export.registrations,
        export.conf_events,
        export.talks,
        export.attendance,
        settings.training_end,
        settings.as_of,
        new_folder(spark, "no_show_model"),
    ).predictions


@freeing_scratch
def forecast_talk_audience(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Return the forecast and actual audience size of each talk in the test period."""
    export = Export(spark, data_dir)
    return audience.backtest(
        export.talks,
        export.conf_events,
        export.registrations,
        export.attendance,
        settings.training_end,
        settings.forecast_end,
        new_folder(spark, "audience_model"),
    ).predictions


@freeing_scratch
def predict_proposal_acceptance(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Predict the acceptance probability of open and recently submitted proposals."""
    talks = Export(spark, data_dir).talks
    model_dir = new_folder(spark, "acceptance_model")
    return acceptance.backtest(talks, settings.training_end, model_dir).predictions


@freeing_scratch
def participant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each participant's interest segment and the keywords that describe it."""
    export = Export(spark, data_dir)
    return segments.participant_segments(
        export.users, export.talks, export.attendance, export.ratings
    )

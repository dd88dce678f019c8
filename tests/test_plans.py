"""Compare each plan that has an exact result with its reference SQL on the sample and edge-case lakes."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from emberwatch.plans import (
    evaluation_sql,
    layers_sql,
    messages_sql,
    preparation_sql,
    scoring_sql,
    streams_sql,
    surveys_sql,
)
from emberwatch.plans.catalog import PLANS
from tests.compare import assert_matches_sql

STATEMENTS = {
    "bronze_load_named_file": surveys_sql.MAIN_FILE_COLUMNS,
    "bronze_load_newest_file": surveys_sql.NEWEST_FILE_COLUMNS,
    "bronze_append_by_name": surveys_sql.APPENDED_OBJECTS,
    "survey_type_inference": surveys_sql.INFERRED_COLUMN_TYPES,
    "survey_read_declared_schema": surveys_sql.LINES_AS_SILVER,
    "medallion_run": surveys_sql.GOLD_AFTER_MAIN_FILE,
    "survey_backfill": surveys_sql.GOLD_FROM_ALL_FILES,
    "newest_survey_into_existing_silver": surveys_sql.GOLD_AFTER_NEWEST_FILE,
    "silver_load": layers_sql.SILVER_AFTER_LOAD,
    "silver_load_strict": layers_sql.STRICT_LOAD_OUTCOMES,
    "silver_upsert_latest": layers_sql.SILVER_AFTER_UPSERT,
    "gold_load": layers_sql.GOLD_ROWS,
    "silver_snapshot_export": layers_sql.SNAPSHOT_ROWS,
    "bronze_repeated_loads": layers_sql.REPEATED_LOADS,
    "cast_all_or_nothing": layers_sql.WHOLE_COLUMN_CASTS,
    "silver_rejected_values": layers_sql.REJECTED_VALUES,
    "silver_load_reconciliation": layers_sql.LOAD_OUTCOMES,
    "silver_ignored_changes": layers_sql.IGNORED_CHANGES,
    "silver_profile": preparation_sql.COLUMN_PROFILES,
    "burnout_rate_by_segment": preparation_sql.BURNOUT_BY_SEGMENT,
    "training_readiness": preparation_sql.TRAINING_READINESS,
    "training_features": preparation_sql.TRAINING_ROWS,
    "median_fill_measures": preparation_sql.MEDIAN_FILLED_MEASURES,
    "standardize_measures": preparation_sql.STANDARDIZED_MEASURES,
    "category_vocabulary": preparation_sql.VOCABULARY,
    "encode_batch_features": preparation_sql.ENCODED_LINES,
    "roc_auc_by_run": evaluation_sql.AUC_BY_RUN,
    "roc_auc_by_department": evaluation_sql.AUC_BY_DEPARTMENT,
    "roc_curve_points": evaluation_sql.ROC_POINTS,
    "classification_report": evaluation_sql.CLASSIFICATION_REPORT,
    "threshold_sweep": evaluation_sql.THRESHOLD_SWEEP,
    "calibration_by_run": evaluation_sql.CALIBRATION,
    "decile_table": evaluation_sql.DECILE_TABLE,
    "decile_assignment": evaluation_sql.ASSIGNED_DECILES,
    "decile_edges": evaluation_sql.DECILE_EDGES,
    "score_workforce": scoring_sql.WORKFORCE_SCORES,
    "workforce_risk_deciles": scoring_sql.WORKFORCE_DECILES,
    "top_risk_by_department": scoring_sql.TOP_RISKS,
    "explain_risk_scores": scoring_sql.EXPLAINED_SCORES,
    "risk_episodes": scoring_sql.RISK_EPISODES,
    "backtest_model_versions": scoring_sql.VERSION_BACKTEST,
    "predict_batch_files": scoring_sql.LINE_PREDICTIONS,
    "save_latest_predictions": scoring_sql.LATEST_FILE_PREDICTIONS,
    "latest_prediction_per_employee": scoring_sql.LATEST_PER_EMPLOYEE,
    "predictions_against_outcomes": scoring_sql.DAILY_AGREEMENT,
    "rescore_prediction_history": scoring_sql.RESCORED_HISTORY,
    "serve_scoring_requests": scoring_sql.SERVED_INSTANCES,
    "align_scorer_responses": scoring_sql.ALIGNED_ANSWERS,
    "remote_scorer_agreement": scoring_sql.SCORER_AGREEMENT,
    "scorer_daily_health": scoring_sql.SCORER_HEALTH,
    "normalize_messages": messages_sql.NORMALIZED_MESSAGES,
    "message_key_census": messages_sql.KEY_CENSUS,
    "topic_daily_quality": messages_sql.DAILY_QUALITY,
    "support_recode_audit": messages_sql.SUPPORT_SPELLINGS,
    "unseen_categories": messages_sql.UNSEEN_CATEGORIES,
    "input_drift_by_week": messages_sql.WEEKLY_DRIFT,
    "replay_with_model_of_the_day": messages_sql.REPLAYED_SCORES,
    "realtime_scoring": streams_sql.DELIVERY_PREDICTIONS,
    "scoring_through_files": streams_sql.SAVED_SCORES,
    "prediction_files_catch_up": streams_sql.PREDICTION_FILE_TOTALS,
    "stream_hourly_risk": streams_sql.HOURLY_RISK,
    "stream_latest_risk": streams_sql.LATEST_RISK,
    "stream_department_risk": streams_sql.DEPARTMENT_RISK,
}


@pytest.fixture(scope="module")
def results(
    request, spark, sample_folder, awkward_folder
) -> Iterator[dict[tuple, Future]]:
    """Run the selected plans concurrently, since a single plan on small data leaves most cores idle."""
    folders = {"sample_folder": sample_folder, "awkward_folder": awkward_folder}
    selected_params = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]

    def run_plan(name: str, data: str):
        return PLANS[name](spark, folders[data]).toArrow()

    with ThreadPoolExecutor(5) as pool:
        yield {
            (params["name"], params["data"]): pool.submit(run_plan, **params)
            for params in selected_params
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("data", ["sample_folder", "awkward_folder"])
def test_plan_matches_reference_sql(request, results, name, data):
    assert_matches_sql(
        results[name, data].result(), STATEMENTS[name], request.getfixturevalue(data)
    )

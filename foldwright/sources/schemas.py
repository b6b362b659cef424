"""Schemas for tables whose columns do not depend on the dataset."""

from foldwright.settings import FOLD_COUNT


def ledger_schema(fold_count: int = FOLD_COUNT) -> str:
    """Return the base ledger schema as a DDL string. Appended rows may add columns."""
    fold_auc_ddl = ", ".join(f"fold_{fold}_auc double" for fold in range(fold_count))
    return f"""experiment_id string, entry_no bigint, planned_experiment_id string,
        logged_at timestamp, status string, model string, feature_version string,
        random_state int, fold_version string, mean_fold_auc double, std_fold_auc double,
        full_oof_auc double, {fold_auc_ddl}, training_seconds double, inference_seconds double,
        best_iterations string, prediction_min double, prediction_max double,
        prediction_mean double, test_prediction_min double, test_prediction_max double,
        test_prediction_mean double, git_commit string, git_dirty boolean, config_path string,
        notes string, error_text string"""


TABLE_SCHEMAS = {
    "csv_lines": "delivery string, file_name string, line_no bigint, line_text string",
    "fold_assignments": "id bigint, fold int, target int",
    "archived_folds": "fold_version string, id bigint, fold int, target int",
    "oof_predictions": "experiment_id string, id bigint, fold int, target int, prediction double",
    "test_predictions": "file_name string, id bigint, prediction double",
    "experiment_ledger": ledger_schema(),
    "ledger_arrivals": """arrival_no bigint, experiment_id string, planned_experiment_id string,
        logged_at timestamp, status string, model string, feature_version string,
        std_fold_auc double, full_oof_auc double, error_text string, worker_pool string""",
    "run_importances": "experiment_id string, fold int, feature string, importance double",
    "artifact_documents": "file_path string, json_text string",
}

"""Registry of the built-in jobs exposed by the CLI."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from cartmood.plans import (
    audits,
    basetables,
    charts,
    evaluation,
    exports,
    features,
    full_run,
    preparation,
    profiles,
    scoring,
    training,
    uploads,
)
from cartmood.streaming import backfills

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "Importing CSV files": (
        uploads.collect_uploads,
        uploads.scan_csv_strings,
        uploads.check_required_columns,
        uploads.infer_csv_types,
        uploads.csv_bad_records,
        uploads.import_uploads,
        uploads.basetable_from_uploads,
        uploads.analyze_review_uploads,
    ),
    "Preparing the inputs": (
        preparation.products_clean,
        preparation.parse_timestamps,
        preparation.customer_behavior,
        preparation.orders_features,
        preparation.holdout_customer_history,
        preparation.items_products_join,
        preparation.order_items_agg,
        preparation.payments_agg,
        preparation.latest_review,
        preparation.review_sentiment,
        preparation.review_sentiment_3way,
        preparation.product_track_record,
    ),
    "Base tables": (
        basetables.basetable_training,
        basetables.basetable_scoring,
        basetables.basetable_scoring_with_history,
        basetables.build_basetables,
        basetables.scan_basetable_stage,
        basetables.basetable_incremental_refresh,
    ),
    "Data quality": (
        audits.input_null_profile,
        audits.csv_number_audit,
        audits.duplicate_key_audit,
        audits.duplicate_product_keys,
        audits.orphan_references,
        audits.basetable_row_loss,
        audits.feature_skip_loss,
    ),
    "Feature reports": (
        profiles.feature_profile,
        profiles.feature_auc,
        profiles.feature_correlations,
        profiles.approx_feature_quantiles,
        profiles.approx_feature_cardinality,
        profiles.holdout_feature_drift,
    ),
    "Encoding and selection": (
        features.model_rows,
        features.train_val_test_split,
        features.class_weights,
        features.string_index,
        features.feature_names,
        features.feature_matrix,
        features.cap_rare_categories,
        features.chi2_scores,
        features.chi2_binned_scores,
        features.standard_scale,
        features.holdout_features,
    ),
    "Training": (
        training.train_and_evaluate,
        training.rf_predictions,
        training.train_leak_free,
        training.cv_summary,
        training.feature_importance_top,
        training.evaluation_report,
        training.risk_calibration,
        training.class_weight_comparison,
        training.feature_elimination_rounds,
        training.time_split_backtest,
        training.review_text_sentiment,
    ),
    "Metrics": (
        evaluation.baseline_predictions,
        evaluation.binary_metrics,
        evaluation.confusion_rates,
        evaluation.auc_roc_pr,
        evaluation.auc_binned,
        evaluation.threshold_curve,
        evaluation.metrics_by_category,
    ),
    "Scoring": (
        scoring.score_holdout,
        scoring.score_every_order,
        scoring.at_risk_orders,
        scoring.explain_holdout_risk,
        scoring.holdout_unscored_orders,
    ),
    "Exports": (
        exports.export_predictions,
        exports.export_formats,
    ),
    "End to end": (
        full_run.full_run,
        full_run.full_run_with_restart,
    ),
    "Chart data": (
        charts.sentiment_distribution,
        charts.sentiment_by_category,
        charts.sentiment_by_month,
        charts.sentiment_by_delivery_deviation,
        charts.worst_products_by_category,
        charts.repurchase_by_sentiment,
        charts.review_changes,
        charts.complaint_words,
    ),
    "Streams": (
        backfills.stream_import_uploads,
        backfills.stream_latest_review,
        backfills.stream_payments_agg,
        backfills.stream_order_items_agg,
        backfills.stream_daily_sentiment,
        backfills.stream_prediction_feedback,
        backfills.stream_score_holdout,
    ),
}

JOBS = {job.__name__: job for group in JOB_GROUPS.values() for job in group}

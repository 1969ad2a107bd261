"""Command-line interface: ``python -m foreglass JOB --input DIR [--output DIR] [job options]``."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from foreglass.plans import (
    backfill,
    evaluation,
    experiments,
    forecasting,
    history,
    imports,
    preparation,
    provider,
    release,
    scoring,
    steps,
    training,
    weather,
)
from foreglass.runtime import build_session
from foreglass.sources.store import Store
from foreglass.streaming import classification, forecasts, models, observations

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        release.daily_forecast_release,
        weather.daily_weather_load,
        weather.unpivot_wide_csv,
        weather.archive_manifest,
        weather.export_city_csv,
        weather.align_by_position,
        weather.delivery_changes,
        weather.upsert_observations,
        weather.export_history_csv,
        backfill.backfill_daily_history,
        imports.load_collections,
        imports.infer_csv_schema,
        imports.reload_collections,
        imports.collections_as_json,
        history.align_measures,
        history.clean_series,
        history.series_profile,
        history.series_gaps,
        history.daily_weather_summary,
        history.series_autocorrelation,
        history.approx_reading_quantiles,
        history.approx_delivery_coverage,
        history.observed_series,
        training.train_forecast_models,
        training.scan_series_csv,
        training.differencing_order,
        training.fit_ar_models,
        training.fit_arima_models,
        training.auto_arima_search_trace,
        training.fit_missing_models,
        training.publish_model_store,
        training.advance_stored_models,
        training.model_coverage_report,
        training.train_baseline_models,
        forecasting.model_forecast_documents,
        forecasting.train_and_serve_forecasts,
        forecasting.forecast_stored_models,
        forecasting.forecast_intervals,
        forecasting.paired_hourly_forecast,
        forecasting.next_day_forecast,
        forecasting.auto_arima_forecast,
        forecasting.auto_arima_backtest,
        forecasting.rolling_origin_backtest,
        forecasting.stored_model_errors,
        provider.provider_forecast_documents,
        provider.flatten_provider_hours,
        provider.validate_provider_responses,
        provider.answer_provider_requests,
        provider.provider_forecast_error,
        provider.model_vs_provider,
        preparation.prepare_training_sets,
        preparation.scan_labelled_csv,
        preparation.features_by_header_name,
        preparation.class_counts,
        preparation.encode_categoricals,
        preparation.balance_classes,
        preparation.cap_rows,
        preparation.train_test_split,
        preparation.feature_profile_by_class,
        preparation.feature_auc_ranking,
        preparation.approx_balance_classes,
        experiments.classifier_comparison,
        experiments.tuned_random_forest,
        experiments.tuned_logistic_regression,
        experiments.tuned_boosted_trees,
        experiments.tuned_naive_bayes,
        experiments.naive_bayes_scores,
        experiments.logistic_coefficients,
        experiments.tuning_grid_report,
        experiments.score_unlabelled_pairs,
        experiments.balancing_effect,
        experiments.tree_ensemble_report,
        experiments.smoothing_report,
        experiments.compare_algorithms,
        scoring.train_random_forest,
        scoring.train_naive_bayes,
        scoring.train_logistic_regression,
        scoring.train_boosted_trees,
        scoring.score_pair_files,
        evaluation.classification_metrics,
        evaluation.roc_auc,
        evaluation.roc_curve,
        evaluation.best_threshold,
        evaluation.compare_runs_pairwise,
        evaluation.roc_auc_binned,
        observations.refresh_observations,
        observations.stream_align_measures,
        observations.stream_delivery_monitor,
        forecasts.stream_latest_provider_forecast,
        forecasts.stream_model_requests,
        models.stream_ar_refit,
        models.stream_model_retraining,
        classification.stream_score_pairs,
        classification.stream_confusion_matrix,
        steps.cached_models,
        steps.city_observations,
        steps.features_and_label,
        steps.examples_of_class,
        steps.response_days,
        steps.forecasts_by_step,
        steps.minority_size,
        steps.sample_per_class,
        steps.balanced_examples,
        steps.whole_classes,
        steps.request_origins,
        steps.requested_hours,
        steps.demand_by_hour,
        steps.served_hours,
        steps.served_day_counts,
        steps.model_documents_as_json,
        steps.fixed_order_fits,
        steps.automatic_models,
        steps.forecasts_from_midnight,
        steps.model_horizons,
        steps.provider_horizons,
        steps.feature_vectors,
    )
}

_OPTION_TYPES = (int, float, str)


def main(
    argv: Sequence[str] | None = None, jobs: dict[str, Callable[..., DataFrame]] = JOBS
) -> None:
    """Run the selected job and print the first rows of its result."""
    options = vars(_build_parser(jobs).parse_args(argv))
    name, input_dir, output_dir, n_rows = (
        options.pop(key) for key in ("job", "input", "output", "show")
    )
    job = jobs[name]
    spark = build_session(f"foreglass {name}")
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, input_dir, output_dir, **options)
    else:
        result = job(spark, input_dir, **options)
        if output_dir:
            result = Store(spark, output_dir).publish(result=result).read("result")
    if n_rows:
        result.show(n_rows, truncate=40)


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    """Build a subcommand per job, with help from its docstring and options from its scalar and list parameters."""
    parser = argparse.ArgumentParser(prog="foreglass")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("--input", required=True, help="folder of input tables")
        subparser.add_argument(
            "--output",
            help="folder to publish to; a report is stored there as 'result'",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print (default: 20)"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            value_type = (
                typing.get_args(parameter.annotation) or [parameter.annotation]
            )[0]
            container_type = typing.get_origin(parameter.annotation)
            if (
                value_type in _OPTION_TYPES
                and container_type is not dict
                and parameter.name != "output_dir"
            ):
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    type=value_type,
                    nargs="+" if container_type is Sequence else None,
                    default=parameter.default,
                    help="default: %(default)s",
                )
    return parser

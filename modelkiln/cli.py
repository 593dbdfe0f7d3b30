"""Command-line interface. Each job is a subcommand with options derived from its signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from modelkiln import queries
from modelkiln.plans import (
    datasets,
    examples,
    images,
    inference,
    loaders,
    model_scoring,
    monitoring,
    net_training,
    registry,
    release,
    reports,
    sales_etl,
    sales_training,
    tracking,
    tree_training,
)
from modelkiln.session import build_session
from modelkiln.sources.published import publish
from modelkiln.streaming.monitoring import follow_alerts, follow_rates, ingest_samples
from modelkiln.streaming.predictions import follow_predictions
from modelkiln.streaming.runs import (
    follow_call_log,
    follow_epochs,
    follow_evaluations,
    follow_registry,
)
from modelkiln.streaming.sales import follow_sales
from modelkiln.streaming.traffic import follow_ejections, follow_request_stats


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run one of the standard queries on the tables in a data directory."""
    catalog = queries.catalog()
    if name not in catalog:
        raise ValueError(f"Unknown query {name!r}; known are {', '.join(catalog)}")
    return catalog[name](spark, data_dir)


COMMANDS = {
    "sales-etl": sales_etl.run_sales_etl,
    "skip-sales-etl": sales_etl.skip_sales_etl,
    "dummy-levels": sales_etl.store_dummy_levels,
    "standardize": examples.standardize_table,
    "split-stratified": examples.split_stratified,
    "split-three-ways": examples.split_three_ways,
    "load-datasets": datasets.load_datasets,
    "catalog-datasets": datasets.catalog_datasets,
    "build-loaders": datasets.build_loaders,
    "build-loader": loaders.build_loader,
    "map-classes": images.map_classes,
    "index-images": images.index_images,
    "prepare-images": images.prepare_images,
    "train-nightly": sales_training.train_nightly,
    "score-sales": sales_training.score_sales,
    "rank-features": sales_training.rank_features,
    "train-and-package": tree_training.train_and_package,
    "train-and-predict": tree_training.train_and_predict,
    "train-and-log": tree_training.train_and_log,
    "retrain-model-types": tree_training.retrain_model_types,
    "train-dense-net": net_training.train_dense_net,
    "train-convolutional-net": net_training.train_convolutional_net,
    "continue-training": net_training.continue_training,
    "log-net": model_scoring.log_net,
    "predict": model_scoring.predict,
    "predict-registered": model_scoring.predict_registered,
    "score-datasets": inference.score_datasets,
    "score-vectors": inference.score_vector_files,
    "score-images": inference.score_image_folder,
    "score-examples": inference.score_examples,
    "validate-net": inference.validate_net,
    "confusion-matrices": reports.write_confusion_matrices,
    "classification-reports": reports.write_classification_reports,
    "roc-curves": reports.write_roc_curves,
    "threshold-tables": reports.write_threshold_tables,
    "package-models": release.package_models,
    "validate-models": release.validate_for_release,
    "release-package": release.release_package,
    "train-and-release": release.train_and_release,
    "best-runs": tracking.best_runs,
    "compare-runs": tracking.compare_runs,
    "record-winners": tracking.record_daily_winners,
    "log-evaluations": tracking.log_evaluations,
    "register-model": registry.register_model,
    "move-version": registry.move_version,
    "update-registry": registry.update_registry,
    "promote-best": registry.promote_best,
    "resolve-model": registry.resolve_model,
    "store-samples": monitoring.store_samples,
    "prune-samples": monitoring.prune_samples,
    "raise-alerts": monitoring.raise_alerts,
    "refresh-dashboards": monitoring.refresh_dashboards,
    "select-targets": monitoring.select_targets,
    "ingest-samples": ingest_samples,
    "follow-rates": follow_rates,
    "follow-alerts": follow_alerts,
    "follow-sales": follow_sales,
    "follow-predictions": follow_predictions,
    "follow-request-stats": follow_request_stats,
    "follow-ejections": follow_ejections,
    "follow-epochs": follow_epochs,
    "follow-evaluations": follow_evaluations,
    "follow-call-log": follow_call_log,
    "follow-registry": follow_registry,
    "query": run_query,
}

_ARGPARSE_KWARGS_BY_TYPE = {
    str: {"type": str},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Sequence[str]: {"nargs": "+"},
    Mapping[str, str]: {"type": json.loads, "metavar": "JSON"},
}


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        param_type = parameter.annotation
        param_type = (
            get_args(param_type)[0] if isinstance(param_type, UnionType) else param_type
        )
        if param_type in _ARGPARSE_KWARGS_BY_TYPE:
            kwargs = {"default": parameter.default, "help": "default: %(default)s"}
            kwargs = (
                {"required": True} if parameter.default is parameter.empty else kwargs
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                **_ARGPARSE_KWARGS_BY_TYPE[param_type],
                **kwargs,
            )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(prog="modelkiln")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_options(subparser, job)
        subparser.add_argument(
            "--result", help="publish the result here instead of showing it"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    output_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("modelkiln").setLevel(logging.INFO)
    result = COMMANDS[command](build_session(f"modelkiln {command}"), **options)
    if result is None:
        return
    if not isinstance(result, DataFrame):
        print(result)
    elif output_path:
        publish(result, output_path)
    else:
        result.show(truncate=40)

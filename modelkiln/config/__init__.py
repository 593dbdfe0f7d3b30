"""Load rules and training settings from the bundled files or a custom file in the same format."""

import tomllib
from dataclasses import dataclass
from importlib.resources import files

from pyspark.sql import SparkSession
from modelkiln.operators.alerts import AlertRule
from modelkiln.operators.relabel import ACTIONS, Rule
from modelkiln.operators.signals import Panel, Signal
from modelkiln.operators.timeseries import EvaluationGrid
from modelkiln.sources.documents import read_document

_NETWORK_SIZE_KEYS = ("hidden_size", "output_size", "image_size")


@dataclass(frozen=True)
class MonitoringConfig:
    """The evaluation grid, the named signals, and the panels and alert rules that use them."""

    grid: EvaluationGrid
    signals: dict[str, Signal]
    panels: list[Panel]
    alerts: list[AlertRule]


def _read(spark: SparkSession, path: str | None, default_file: str) -> dict:
    if path:
        return read_document(spark, path)
    return tomllib.loads(
        files(__package__).joinpath(default_file).read_text(encoding="utf-8")
    )


def load_monitoring_config(
    spark: SparkSession, path: str | None = None
) -> MonitoringConfig:
    """Load the monitoring configuration from ``path`` or the bundled default."""
    config = _read(spark, path, "monitoring.toml")
    signals = {name: Signal(**fields) for name, fields in config["signals"].items()}

    def resolve_signal(fields: dict) -> dict:
        return {**fields, "signal": signals[fields["signal"]]}

    dashboards = config.get("dashboards", {})
    alerts = config.get("alerts", {})
    return MonitoringConfig(
        grid=EvaluationGrid(**config.get("grid", {})),
        signals=signals,
        panels=[
            Panel(**resolve_signal(panel))
            for panels in dashboards.values()
            for panel in panels
        ],
        alerts=[
            AlertRule(name, **resolve_signal(fields)) for name, fields in alerts.items()
        ],
    )


def load_relabel_rules(
    spark: SparkSession, path: str | None = None
) -> dict[str, list[Rule]]:
    """Load each job's relabelling rules from ``path`` or the bundled default."""
    config = _read(spark, path, "relabelling.toml")

    def build_rule(action: str, **fields) -> Rule:
        return ACTIONS[action](**fields)

    rules = {name: build_rule(**fields) for name, fields in config["rules"].items()}
    return {
        job: [rules[name] for name in names] for job, names in config["jobs"].items()
    }

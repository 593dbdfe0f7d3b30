"""Batch scoring with a saved tree model or dense network, loaded by path or from the registry."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkiln.models.nets import DENSE
from modelkiln.models.trees import TreeModel
from modelkiln.operators import registry, tracking
from modelkiln.operators.examples import feature_names, feature_vector
from modelkiln.operators.features import cast_to_double
from modelkiln.operators.gates import MODEL_DOCUMENT, PACKAGE_DOCUMENT
from modelkiln.operators.scoring import class_probability
from modelkiln.plans.registry import read_versions_from_log
from modelkiln.plans.tree_runs import MODEL_PATH_TAG, run_tags
from modelkiln.sources import documents
from modelkiln.sources.published import publish
from modelkiln.sources.saved_nets import MAX_WEIGHTS, load_net, save_net
from modelkiln.sources.tables import read_table
from modelkiln.sources.tracker import Tracker

FEEDFORWARD = "feedforward"


def dated_run_name(model_name: str) -> str:
    """Build a run name from the model name and the current UTC date."""
    return f"{model_name}_{datetime.now(UTC):%Y%m%d}"


def log_net(
    spark: SparkSession,
    nets: str,
    net: str,
    model_name: str,
    output: str,
    log: str,
    description: str = "",
    max_weights: int = MAX_WEIGHTS,
) -> str:
    """Log a saved dense network as a run of ``model_name`` and return the run ID for registration.

    A copy of the network is saved to ``output/models/RUN_ID``.
    """
    loaded_net = load_net(spark, nets, net, DENSE, max_weights)
    with Tracker(spark, log, model_name) as tracker:
        run_id = tracker.start_run(dated_run_name(model_name))
        model_dir = f"{output}/models/{run_id}"
        tracker.log_params(run_id, loaded_net.config, scalars_only=True)
        save_net(spark, f"{model_dir}/nets", FEEDFORWARD, loaded_net)
        metadata = {
            "model_type": FEEDFORWARD,
            "hyperparameters": loaded_net.config,
            "run_id": run_id,
        }
        documents.write_document(spark, f"{model_dir}/{MODEL_DOCUMENT}", metadata)
        tracker.set_tags(run_id, run_tags(FEEDFORWARD, model_dir, description))
    return run_id


def model_metadata(spark: SparkSession, model: str) -> dict:
    """Read the package document from a model directory, falling back to the model document."""
    for filename in (PACKAGE_DOCUMENT, MODEL_DOCUMENT):
        if documents.exists(spark, f"{model}/{filename}"):
            return documents.read_document(spark, f"{model}/{filename}")
    raise FileNotFoundError(
        f"{model} has neither a {PACKAGE_DOCUMENT} nor a {MODEL_DOCUMENT}"
    )


def _add_predictions(df: DataFrame, model: str, max_weights: int) -> DataFrame:
    spark = df.sparkSession
    if not documents.exists(spark, f"{model}/nets"):
        tree_model = TreeModel.load(spark, model)
        return tree_model.predict(tree_model.prepare(df)).drop(*tree_model.fill_values)
    net = load_net(spark, f"{model}/nets", FEEDFORWARD, DENSE, max_weights)
    feature_cols = feature_names(df)
    if len(feature_cols) != net.config["input_size"]:
        raise ValueError(
            f"The net takes {net.config['input_size']} features, not {feature_cols}"
        )
    y_prob = class_probability(net, feature_vector(df), 1)
    scored_df = (
        cast_to_double(df, feature_cols)
        .withColumn("y_prob", y_prob)
        .drop(*feature_cols)
    )
    return scored_df.withColumn("y_pred", F.expr("int(y_prob > 0.5)"))


def predict(
    spark: SparkSession,
    model: str,
    table: str,
    output: str,
    max_weights: int = MAX_WEIGHTS,
) -> DataFrame:
    """Score a table with a saved model and publish each row's class and class 1 probability.

    Tree models impute missing features as in training; networks treat them as 0.
    """
    predictions_df = _add_predictions(read_table(spark, table), model, max_weights)
    return publish(predictions_df, f"{output}/predictions").read()


def predict_registered(
    spark: SparkSession,
    log: str,
    model_name: str,
    table: str,
    output: str,
    version: int | None = None,
    stage: str = "Production",
    max_weights: int = MAX_WEIGHTS,
) -> DataFrame:
    """Score a table with a registered model, selected by version if given, otherwise by stage.

    Every output row includes the ``version``, ``stage`` and ``model_type`` of the loaded model.
    """
    versions_df = read_versions_from_log(spark, log, model_name)
    model_version = registry.resolve_model(versions_df, model_name, version, stage)
    tag_calls_df = tracking.tag_calls(read_table(spark, log, "tracking_log"))
    is_path_tag = (F.col("run_id") == model_version.run_id) & (
        F.col("name") == MODEL_PATH_TAG
    )
    path_tag = tracking.current_tags(tag_calls_df.filter(is_path_tag)).first()
    if path_tag is None:
        raise LookupError(
            f"Run {model_version.run_id} of model {model_name!r} has saved no model"
        )
    metadata_cols = {
        "version": F.lit(model_version.version),
        "stage": F.lit(model_version.stage),
        "model_type": F.lit(model_metadata(spark, path_tag.text_value)["model_type"]),
    }
    predictions_df = _add_predictions(
        read_table(spark, table), path_tag.text_value, max_weights
    )
    return publish(
        predictions_df.withColumns(metadata_cols), f"{output}/predictions"
    ).read()

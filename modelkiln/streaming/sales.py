"""Streaming feature engineering for sales data."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from modelkiln.operators import sales as ops
from modelkiln.sources import documents
from modelkiln.sources.published import get_latest_published
from modelkiln.sources.tables import read_stream, read_table
from modelkiln.streaming.runner import run_writer


def follow_sales(
    spark: SparkSession,
    run_date: date,
    sales: str,
    customers: str,
    products: str,
    output: str,
    etl_output: str | None = None,
    every: str | None = None,
    max_levels: int = ops.MAX_LEVELS,
) -> DataFrame:
    """Append features for incoming sales to ``output/features``, exactly once.

    The first run saves the fitted parameters to ``output/fit.json``, and restarts reuse them. They
    are loaded from ``etl_output`` if given, and otherwise fitted as the ETL would on ``run_date``.
    """
    dimension_tables = (
        read_table(spark, customers, "customer_demographics"),
        read_table(spark, products, "product_features"),
    )
    fit_path = f"{output}/fit.json"
    if not documents.exists(spark, fit_path):
        if etl_output:
            fit_params = get_latest_published(spark, f"{etl_output}/splits").notes[
                "fit"
            ]
        else:
            recent = ops.recent_sales(read_table(spark, sales, "sales_data"), run_date)
            fit_params = asdict(
                ops.fit_sales(
                    ops.join_attributes(recent, *dimension_tables), max_levels
                )
            )
        documents.write_document(spark, fit_path, fit_params, new=True)
    fit = ops.SalesFit(**documents.read_document(spark, fit_path))

    joined = ops.join_attributes(
        read_stream(spark, sales, "sales_data"), *dimension_tables
    )
    features = ops.sales_features(joined, fit)
    features_path = f"{output}/features"
    run_writer(
        features.writeStream.format("parquet").option("path", features_path),
        output,
        every,
    )
    return spark.read.schema(features.schema).parquet(features_path)

"""Per-ticker price studies over the feature table of a folder's prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.operators import trend as TR
from ledgerframe.plans.market_features import run_feature_table


def run_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.price_summary(run_feature_table(spark, data_dir))


def run_linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.linear_trend(run_feature_table(spark, data_dir))


def run_polynomial_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.polynomial_trend(run_feature_table(spark, data_dir), degree=2)


def run_trend_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    features = run_feature_table(spark, data_dir)
    return TR.trend_curve(features, TR.linear_trend(features), TR.polynomial_trend(features, degree=2))


def run_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.pearson(run_feature_table(spark, data_dir))


def run_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.correlation_matrix(run_feature_table(spark, data_dir))


def run_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.price_report(run_feature_table(spark, data_dir))

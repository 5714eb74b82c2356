"""Jobs that train models on the registry. Supervised jobs save their predictions and test set score."""

import logging

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import learning, typology
from rollbook.sources.tables import read_aliases, read_table, spread
from rollbook.workspace import resolve_output_folder, save

log = logging.getLogger(__name__)


def _save_and_log_score(score: DataFrame, folder: str) -> None:
    log.info(
        "Score on the test rows: %s", save(score, f"{folder}/score").first().asDict()
    )


def classify_sector_from_name(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each business's sector from its name, to impute missing codes and validate new ones."""
    folder = resolve_output_folder(spark, output_dir)
    predictions = learning.predict_sectors_from_names(
        read_table(spark, data_dir, "establishments")
    )
    saved_predictions = save(predictions, f"{folder}/predictions")
    _save_and_log_score(
        learning.accuracy(saved_predictions, "sector", "predicted_sector"), folder
    )
    return saved_predictions


def match_columns_by_content(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify source columns by their values, to map headers that have no matching alias."""
    folder = resolve_output_folder(spark, output_dir)
    files, rows = (
        read_table(spark, data_dir, name) for name in ("raw_files", "raw_rows")
    )
    predictions = learning.predict_columns_from_content(
        files, spread(rows), read_aliases(spark, data_dir)
    )
    saved_predictions = save(predictions, f"{folder}/predictions")
    _save_and_log_score(
        learning.accuracy(saved_predictions, "known_name", "predicted_name"), folder
    )
    return saved_predictions


def predict_closures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each business's yearly risk of permanently leaving the registry."""
    folder = resolve_output_folder(spark, output_dir)
    predictions = learning.predict_closure_risk(
        read_table(spark, data_dir, "establishments")
    )
    saved_predictions = save(predictions, f"{folder}/predictions")
    _save_and_log_score(learning.area_under_roc(saved_predictions), folder)
    return saved_predictions


def cluster_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster municipalities into five economic types by their sector mix."""
    return typology.municipality_types(read_table(spark, data_dir, "establishments"))

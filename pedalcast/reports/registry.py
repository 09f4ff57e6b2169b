"""Reports on the model registry."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead, row_number

from pedalcast.schemas import MODEL_KEY


def list_versions(registry: DataFrame) -> DataFrame:
    """List all published versions, numbered per model name, with their description and MAE."""
    model_window = Window.partitionBy("model_name").orderBy("model_version")
    return registry.select(
        *MODEL_KEY,
        row_number().over(model_window).alias("position"),
        "description",
        col("metrics")["mae"].alias("mae"),
        lead("model_version").over(model_window).isNull().alias("is_latest"),
    )

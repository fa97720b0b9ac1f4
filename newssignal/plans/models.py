"""Direction models trained per symbol on the daily and morning feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newssignal.operators.models import direction_model
from newssignal.operators.outlets import daily_outlet_sentiment, hourly_outlet_sentiment
from newssignal.plans.features import daily_feature_matrix
from newssignal.plans.morning import morning_feature_table
from newssignal.session import fresh_folder, stored
from newssignal.sources.tables import Tables


def run_direction_model_daily(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                              k: int = 10, year: int = 2023) -> DataFrame:
    """Next-day direction from the top outlets' daily tone; the last 20% of each symbol's days are held out."""
    t = Tables(spark, tables_dir)
    outlet_days = stored(daily_outlet_sentiment(t.articles, t.lexicon), "outlet-days")
    matrix, names = daily_feature_matrix(outlet_days, t.bars_daily, k, year)
    path = model_path if model_path is not None else fresh_folder(spark, "daily_direction_models")
    return direction_model(stored(matrix, "feature-matrix"), names, "lead_up_down", "date", path)


def run_morning_direction_model(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                                k: int = 10, year: int = 2023) -> DataFrame:
    """Same-day direction from pooled morning tone; the last 20% of each symbol's days are held out."""
    t = Tables(spark, tables_dir)
    hours = stored(hourly_outlet_sentiment(t.articles, t.lexicon, keep_decimal=True), "outlet-hours")
    table = morning_feature_table(hours, t.bars_daily, t.bars_hourly, k, year)
    path = model_path if model_path is not None else fresh_folder(spark, "morning_direction_models")
    return direction_model(stored(table, "morning-features"), ["sentiment"], "up_down", "join_date", path)

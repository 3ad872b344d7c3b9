"""Forecasts of each store's daily sales.

A store's series holds one sum per day, so a few thousand numbers at most whatever the number of sales;
one task fits one store. The model is a level times a factor per weekday. Its settings, how many
days the level covers, whether it is their mean or median and how strongly weekdays count, are those that would have
predicted the store's last weeks best.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import cents_total

#: Days of a forecast, and of the plain forecast that repeats their mean.
HORIZON = 28
#: Earlier stretches of ``HORIZON`` days on which settings are compared.
TRIALS = 6
LEVEL_DAYS = (28, 56, 112, 224)
WEEKDAY_WEIGHTS = (0.0, 0.5, 1.0)
LEVELS: dict[str, Callable[[np.ndarray], float]] = {"mean": np.mean, "median": np.median}
#: Days from which weekday factors are learned.
WEEKDAY_DAYS = 364

Settings = tuple[int, str, float]


def predict(history: np.ndarray, settings: Settings, horizon: int = HORIZON) -> np.ndarray:
    """The ``horizon`` values after ``history`` (one value per day, the latest last); never negative."""
    days, level, weight = settings
    recent = history[-WEEKDAY_DAYS:]
    ago = np.arange(len(recent), 0, -1) % 7  # equal for equal weekdays
    typical = np.mean(recent)
    factors = np.ones(7)
    if weight and typical > 0 and len(recent) >= 28:
        capped = np.minimum(recent, np.quantile(recent, 0.98))
        factors = np.array([capped[ago == d].mean() for d in range(7)]) / max(capped.mean(), 1e-9)
        factors = 1 + weight * (factors - 1)
    ahead = -np.arange(horizon) % 7
    return np.maximum(LEVELS[level](history[-days:]) * factors[ahead], 0.0)


def best_settings(history: np.ndarray) -> Settings:
    """The settings with the smallest absolute error over the last ``TRIALS`` stretches of ``history``.

    Stretches need as many days before them again; without any, the plain mean is used.
    """
    plain = (HORIZON, "mean", 0.0)
    ends = [end for i in range(1, TRIALS + 1) if (end := len(history) - i * HORIZON) >= HORIZON]
    options = [plain, *product(LEVEL_DAYS, LEVELS, WEEKDAY_WEIGHTS)]

    def error(settings: Settings) -> float:
        return sum(np.abs(predict(history[:end], settings) - history[end : end + HORIZON]).sum() for end in ends)

    return min(options, key=error) if ends else plain


def _forecast_store(rows: pd.DataFrame) -> pd.DataFrame:
    """Forecast the test days of one store from its days before them."""
    test_begin = pd.Timestamp(rows["test_begin"].iloc[0])
    daily = pd.Series(rows["amount"].to_numpy(float), pd.to_datetime(rows["sale_date"]))
    test_days = pd.date_range(test_begin, periods=HORIZON)
    earlier = daily[daily.index < test_begin]
    if earlier.empty:
        return pd.DataFrame(columns=["store_id", "sale_date", "actual", "forecast"], dtype=object)
    history = earlier.reindex(pd.date_range(earlier.index.min(), test_begin - pd.Timedelta(days=1)), fill_value=0.0).to_numpy()
    return pd.DataFrame(
        {
            "store_id": rows["store_id"].iloc[0],
            "sale_date": test_days.date,
            "actual": daily.reindex(test_days, fill_value=0.0).to_numpy(),
            "forecast": predict(history, best_settings(history)),
        }
    )


def store_sales_forecast(fact: DataFrame) -> DataFrame:
    """Actual and forecast sales of every store on the last ``HORIZON`` days of the fact.

    Only sales before those days are used. Sales without a store are left out, as are stores whose
    first sale falls into the test days.
    """
    known = fact.filter(F.col("store_id").isNotNull() & F.col("sale_date").isNotNull())
    daily = known.groupBy("store_id", "sale_date").agg(cents_total(F.col("sale_amount")).alias("amount"))
    begin = known.agg(F.date_sub(F.max("sale_date"), HORIZON - 1).alias("test_begin"))
    return daily.join(F.broadcast(begin)).groupBy("store_id").applyInPandas(
        _forecast_store, "store_id bigint, sale_date date, actual double, forecast double"
    )

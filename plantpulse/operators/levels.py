"""Lasting changes in the level of a device's temperature."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_READINGS = 12
PERIOD_COST = 50.0
PERIODS = (
    "device_id string, period int, from_time timestamp_ntz, to_time timestamp_ntz, "
    "readings long, mean_temperature double, shift double"
)


def probe_series(probes: DataFrame) -> DataFrame:
    """One temperature per device and time: the mean of the distinct ones measured then."""
    known = probes.where(F.col("temperature").isNotNull())
    return known.groupBy("device_id", "measured_at").agg(F.expr("avg(DISTINCT CAST(temperature AS DOUBLE))").alias("temperature"))


def period_starts(values: np.ndarray, min_readings: int = MIN_READINGS, period_cost: float = PERIOD_COST) -> list[int]:
    """Where the periods of the cheapest division of ``values`` start.

    A division costs the squared differences from each period's mean plus
    ``period_cost`` per period. The best division of every beginning of the series is
    found in turn from shorter ones. A last period's start that is beaten now by a later
    one stays beaten, so it is dropped; what is left to try stays few as the series grows.
    """
    count = len(values)
    if count < 2 * min_readings:
        return [0]
    centred = values - values.mean()
    sums, squares = np.append(0.0, centred.cumsum()), np.append(0.0, (centred**2).cumsum())
    best, previous = np.full(count + 1, np.inf), np.zeros(count + 1, dtype=np.int64)
    best[0] = 0.0
    starts, until = np.array([0]), np.array([count + 1])  # candidates, and from when each is out
    for end in range(min_readings, count + 1):
        newest = end - min_readings
        if newest >= min_readings:
            starts, until = np.append(starts, newest), np.append(until, count + 1)
        costs = best[starts] + squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        chosen = costs.argmin()
        best[end], previous[end] = costs[chosen] + period_cost, starts[chosen]
        # A period that starts at ``end`` needs min_readings values before it can take over.
        until = np.where(costs > best[end] + 1e-6, np.minimum(until, end + min_readings), until)
        kept = until > end + 1
        starts, until = starts[kept], until[kept]
    found, end = [], count
    while end > 0:
        end = int(previous[end])
        found.append(end)
    return found[::-1]


def level_periods(series: DataFrame, min_readings: int = MIN_READINGS, period_cost: float = PERIOD_COST) -> DataFrame:
    """Divide each device's ``series`` (device_id, measured_at, temperature) into periods of one level.

    Returns the columns of PERIODS; ``shift`` is the change from the period before. A
    task holds one device's series at a time: one number per time of measurement,
    which for hourly probes is under 10,000 a year.
    """

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("measured_at")
        values, times = rows["temperature"].to_numpy(), rows["measured_at"].to_numpy()
        starts = np.array(period_starts(values, min_readings, period_cost))
        ends = np.append(starts[1:], len(values))
        means = np.array([values[a:b].mean() for a, b in zip(starts, ends, strict=True)])
        return pd.DataFrame({
            "device_id": rows["device_id"].iloc[0],
            "period": np.arange(1, len(starts) + 1, dtype=np.int32),
            "from_time": times[starts],
            "to_time": times[ends - 1],
            "readings": ends - starts,
            "mean_temperature": means,
            "shift": pd.array([None, *np.diff(means)], dtype="Float64"),
        })

    return series.groupBy("device_id").applyInPandas(divide, PERIODS)

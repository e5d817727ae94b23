"""Where the error rate of a host changes, as the cheapest cut of its history into segments."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.paths import host_of


def cheapest_cut(events: np.ndarray, errors: np.ndarray, penalty: float) -> list[int]:
    """Where the segments of the cheapest cut begin; the first begins at 0.

    A segment costs ``penalty`` plus its events' surprise at its own error rate. The best cut up to each entry
    follows from the best ones before. A beginning that costs more than the best cut, even without a penalty, cannot win later and is
    dropped, so a history with many changes takes time in proportion to its length.
    """
    n, e = np.concatenate([[0], np.cumsum(events)]), np.concatenate([[0], np.cumsum(errors)])

    def surprise(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return -part * np.log(np.where(part > 0, part, whole) / whole)

    best, came_from, begins = np.zeros(len(n)), np.zeros(len(n), int), np.array([0])
    for end in range(1, len(n)):
        whole, bad = n[end] - n[begins], e[end] - e[begins]
        cost = best[begins] + surprise(bad, whole) + surprise(whole - bad, whole)
        least = int(np.argmin(cost))
        best[end], came_from[end] = cost[least] + penalty, begins[least]
        begins = np.append(begins[cost <= best[end] + 1e-9], end)
    cuts = [len(n) - 1]
    while cuts[-1]:
        cuts.append(int(came_from[cuts[-1]]))
    return cuts[:0:-1]


def error_rate_changes(events: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Segments of each host's history between changes of its error rate.

    ``events`` has source, ts and level; those without a time are left out. Returns ``host, from_hour, to_hour, n_events,
    n_errors, error_rate``. Events are summed per host and clock hour before the shuffle, so a host's history has
    one row per hour, however busy it is.
    """
    if penalty < 0:
        raise ValueError("penalty must not be negative")
    hours = events.where("ts is not null").groupBy(host_of().alias("host"), F.date_trunc("HOUR", "ts").cast("timestamp_ntz").alias("hour"))
    hours = hours.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("level") == "ERROR").alias("bad"))

    def segments(history: pd.DataFrame) -> pd.DataFrame:
        history = history.sort_values("hour", ignore_index=True)
        begins = cheapest_cut(history["n"].to_numpy(), history["bad"].to_numpy(), penalty)
        number = np.searchsorted(begins, history.index, side="right")
        parts = history.groupby(number).agg(from_hour=("hour", "first"), to_hour=("hour", "last"), n_events=("n", "sum"), n_errors=("bad", "sum"))
        parts.insert(0, "host", history["host"].iloc[0])
        return parts.assign(error_rate=parts["n_errors"] / parts["n_events"])

    return hours.groupBy("host").applyInPandas(
        segments,
        "host string, from_hour timestamp_ntz, to_hour timestamp_ntz, n_events bigint, n_errors bigint, error_rate double",
    )

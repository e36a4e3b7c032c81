"""Dates on which a daily figure moved to a new level."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions.exprs import money_units

KPIS = ("sessions", "purchases", "revenue")
DIMENSIONS = ("device_category", "traffic_source", "traffic_medium")
SHORTEST = 7


def without_weekdays(values: np.ndarray, weekdays: np.ndarray) -> np.ndarray:
    """``values`` less the mean of their weekday, around the mean of all."""
    adjusted = values + values.mean()
    for day in np.unique(weekdays):
        adjusted[weekdays == day] -= values[weekdays == day].mean()
    return adjusted


def best_cuts(values: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Places at which to cut a series so that its stretches are nearest to their means.

    A cut costs three times the noise of successive values times the logarithm of the length.
    Of equally good sets of cuts, the one with fewest is taken and then the earliest.
    """
    n = len(values)
    if n < 2 * shortest:
        return []
    values = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values**2))
    price = 3 * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    nearly = 1e-9 * max(squares[-1], 1e-12)
    cost, cuts = np.full(n + 1, np.inf), [()] * (n + 1)
    cost[0] = -price
    for end in range(shortest, n + 1):
        begin = np.arange(end - shortest + 1)
        spread = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        total = cost[begin] + price + spread
        good = np.flatnonzero(total <= total.min() + nearly)
        chosen = min(good.tolist(), key=lambda b: (len(cuts[b]) + (b > 0), (*cuts[b], b)))
        cost[end] = total[chosen]
        cuts[end] = (*cuts[chosen], chosen) if chosen else ()
    return list(cuts[n])


def kpi_shifts(sessions: DataFrame) -> DataFrame:
    """Level shifts of daily sessions, purchases and revenue, overall and per device, source and medium.

    Each series has one value per date of the table and is searched by one task.
    """
    dates = sorted(r[0] for r in sessions.select("event_date").distinct().collect() if r[0])
    series = [F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("dimension_value"))]
    series += [F.struct(F.lit(c).alias("dimension"), F.col(c).alias("dimension_value")) for c in DIMENSIONS]
    daily = sessions.select("event_date", "session_start", "purchase", "revenue", F.inline(F.array(*series)))
    daily = daily.groupBy("dimension", "dimension_value", "event_date").agg(
        F.sum("session_start").alias("sessions"), F.sum("purchase").alias("purchases"), (F.sum(money_units("revenue")) / 1e6).alias("revenue")
    )
    weekdays = np.array([d.weekday() for d in dates])

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        by_date = {d if isinstance(d, dt.date) else d.date(): i for i, d in enumerate(rows["event_date"])}
        place = np.array([by_date.get(d, -1) for d in dates])
        shifts = []
        for kpi in KPIS:
            values = np.where(place >= 0, rows[kpi].to_numpy(dtype=float)[place], 0.0)
            adjusted = without_weekdays(values, weekdays)
            cuts = best_cuts(adjusted)
            for before, cut, after in zip([0, *cuts], cuts, [*cuts[1:], len(values)], strict=False):
                shifts.append((rows["dimension"].iloc[0], rows["dimension_value"].iloc[0], kpi, dates[cut], adjusted[before:cut].mean(), adjusted[cut:after].mean()))
        return pd.DataFrame(shifts, columns=["dimension", "dimension_value", "kpi", "shift_date", "level_before", "level_after"])

    schema = "dimension string, dimension_value string, kpi string, shift_date date, level_before double, level_after double"
    return daily.groupBy("dimension", "dimension_value").applyInPandas(found, schema)

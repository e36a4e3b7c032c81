"""Telling real differences between groups of sessions from chance ones."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions.exprs import money_units
from shopsight.operators.segments import USER, user_segments

MEASURES = {"product_view_rate": "views", "purchase_rate": "purchases", "revenue_per_session": "revenue"}
#: Random groups of users that are drawn together; up to about this many users are drawn one by one.
DRAWN_GROUPS = 1 << 13
DRAWS = 2000


def _bounds(rows: pd.DataFrame) -> pd.DataFrame:
    """Value, difference to all others and its bounds for one group; a row per group of users."""
    # Each user is drawn as often as in a sample of the same size: one time on average.
    draws = np.random.default_rng(1).poisson(1.0, (DRAWS, DRAWN_GROUPS)).astype(np.float32)[:, rows["drawn"]]
    found = []
    for measure, column in MEASURES.items():
        own, every = (rows[[f"{p}{column}", f"{p}rows"]].to_numpy(dtype=float) for p in ("", "all_"))
        with np.errstate(divide="ignore", invalid="ignore"):
            value, others = (x[0] / x[1] for x in (own.sum(axis=0), (every - own).sum(axis=0)))
            sampled, rest = draws @ own, draws @ (every - own)
            differences = sampled[:, 0] / sampled[:, 1] - rest[:, 0] / rest[:, 1]
        differences = differences[np.isfinite(differences)]
        known = np.isfinite(value - others) and len(differences) > 0
        low, high = np.quantile(differences, [0.025, 0.975]) if known else (None, None)
        values = [x if np.isfinite(x) else None for x in (value, others, value - others)]
        found.append((rows["breakdown"].iloc[0], rows["group_value"].iloc[0], measure, *values, low, high))
    columns = ["breakdown", "group_value", "measure", "value", "others_value", "difference", "low", "high"]
    return pd.DataFrame(found, columns=columns)


def conversion_differences(sessions: DataFrame) -> DataFrame:
    """Conversion and revenue per device and user type against all other sessions, with 95% bounds.

    The bounds are those of a bootstrap over users, each drawn with all their session rows.  Users
    are dealt into ``DRAWN_GROUPS`` random groups, which are summed up in one pass and drawn whole;
    what the draws need thus stays the same size however long the log is.
    """
    sessions = sessions.where(F.col(USER).isNotNull())
    sums = {"rows": F.count(F.lit(1)), "views": F.sum("view_item"), "purchases": F.sum("purchase"), "revenue": F.sum(money_units("revenue")) / 1e6}
    typed = sessions.join(user_segments(sessions).select(USER, "user_type"), USER)
    groups = F.array(
        *(F.struct(F.lit(c).alias("breakdown"), F.col(c).alias("group_value")) for c in ("device_category", "user_type"))
    )
    drawn = F.pmod(F.xxhash64(USER), F.lit(DRAWN_GROUPS)).cast("int").alias("drawn")
    own = typed.select("*", drawn, F.inline(groups)).groupBy("breakdown", "group_value", "drawn").agg(
        *(c.alias(n) for n, c in sums.items())
    )
    # One row per group of users for each value, also where the value has no sessions.
    every = own.groupBy("breakdown", "drawn").agg(*(F.sum(n).alias(f"all_{n}") for n in sums))
    values = own.select("breakdown", "group_value").distinct()
    names = [*sums, *(f"all_{n}" for n in sums)]
    full = values.join(every, "breakdown").unionByName(own, allowMissingColumns=True).fillna(0, names)
    full = full.groupBy("breakdown", "group_value", "drawn").agg(*(F.sum(n).alias(n) for n in names))
    schema = "breakdown string, group_value string, measure string, value double, others_value double, difference double, low double, high double"
    return full.groupBy("breakdown", "group_value").applyInPandas(_bounds, schema)

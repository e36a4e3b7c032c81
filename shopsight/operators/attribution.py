"""Crediting purchases to the actions on the way to them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.operators.joins import small_side
from shopsight.operators.sequence import with_next_event

KEY = "unique_session_id"
GOAL = "purchase"
NOT_ACTIONS = ("session_start", "first_visit")


def path_moves(events: DataFrame) -> DataFrame:
    """``a``, ``b`` and the ``moves`` from a to b on all sessions' paths; a is null at the start, b at the exit.

    A path ends with the session's first purchase.
    """
    events = events.where(F.col(KEY).isNotNull()).select(KEY, "event_timestamp", "event_name")
    action = ~F.col("event_name").isin(*NOT_ACTIONS)
    sessions = events.groupBy(KEY).agg(F.min(F.when(action, F.struct("event_timestamp", "event_name")))["event_name"].alias("b"))
    starts = sessions.groupBy("b").agg(F.count(F.lit(1)).alias("moves")).select(F.lit(None).cast("string").alias("a"), "b", "moves")
    followed = _before_purchase(events.where(action))
    moves = with_next_event(followed).where(F.col("event_name") != GOAL)
    return starts.union(
        moves.groupBy(F.col("event_name").alias("a"), F.col("next_event").alias("b")).agg(F.count(F.lit(1)).alias("moves"))
    )


def _before_purchase(actions: DataFrame) -> DataFrame:
    """Events up to their session's first purchase."""
    bought = actions.where(F.col("event_name") == GOAL).groupBy(KEY).agg(F.min("event_timestamp").alias("end"))
    now = F.struct("event_timestamp", "event_name")
    return actions.join(small_side(bought), KEY, "left").where(
        F.col("end").isNull() | (now <= F.struct("end", F.lit(GOAL)))
    ).drop("end")


def removal_effects(moves: list[tuple[str | None, str | None, int]]) -> dict[str, float | None]:
    """The part of all purchases that would be lost if every move to an action led to the exit.

    ``moves`` are those of :func:`path_moves`.  With the moves as an absorbing Markov chain, a
    purchase is lost if its walk visits the action: the chance to get there times the chance to
    purchase from there.
    """
    names = sorted({x for a, b, _ in moves for x in (a, b) if x not in (None, GOAL)})
    at = {name: i + 1 for i, name in enumerate(names)}
    counts, goal = np.zeros((len(names) + 1,) * 2), np.zeros(len(names) + 1)
    total = np.zeros(len(names) + 1)
    for a, b, n in moves:
        i = at.get(a, 0)
        total[i] += n
        if b == GOAL:
            goal[i] += n
        elif b is not None:
            counts[i, at[b]] += n
    total = np.maximum(total, 1)
    visits = np.linalg.inv(np.eye(len(total)) - counts / total[:, None])
    reached = visits @ (goal / total)
    lost = visits[0] / np.diag(visits) * reached
    return {name: float(lost[i] / reached[0]) if reached[0] > 0 else None for name, i in at.items()}


def purchase_step_credit(events: DataFrame) -> DataFrame:
    """Every action with its sessions, removal effect and share of the sessions with a purchase.

    Moves are counted by pair of event names; only these counts, as many as the tracked names
    allow, reach the driver.
    """
    spark = events.sparkSession
    actions = events.where(F.col(KEY).isNotNull() & ~F.col("event_name").isin(*NOT_ACTIONS)).select(KEY, "event_timestamp", "event_name")
    on_path = _before_purchase(actions).select(KEY, "event_name").distinct().groupBy("event_name").agg(F.count(F.lit(1)).alias("sessions"))
    moves = [tuple(r) for r in path_moves(events).collect()]
    effects = removal_effects(moves)
    purchases, total = sum(n for _, b, n in moves if b == GOAL), sum(e or 0.0 for e in effects.values())
    rows = [(name, e, purchases * e / total if e is not None and total else None) for name, e in effects.items()]
    credit = spark.createDataFrame(rows, "event_name string, removal_effect double, credited_purchases double")
    return on_path.where(F.col("event_name") != GOAL).join(F.broadcast(credit), "event_name").select(
        "event_name", "sessions", "removal_effect", "credited_purchases"
    )

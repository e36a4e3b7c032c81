"""Erasing people from the stored tables, under every browser id they used."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.operators.joins import small_side
from shopsight.operators.sessions import session_table
from shopsight.operators.users import USER, identity_components
from shopsight.plans.common import EVENTS_TABLE, INTRADAY_TABLE
from shopsight.plans.pipelines import merge_logs
from shopsight.runtime import checkpoint_dir


def linked_ids(links: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All browser ids and all signed-in ids of the people behind some signed-in ids.

    ``links`` holds rows with ``user_pseudo_id`` and ``user_id``; ``requests`` has ``user_id``.  Two ids
    belong together if a row holds both, or over any number of such rows.
    """
    checkpoint_dir(links.sparkSession)
    links = links.where(F.col(USER).isNotNull() & F.col("user_id").isNotNull()).select(USER, "user_id").distinct().checkpoint()
    people = identity_components(links, links).select(USER, "person_id").checkpoint()
    asked = links.join(requests, "user_id", "left_semi").join(people, USER).select("person_id").distinct()
    browsers = people.join(asked, "person_id", "left_semi").select(USER).checkpoint()
    signed_in = links.join(browsers, USER, "left_semi").select("user_id").union(requests.select("user_id")).distinct().checkpoint()
    return browsers, signed_in


def erase_people(tables: Mapping[str, DataFrame], days: Mapping[str, Column], requests: DataFrame, path: str) -> DataFrame:
    """Store ``tables`` under the new folder ``path`` without the people behind ``requests``.

    The tables are the two event logs and any others with ``user_pseudo_id`` and ``user_id``; ``days``
    gives the day of a table's rows.  The session table of what is left is stored with them.  Returns
    ``table_name``, ``day``, ``erased_rows`` and ``kept_rows`` of the days that lost rows.  Fails if a stored
    table still holds an erased id.  Removing older copies is left to whoever owns their storage.
    """
    pairs = reduce(DataFrame.union, (t.select(USER, "user_id") for t in tables.values()))
    browsers, signed_in = map(small_side, linked_ids(pairs, requests))
    spark, counts, stored = requests.sparkSession, [], {}
    for name, table in tables.items():
        kept = table.join(browsers, USER, "left_anti").join(signed_in, "user_id", "left_anti").select(*table.columns)
        kept.write.mode("errorifexists").parquet(f"{path}/{name}")
        stored[name] = spark.read.schema(table.schema).parquet(f"{path}/{name}")
        for ids, column in ((browsers, USER), (signed_in, "user_id")):
            if not stored[name].join(ids, column, "left_semi").isEmpty():
                raise RuntimeError(f"{path}/{name} still holds an erased {column}")
        for rows, sign in ((table, 1), (stored[name], 0)):
            counts.append(rows.groupBy(days[name].alias("day")).agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "day", "n", F.lit(sign).alias("before")))
    session_table(merge_logs(stored[EVENTS_TABLE], stored[INTRADAY_TABLE])).write.mode("errorifexists").parquet(f"{path}/sessions")
    before, kept = (F.sum(F.when(F.col("before") == k, F.col("n")).otherwise(0)) for k in (1, 0))
    found = reduce(DataFrame.union, counts).groupBy("table_name", "day").agg((before - kept).alias("erased_rows"), kept.alias("kept_rows"))
    return found.where("erased_rows > 0")

"""Routes that many users take through the site, detours allowed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake.operators import lake as lake_steps
from loglake.plans import inputs
from loglake.session import run_folder

#: Positions of a session that one row describes.
BLOCK = 256
SESSION = ["user", "session_no"]


def visited_places(lake: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Each timed record's ``url`` and its position ``at`` in its session, from 1, in the
    order of time, record id and url.

    Positions are the records of earlier seconds plus the place within the second, so no
    window holds more than the seconds of a session or the records of a second."""
    rows = lake_steps.sessionised(lake, gap_minutes)
    # A missing user is one of its own; the prefix keeps it apart from an empty name.
    user = F.coalesce(F.concat(F.lit("u"), "user_id"), F.lit("")).alias("user")
    rows = rows.select(user, "session_no", "t", "record_id", "url")
    earlier = Window.partitionBy(*SESSION).orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    seconds = rows.groupBy(*SESSION, "t").agg(F.count("*").alias("n"))
    seconds = seconds.select(*SESSION, "t", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy(*SESSION, "t").orderBy("record_id", "url"))
    rows = rows.withColumn("place", place).join(seconds, [*SESSION, "t"])
    return rows.select(*SESSION, "url", (F.col("before") + F.col("place")).alias("at"))


def next_visits(places: DataFrame) -> DataFrame:
    """For each ``block`` of a session and each url of that session: the positions ``here``
    of the url in the block, and the first one ``later``."""
    places = places.withColumn("block", F.floor(F.col("at") / BLOCK))
    here = places.groupBy(*SESSION, "block", "url").agg(F.array_sort(F.collect_list("at")).alias("here"))
    # Records are numbered from 1 and matching starts at 0, so block 0 is always needed.
    blocks = places.groupBy(*SESSION).agg(F.max("block").alias("last"))
    blocks = blocks.select(*SESSION, F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("block"))
    every = places.select(*SESSION, "url").distinct().join(blocks, SESSION)
    after = Window.partitionBy(*SESSION, "url").orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    return every.join(here, [*SESSION, "block", "url"], "left").withColumn("later", F.min(F.get("here", F.lit(0))).over(after))


def frequent_sequences(places: DataFrame, min_share: float, work_path: str) -> DataFrame:
    """Sequences of two or more urls that at least two sessions and ``min_share`` of all
    sessions contain, other records between them allowed.

    ``places`` are rows of :func:`visited_places`.  Sequences grow by one url at a time.  A
    session remembers for each frequent sequence only where its earliest match ends: what
    can follow any match can follow that one.  Each length is written below ``work_path``, a
    new folder, so a lost executor costs the current length only."""
    spark = places.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work_path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work_path}/{name}")

    places = kept(places, "places")
    sessions = places.select(*SESSION).distinct()
    n_all = sessions.count()
    # The quotient decides, as it is what the report shows.
    least = max(2, math.floor(min_share * n_all))
    while least / max(n_all, 1) < min_share:
        least += 1
    usual = places.select(*SESSION, "url").distinct().groupBy("url").count().where(F.col("count") >= least)
    follow = kept(next_visits(places.join(usual.select("url"), "url", "left_semi")), "next_visits")
    matches = sessions.select(*SESSION, F.array().cast("array<string>").alias("steps"), F.lit(0).cast("long").alias("at"))
    found, length = None, 0
    while True:
        length += 1
        at = F.coalesce(F.get(F.filter("here", lambda p: p > F.col("at")), F.lit(0)), F.col("later"))
        grown = matches.withColumn("block", F.floor(F.col("at") / BLOCK)).join(follow, [*SESSION, "block"])
        grown = grown.select(*SESSION, F.array_append("steps", F.col("url")).alias("steps"), at.alias("at")).where("at IS NOT NULL")
        counts = kept(grown.groupBy("steps").agg(F.count("*").alias("n_sessions")).where(F.col("n_sessions") >= least), f"found_{length}")
        if length > 1:
            found = counts if found is None else found.union(counts)
        if counts.isEmpty():
            break
        matches = kept(grown.join(counts.select("steps"), "steps", "left_semi"), f"matches_{length}")
    found = counts if found is None else found
    return found.select(
        F.array_join("steps", " > ").alias("path_sequence"), F.size("steps").alias("n_steps"), "n_sessions",
        (F.col("n_sessions") / F.lit(max(n_all, 1))).alias("share"),
    )


def frequent_path_sequences(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """The routes that recur across the sessions of the lake."""
    places = visited_places(inputs.table(spark, root, "lake_rows"))
    return frequent_sequences(places, min_share, run_folder(spark, "frequent_path_sequences"))

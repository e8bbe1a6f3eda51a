"""Group users that share sessions, through chains of any length.

A session that many users share adds one link for each of them, to its least user, and
never a pair for every two.  The links are then contracted: large-star and small-star
steps move every user's links towards the least user of its group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.operators.users import written_once


def least_reachable(links: DataFrame, max_steps: int = 60) -> DataFrame:
    """For every id in ``links`` (columns id and other), the least id it can reach.

    Returns id and least, without the ids that are the least themselves.  Each step
    ends in a written table, and the steps stop when one changes nothing.
    """
    edges = links.where("id <> other").select(F.greatest("id", "other").alias("id"), F.least("id", "other").alias("other"))
    edges = written_once(edges.distinct())
    mark = (F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "other")))
    seen = edges.agg(*mark).first()
    for _ in range(max_steps):
        # Large star: greater neighbours go to the least one around.
        around = edges.unionByName(edges.select(F.col("other").alias("id"), F.col("id").alias("other")))
        centre = around.groupBy("id").agg(F.least(F.min("other"), F.first("id")).alias("least"))
        moved = around.join(centre, "id").where("other > id").select(F.col("other").alias("id"), F.col("least").alias("other"))
        moved = moved.distinct()
        # Small star: the id itself and its smaller neighbours go to the least of these.
        centre = moved.groupBy("id").agg(F.min("other").alias("least"))
        smaller = moved.join(centre, "id").where("other <> least").select(F.col("other").alias("id"), F.col("least").alias("other"))
        edges = written_once(smaller.unionByName(centre.withColumnRenamed("least", "other")).distinct())
        now = edges.agg(*mark).first()
        if now == seen:
            return edges.withColumnRenamed("other", "least")
        seen = now
    raise RuntimeError(f"groups did not settle in {max_steps} steps")


def linked_users(rows: DataFrame) -> DataFrame:
    """Each user's group: all users it is linked with by shared sessions.

    ``rows`` has userId and sessionId.  Rows without a user are left out, and those
    without a session link nobody.  Returns userId, groupId (the group's least userId),
    and how many users and distinct sessions the group has.
    """
    pairs = written_once(rows.where("userId IS NOT NULL").select("userId", "sessionId").distinct())
    met = pairs.where("sessionId IS NOT NULL")
    hosts = met.groupBy("sessionId").agg(F.min("userId").alias("host"))
    links = met.join(hosts, "sessionId").select(F.col("userId").alias("id"), F.col("host").alias("other"))
    groups = least_reachable(links).withColumnRenamed("id", "userId")
    placed = pairs.select("userId").distinct().join(groups, "userId", "left")
    placed = written_once(placed.select("userId", F.coalesce("least", "userId").alias("groupId")))

    # All users of a session are in one group, so its least user tells where it counts.
    per_host = hosts.groupBy(F.col("host").alias("userId")).agg(F.count(F.lit(1)).alias("hosted"))
    sizes = placed.join(per_host, "userId", "left").groupBy("groupId").agg(
        F.count(F.lit(1)).alias("users"), F.coalesce(F.sum("hosted"), F.lit(0)).alias("sessions")
    )
    return placed.join(sizes, "groupId").select("userId", "groupId", "users", "sessions")

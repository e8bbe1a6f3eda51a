"""Mix sources to target shares by a min-cost flow over membership patterns.

A document may belong to several sources.  Documents with the same set of
sources form a *pattern*; only the patterns' total sizes matter for deciding
which source draws how much from where, so the flow problem has one node per
pattern and one per source, however many documents there are.  A pattern
offers its size once for free, again at cost 1 and again at cost 2, so that
text is repeated only where a source cannot meet its quota otherwise.  The
flow of a pattern is then filled with documents in a seeded random order.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sessionflow.llm.common import read_documents, saved

WORDS = r"[^\x20\x09-\x0D]+"
SLICES = 4096
# Rows up to which a table made by the driver is sent to all tasks; a larger one is joined by a shuffle.
BROADCAST_ROWS = 100_000


def capped_targets(sizes: dict, weights: dict, total: float, most: int) -> dict:
    """Share ``total`` by weight; no source gets over ``most`` times its size.

    What a capped source leaves is shared again among the others.
    """
    targets, open_ = dict.fromkeys(sizes, 0.0), {s for s in sizes if sizes[s] > 0 and weights[s] > 0}
    left = float(total)
    while open_:
        weight = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / weight > most * sizes[s]}
        if not full:
            return targets | {s: left * weights[s] / weight for s in open_}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def cheapest_flow(supply: dict, quotas: dict, most: int) -> dict:
    """Units of each pattern (a tuple of sources) used by the cheapest full flow.

    The k-th use of a pattern's units costs k - 1.  Shortest augmenting paths
    run from the sources that lack text, through sources that could swap one
    pattern for another, to the pattern whose next use is cheapest.
    """
    used, flow = dict.fromkeys(supply, 0), {}
    members = {s: [p for p in supply if s in p] for s in quotas}
    for level in range(1, most + 1):
        for source in quotas:
            need = quotas[source] - sum(flow.get((p, source), 0) for p in members[source])
            while need > 0:
                came, queue, end = {source: None}, deque([source]), None
                while queue and end is None:
                    at = queue.popleft()
                    for p in members[at]:
                        if used[p] < level * supply[p]:
                            end = (at, p)
                            break
                        for other in p:
                            if other in quotas and other not in came and flow.get((p, other), 0) > 0:
                                came[other] = (at, p)
                                queue.append(other)
                if end is None:
                    break
                at, pattern = end
                path, room = [], min(need, level * supply[pattern] - used[pattern])
                while came[at] is not None:
                    before, p = came[at]
                    path.append((before, at, p))
                    room = min(room, flow[p, at])
                    at = before
                used[pattern] += room
                flow[pattern, end[0]] = flow.get((pattern, end[0]), 0) + room
                for taker, giver, p in path:
                    flow[p, giver] -= room
                    flow[p, taker] = flow.get((p, taker), 0) + room
                need -= room
    return used


def _small_table(spark: SparkSession, rows: list[tuple], columns: str) -> DataFrame:
    """Rows that the driver holds, for a join that leaves large sources where they are."""
    table = spark.createDataFrame(rows, columns)
    return F.broadcast(table) if len(rows) <= BROADCAST_ROWS else table


def mix_sources(
    documents: DataFrame,
    weights: dict[str | None, float],
    share: float = 1.0,
    most: int = 3,
    seed: int = 7,
    passes: int = 4,
) -> tuple[DataFrame, dict, dict]:
    """Choose how often each document enters the mix.

    Takes doc_id, sources (array of source names, null for unnamed) and size.
    The sources named in ``weights`` share ``share`` of all sizes by weight, at
    most ``most`` times their own size each.  Returns doc_id, sources, size and
    taken (size times the number of copies), then sizes and targets by source.
    Sources left out of ``weights``, and documents of size 0, contribute nothing.
    The driver holds one number per distinct pattern.

    Documents are drawn whole.  Each pass draws from those not yet chosen that
    still fit into the gap, up to the last of 4096 hash slices that fits whole,
    so the gap soon falls below the size of a small document.
    """
    named = F.array_sort(F.array_distinct(F.transform("sources", lambda s: F.struct(s.isNull().alias("none"), s.alias("name")))))
    rows = documents.select("doc_id", F.coalesce("size", F.lit(0)).cast("long").alias("size"), named.alias("pattern"))
    rows = rows.withColumn("pattern", F.transform("pattern", lambda s: s["name"]))
    rows = saved(rows.withColumn("key", F.xxhash64(F.to_json(F.struct("pattern"), {"ignoreNullFields": "false"}))))
    patterns = rows.groupBy("key", "pattern").agg(F.sum("size").alias("size")).collect()

    supply = {tuple(r.pattern or ()): r.size for r in patterns}
    sizes = {s: sum(n for p, n in supply.items() if s in p) for s in weights}
    total = share * sum(supply.values())
    targets = capped_targets(sizes, weights, total, most)
    used = cheapest_flow(supply, {s: round(t) for s, t in targets.items()}, most)

    spark = documents.sparkSession
    plan = []
    for r in patterns:
        whole, rest = divmod(used[tuple(r.pattern or ())], r.size) if r.size else (0, 0)
        plan.append((r.key, whole, rest))
    plan = _small_table(spark, plan, "key long, copies long, gap long")
    rows = rows.join(plan, "key").withColumn("extra", F.lit(0).cast("long"))
    for k in range(passes):
        fits = (F.col("extra") == 0) & (F.col("size") > 0) & (F.col("size") <= F.col("gap"))
        slot = F.pmod(F.xxhash64("doc_id", F.lit(seed), F.lit(k)), F.lit(SLICES))
        rows = rows.withColumn("slot", F.when(fits, slot))
        slices = rows.where("slot is not null").groupBy("key", "slot", "gap").agg(F.sum("size").alias("held"))
        running = F.sum("held").over(Window.partitionBy("key").orderBy("slot"))
        cuts = slices.withColumn("running", running).where("running <= gap").groupBy("key")
        cuts = cuts.agg(F.max("slot").alias("cut"), F.max("running").alias("filled")).collect()
        cuts = _small_table(spark, [tuple(c) for c in cuts], "key long, cut long, filled long")
        rows = rows.join(cuts, "key", "left")
        rows = rows.withColumn("extra", F.when(F.col("slot") <= F.col("cut"), F.col("size")).otherwise(F.col("extra")))
        rows = rows.withColumn("gap", F.col("gap") - F.coalesce("filled", F.lit(0))).drop("slot", "cut", "filled")
    taken = F.col("copies") * F.col("size") + F.col("extra")
    return rows.select("doc_id", F.col("pattern").alias("sources"), "size", taken.alias("taken")), sizes, targets


def rotating_weights(sources: list[str | None]) -> dict[str | None, float]:
    """Weights 1, 2, 3, repeating, over the names in code-point order, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: 1.0 + k % 3 for k, s in enumerate(ordered)}


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all stored documents, counted in words, to rotating source weights.

    Returns doc_id, size, source_size, target (both of its source) and taken.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0))
    sized = read_documents(spark, folder).select("doc_id", "source", size.alias("size"))
    sized = saved(sized.select("doc_id", F.array("source").alias("sources"), "size"))
    names = [r[0] for r in sized.select(F.col("sources")[0]).distinct().collect()]
    mixed, sizes, targets = mix_sources(sized, rotating_weights(names))
    by_source = _small_table(
        spark, [(s, sizes[s], targets[s]) for s in sizes], "source string, source_size long, target double"
    )
    joined = mixed.join(by_source, F.col("sources")[0].eqNullSafe(F.col("source")))
    return joined.select("doc_id", "size", "source_size", "target", "taken")

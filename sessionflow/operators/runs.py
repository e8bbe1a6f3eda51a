"""Runs of one activity type inside each session, without per-session windows.

Cutting a session's ordered items into maximal runs of equal type is a
gaps-and-islands problem.  The textbook form -- ``lag`` over
``Window.partitionBy(session)`` -- sends every item of a session to one task,
and one monitor session can hold a tenth of all rows.  This operator instead:

1. range-partitions the items on (key, order...) so a hot key is split over
   many ordered partitions, and sorts within each partition;
2. sweeps each sorted partition once (vectorised over Arrow batches),
   emitting *fragments*: maximal stretches of one (key, type) inside the
   partition, with the local neighbour information each fragment needs;
3. stitches partition edges: only a partition's first and last fragment can
   touch another partition, so a table of at most 2 x partitions rows decides
   which first fragments continue the previous partition's run and what the
   runs crossing an edge add up to.  That table's size is bounded by the
   partition count (never by the data), so it is broadcast;
4. joins the fixes back and keeps one row per run.

The fragments are written once (a reliable checkpoint in the shared folder
named by ``spark.checkpoint.dir``) because both the edge table and the final
join read them; the sweep therefore runs eagerly when the operator is called.

Exact duplicates (same key and full order key, i.e. redelivered copies) are
adjacent after the sort and land in the same partition, so the sweep skips
them for free.

Per run the result holds: the key, the type, the first item's start, the
interval end (the next run's start within the key, or for the key's last run
the end of its last item), the run's own last end, the item count, the
previous run's type in the key, carried columns of the first item, and
``run_pos``, a position that orders runs within a key.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionflow.settings import ensure_checkpoint_dir

# Positions are pid * _POS_STRIDE + fragment index within the partition.
_POS_STRIDE = 1 << 40

# Functions of this module run inside Python workers; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _null_safe_eq(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a_na = pd.isna(a)
    b_na = pd.isna(b)
    with np.errstate(invalid="ignore"):
        eq = np.asarray(a == b, dtype=bool)
    return np.where(a_na | b_na, a_na & b_na, eq)


def _integers(values: Sequence) -> pd.arrays.IntegerArray:
    """64-bit integers with gaps; pandas would round large ones on their way through floats."""
    missing = np.array([pd.isna(v) for v in values], dtype=bool)
    return pd.arrays.IntegerArray(
        np.array([0 if m else int(v) for v, m in zip(values, missing)], dtype=np.int64), missing
    )


def _fragment_schema(carry_fields: list[T.StructField], key_type, type_type) -> T.StructType:
    return T.StructType(
        [
            T.StructField("_pid", T.IntegerType()),
            T.StructField("_fidx", T.LongType()),
            T.StructField("_k", key_type),
            T.StructField("_t", type_type),
            T.StructField("_first_s", T.LongType()),
            T.StructField("_last_e", T.LongType()),
            T.StructField("_n", T.LongType()),
            T.StructField("_next_s", T.LongType()),
            T.StructField("_next_same", T.BooleanType()),
            T.StructField("_prev_t", type_type),
            T.StructField("_has_prev", T.BooleanType()),
            T.StructField("_is_first", T.BooleanType()),
            T.StructField("_is_last", T.BooleanType()),
        ]
        + carry_fields
    )


def _make_sweep(order_names: list[str], carry_names: list[str]):
    """Builds the per-partition sweep used with ``mapInArrow``.

    State carried across the Arrow batches of one partition: the last kept row
    (for copy detection and run breaks) and the fragment still growing.
    Values stay in Arrow columns throughout; turning them into Python objects
    would cost more than the sweep itself.
    """
    own = ["_first_s", "_last_e", "_n", "_next_s", "_next_same", "_prev_t", "_has_prev", "_is_first", "_is_last"]
    out_names = ["_pid", "_fidx", "_k", "_t", *own, *carry_names]

    def repeats(column: pa.Array) -> np.ndarray:
        """Which values, from the second on, equal the one before; nulls equal each other."""
        after, before = column[1:], column[:-1]
        neither = pc.and_(pc.is_null(after, nan_is_null=True), pc.is_null(before, nan_is_null=True))
        return pc.or_(pc.fill_null(pc.equal(after, before), False), neither).to_numpy(zero_copy_only=False)

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_row = None  # the last kept row
        growing = None  # one-row table: the fragment still growing
        fidx = 0

        def emit(frags: pa.Table, next_s: pa.Array, next_same: np.ndarray, final: bool) -> Iterator[pa.RecordBatch]:
            nonlocal fidx
            m = frags.num_rows
            index = np.arange(fidx, fidx + m, dtype=np.int64)
            fidx += m
            columns = {name: frags[name] for name in frags.column_names} | {
                "_fidx": pa.array(index),
                "_next_s": next_s,
                "_next_same": pa.array(next_same),
                "_is_first": pa.array(index == 0),
                "_is_last": pa.array(np.full(m, final)),
            }
            yield from pa.table({name: columns[name] for name in out_names}).combine_chunks().to_batches()

        for batch in batches:
            if batch.num_rows == 0:
                continue
            # The last kept row goes first, so that every new row has the one before it.
            held = 0 if last_row is None else 1
            rows = pa.Table.from_batches([last_row, batch] if held else [batch]).combine_chunks()
            column = {name: rows[name].combine_chunks() for name in ["_k", *order_names]}

            # Exact copies (same key and full order) follow each other: skip them.
            same_key = np.append(False, repeats(column["_k"]))
            copy = same_key.copy()
            for name in order_names:
                copy[1:] &= repeats(column[name])
            if copy.any():
                rows = rows.filter(pa.array(~copy)).combine_chunks()
                same_key = same_key[~copy]
            last_row = rows.slice(rows.num_rows - 1).to_batches()[0]

            types = rows["_t"].combine_chunks()
            starts = ~(same_key & np.append(False, repeats(types)))
            starts[:held] = False
            heads = np.flatnonzero(starts)
            if growing is not None:
                # Rows before the first head go on with the growing fragment.
                more = int(heads[0] if len(heads) else rows.num_rows) - held
                if more:
                    n = pa.array([growing["_n"][0].as_py() + more], pa.int64())
                    growing = growing.set_column(growing.column_names.index("_n"), "_n", n)
                    growing = growing.set_column(
                        growing.column_names.index("_last_e"), "_last_e", rows["_e"].slice(held + more - 1, 1)
                    )
            if not len(heads):
                continue
            ends = np.append(heads[1:], rows.num_rows)
            # A fragment's predecessor is the row before its head, if of the same key.
            preceding = pa.array(heads - 1, mask=~same_key[heads])
            first = rows.take(pa.array(heads))
            frags = pa.table(
                {
                    "_pid": first["_pid"],
                    "_k": first["_k"],
                    "_t": first["_t"],
                    "_first_s": first["_s"],
                    "_last_e": rows["_e"].take(pa.array(ends - 1)),
                    "_n": pa.array(ends - heads, pa.int64()),
                    "_prev_t": types.take(preceding),
                    "_has_prev": pa.array(same_key[heads]),
                    **{c: first[c] for c in carry_names},
                }
            )
            if growing is not None:
                frags = pa.concat_tables([growing, frags])
            done = frags.num_rows - 1
            growing = frags.slice(done)
            if done:
                same_next = frags["_has_prev"].slice(1).to_numpy()
                next_s = pc.if_else(pa.array(same_next), frags["_first_s"].slice(1).combine_chunks(), pa.scalar(None, pa.int64()))
                yield from emit(frags.slice(0, done), next_s, same_next, final=False)
        if growing is not None:
            yield from emit(growing, pa.nulls(1, pa.int64()), np.array([False]), final=True)

    return sweep


def _make_stitch():
    """Builds the edge stitch, run over the <= 2 x partitions edge fragments."""

    def stitch(edges: pd.DataFrame) -> pd.DataFrame:
        edges = edges.sort_values(["_pid", "_fidx"]).reset_index(drop=True)
        fixes: dict[tuple[int, int], dict] = {}

        def fix(pid, fidx) -> dict:
            return fixes.setdefault((int(pid), int(fidx)), {"_pid": int(pid), "_fidx": int(fidx)})

        def same(a, b) -> bool:
            return bool(_null_safe_eq(np.array([a], dtype=object), np.array([b], dtype=object))[0])

        def finalize(run: dict, end) -> None:
            f = fix(*run["root"])
            f["_end_fix"] = end
            f["_n_fix"] = run["n"]
            f["_run_end_fix"] = run["last_e"]

        open_run = None
        for _, part in edges.groupby("_pid", sort=True):
            first = part[part["_is_first"]].iloc[0]
            last = part[part["_is_last"]].iloc[0]
            single = int(first["_fidx"]) == int(last["_fidx"])
            f_fix = fix(first["_pid"], first["_fidx"])
            if (
                open_run is not None
                and same(open_run["k"], first["_k"])
                and same(open_run["t"], first["_t"])
            ):
                f_fix["_cont"] = True
                open_run["n"] += int(first["_n"])
                open_run["last_e"] = first["_last_e"]
                if single:
                    continue
                end = first["_next_s"] if bool(first["_next_same"]) else open_run["last_e"]
                finalize(open_run, end)
            else:
                f_fix["_cont"] = False
                if open_run is not None:
                    if same(open_run["k"], first["_k"]):
                        finalize(open_run, first["_first_s"])
                        f_fix["_prev_t_edge"] = open_run["t"]
                        f_fix["_has_prev_edge"] = True
                    else:
                        finalize(open_run, open_run["last_e"])
            open_run = {
                "root": (last["_pid"], last["_fidx"]),
                "k": last["_k"],
                "t": last["_t"],
                "n": int(last["_n"]),
                "last_e": last["_last_e"],
            }
        if open_run is not None:
            finalize(open_run, open_run["last_e"])
        out = pd.DataFrame(list(fixes.values()), dtype=object)
        for c, dtype in [
            ("_cont", "boolean"),
            ("_prev_t_edge", object),
            ("_has_prev_edge", "boolean"),
            ("_end_fix", "Int64"),
            ("_n_fix", "Int64"),
            ("_run_end_fix", "Int64"),
        ]:
            if c not in out.columns:
                out[c] = None
            out[c] = _integers(out[c].tolist()) if dtype == "Int64" else out[c].astype(dtype)
        out = out.astype({"_pid": np.int32, "_fidx": np.int64})
        return out[
            [
                "_pid",
                "_fidx",
                "_cont",
                "_prev_t_edge",
                "_has_prev_edge",
                "_end_fix",
                "_n_fix",
                "_run_end_fix",
            ]
        ]

    return stitch


def coalesce_runs(
    items: DataFrame,
    key: str,
    order: Sequence[str],
    type_col: str,
    start_col: str,
    end_col: str,
    carry: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """One row per maximal run of equal ``type_col`` within each ``key``.

    Items are ordered by ``order`` inside a key; the order must be total up
    to exact copies.  Columns out: ``key``, ``type_col``, ``startTime``
    (first item's start), ``endTime`` (next run's start in the key, else the
    end of the key's last item), ``runEnd`` (the run's last item's end),
    ``items`` (distinct items in the run), ``prevType`` (previous run's type
    in the key, null for the first), ``run_pos`` and the ``carry`` columns.
    """
    spark = items.sparkSession
    order = list(order)
    carry = list(carry)
    order_names = [f"_o{i}" for i in range(len(order))]
    # A carried column that is part of the order is not sent twice.
    carry_names = [order_names[order.index(c)] if c in order else f"_c{i}" for i, c in enumerate(carry)]
    narrow = items.select(
        F.col(key).alias("_k"),
        *[F.col(c).alias(n) for c, n in zip(order, order_names)],
        F.col(type_col).alias("_t"),
        F.col(start_col).cast("long").alias("_s"),
        F.col(end_col).cast("long").alias("_e"),
        *[F.col(c).alias(n) for c, n in zip(carry, carry_names) if c not in order],
    )
    sort_cols = ["_k", *order_names]
    by_range = (
        narrow.repartitionByRange(*sort_cols)
        if partitions is None
        else narrow.repartitionByRange(partitions, *sort_cols)
    )
    ranged = (
        by_range
        .sortWithinPartitions(*sort_cols)
        .withColumn("_pid", F.spark_partition_id())
    )
    schema = narrow.schema
    carry_fields = [
        T.StructField(n, schema[n].dataType, True) for n in carry_names
    ]
    frag_schema = _fragment_schema(carry_fields, schema["_k"].dataType, schema["_t"].dataType)
    # The fragments feed both the edge table and the final join: write them
    # once to the shared checkpoint folder (this also cuts the lineage).
    ensure_checkpoint_dir(spark)
    frags = ranged.mapInArrow(_make_sweep(order_names, carry_names), frag_schema).checkpoint(
        eager=True
    )

    fix_schema = T.StructType(
        [
            T.StructField("_pid", T.IntegerType()),
            T.StructField("_fidx", T.LongType()),
            T.StructField("_cont", T.BooleanType()),
            T.StructField("_prev_t_edge", schema["_t"].dataType),
            T.StructField("_has_prev_edge", T.BooleanType()),
            T.StructField("_end_fix", T.LongType()),
            T.StructField("_n_fix", T.LongType()),
            T.StructField("_run_end_fix", T.LongType()),
        ]
    )
    edges = frags.where(F.col("_is_first") | F.col("_is_last")).select(
        "_pid", "_fidx", "_k", "_t", "_first_s", "_last_e", "_n",
        F.coalesce("_next_s", F.lit(0)).alias("_next_s"), "_next_same", "_is_first", "_is_last",
    )
    # One group holding at most 2 rows per range partition.
    fixes = edges.groupBy(F.lit(0).alias("_one")).applyInPandas(_make_stitch(), fix_schema)

    joined = frags.join(F.broadcast(fixes), ["_pid", "_fidx"], "left")
    runs = joined.where(~F.coalesce(F.col("_cont"), F.lit(False)))
    local_end = F.when(F.col("_next_same"), F.col("_next_s")).otherwise(F.col("_last_e"))
    return runs.select(
        F.col("_k").alias(key),
        F.col("_t").alias(type_col),
        F.col("_first_s").alias("startTime"),
        F.coalesce(F.col("_end_fix"), local_end).alias("endTime"),
        F.coalesce(F.col("_run_end_fix"), F.col("_last_e")).alias("runEnd"),
        F.coalesce(F.col("_n_fix"), F.col("_n")).alias("items"),
        F.when(F.col("_is_first"), F.col("_prev_t_edge"))
        .otherwise(F.col("_prev_t"))
        .alias("prevType"),
        (F.col("_pid").cast("long") * F.lit(_POS_STRIDE) + F.col("_fidx")).alias("run_pos"),
        *[F.col(n).alias(c) for c, n in zip(carry, carry_names)],
    )


def with_next_run(runs: DataFrame, key: str, type_col: str) -> DataFrame:
    """Add ``run``, each run's number within its key from 1, and ``nextType``.

    Takes the result of :func:`coalesce_runs`.  A key's runs lie in ordered ranges;
    each range is numbered by itself and shifted by what the ranges before it hold, so
    the runs of a hot key stay spread out.
    """
    runs = runs.withColumn("_range", F.shiftright("run_pos", _POS_STRIDE.bit_length() - 1))
    inside = Window.partitionBy(key, "_range").orderBy("run_pos")
    numbered = runs.withColumns({"run": F.row_number().over(inside), "nextType": F.lead(type_col).over(inside)})

    # One row per key and range.
    ranges = runs.groupBy(F.col(key).alias("_key"), F.col("_range").alias("_at")).agg(
        F.count(F.lit(1)).alias("_held"), F.min_by(type_col, "run_pos").alias("_opens")
    )
    order = Window.partitionBy("_key").orderBy("_at")
    before = F.sum("_held").over(order.rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select("_key", "_at", F.coalesce(before, F.lit(0)).alias("_before"), F.lead("_opens").over(order).alias("_following"))
    joined = numbered.join(ranges, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_range") == F.col("_at")))
    return joined.select(
        *[c for c in runs.columns if c != "_range"],
        (F.col("_before") + F.col("run")).alias("run"),
        F.coalesce("nextType", "_following").alias("nextType"),
    )

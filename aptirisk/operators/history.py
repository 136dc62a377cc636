"""Per-person history: values from the previous sitting and person profiles.

A person's sittings form an irregular monthly series. The previous-row values
(lags) and the profile aggregates are computed without ever putting one person
into one task: one person (the placeholder id of a legacy import) may hold a
large share of all rows, and a plain ``Window.partitionBy(person)`` would give
that share to a single task.

Instead each person's rows are cut into ordered segments by
``(person, test date, leading characters of the sitting id)``. Segment order is
consistent with the row order (date, then id), so:

1. a window over each segment gives the lags of all but the segment's first row;
2. a grouped aggregate gives one row per segment (its last row and partial
   profile sums); partial aggregation collapses each task's rows before that
   narrow shuffle. A window over the person on this segment table gives each
   segment the last row of the segment before it, and the person totals. A
   person has at most (months x id prefixes) segments, however many rows they
   own;
3. the segment table is joined back on the segment key. The rows are already
   partitioned by that key, so only the small side moves.

The wide rows are shuffled once; only narrow segment rows move otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import spec


@dataclass(frozen=True)
class LagSpec:
    """Previous-row values under one ordering.

    Rows are ordered by ``date``, then ``tiebreak``, then ``order`` (ascending,
    NULLs first); ``values`` are read from the preceding row and written as
    ``<out_prefix><value>``.
    """

    values: tuple[str, ...]
    order: tuple[str, ...] = ()
    out_prefix: str = "prev_"


SEGMENT_PREFIX = 3  # leading characters of the sitting id that tell segments of one person and date apart


def segment_sizes(df: DataFrame, key: str = "primary_key", date: str = "test_date_numeric", tiebreak: str = "test_id",
                  prefix_len: int = SEGMENT_PREFIX) -> DataFrame:
    """Per person: rows, and number and largest size of the segments that ``person_history`` cuts them into."""
    sizes = df.filter(F.col(key).isNotNull()).groupBy(
        key, date, F.substring(F.col(tiebreak), 1, prefix_len).alias("prefix")).agg(F.count(F.lit(1)).alias("n"))
    return sizes.groupBy(key).agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("segments"), F.max("n").alias("largest_segment"))


def _dedup(seq):
    return list(dict.fromkeys(seq))


def person_history(df: DataFrame, lags: list[LagSpec], key: str = "primary_key",
                   date: str = "test_date_numeric", tiebreak: str = "test_id",
                   profile: bool = False, test_col: str = "test", age_col: str = "age",
                   prefix_len: int = SEGMENT_PREFIX) -> DataFrame:
    """Add previous-row values (and optionally person profiles) to every row.

    Values are NULL on a person's first row and wherever ``key`` is NULL. With
    ``profile`` the ten ``pk_*`` columns are added (NULL where ``key`` is NULL).
    """
    sp = "__seg_p"
    rows = df.withColumn(sp, F.substring(F.col(tiebreak), 1, prefix_len))
    seg_keys = [key, date, sp]
    wseg = Window.partitionBy(*seg_keys)
    base_cols = [c for c in rows.columns]
    orders = [_dedup([date, tiebreak, *lag.order, *lag.values]) for lag in lags]

    # 1. Rows: one shuffle by segment; lags inside each segment.
    sel: list[Column] = [F.col(c) for c in base_cols]
    for i, lag in enumerate(lags):
        w = wseg.orderBy(*[F.col(c).asc_nulls_first() for c in orders[i]])
        sel.append(F.row_number().over(w).alias(f"__rn{i}"))
        sel += [F.lag(F.col(v)).over(w).alias(f"__in{i}_{v}") for v in lag.values]
    win = rows.select(*sel)

    # 2. Segments: a grouped aggregate (partial aggregation before its narrow
    #    shuffle) giving each segment's last row and partial profile sums.
    aggs = [F.max(F.struct(*[F.col(c) for c in orders[i]])).alias(f"__last{i}") for i in range(len(lags))]
    if profile:
        known = F.when(F.col(date) > 0, F.col(date))
        aggs += [
            F.count(F.lit(1)).alias("__p_n"),
            F.min(known).alias("__p_first"),
            F.max(known).alias("__p_last"),
            F.sum(F.col(age_col)).alias("__p_age_sum"),
            F.count(F.col(age_col)).alias("__p_age_n"),
            F.min(F.col(age_col)).alias("__p_age_min"),
            F.max(F.col(age_col)).alias("__p_age_max"),
            F.count_if(F.col(test_col) == "A").alias("__p_a"),
            F.count_if(F.col(test_col) == "B").alias("__p_b"),
        ]
    if not aggs:
        return win.drop(sp)
    segs = rows.filter(F.col(key).isNotNull()).groupBy(*seg_keys).agg(*aggs)

    # 3. Per person over its segments (bounded per person): carry and totals.
    wp = Window.partitionBy(key)
    wpo = wp.orderBy(F.col(date), F.col(sp))
    seg_out = [F.col(c) for c in seg_keys]
    seg_out += [F.lag(F.col(f"__last{i}")).over(wpo).alias(f"__carry{i}") for i in range(len(lags))]
    if profile:
        first = F.min("__p_first").over(wp)
        last = F.max("__p_last").over(wp)
        amin = F.min("__p_age_min").over(wp).cast("double")
        amax = F.max("__p_age_max").over(wp).cast("double")
        seg_out += [
            F.sum("__p_n").over(wp).alias("pk_test_count"),
            first.alias("pk_first_test_date"),
            last.alias("pk_last_test_date"),
            (F.sum("__p_age_sum").over(wp) / F.sum("__p_age_n").over(wp)).cast("double").alias("pk_mean_age"),
            amin.alias("pk_min_age"),
            amax.alias("pk_max_age"),
            (last - first).alias("pk_test_duration"),
            (amax - amin).alias("pk_age_range"),
            F.sum("__p_a").over(wp).alias("pk_a_test_count"),
            F.sum("__p_b").over(wp).alias("pk_b_test_count"),
        ]
    seg_table = segs.select(*seg_out)

    # 4. Back onto the rows by segment key (the rows are already partitioned by it).
    joined = win.join(seg_table, on=seg_keys, how="left")
    has_key = F.col(key).isNotNull()
    out = [F.col(c) for c in base_cols if c != sp]
    for i, lag in enumerate(lags):
        for v in lag.values:
            val = F.when(F.col(f"__rn{i}") == 1, F.col(f"__carry{i}")[v]).otherwise(F.col(f"__in{i}_{v}"))
            out.append(F.when(has_key, val).alias(f"{lag.out_prefix}{v}"))
    if profile:
        out += [F.when(has_key, F.col(c)).alias(c) for c in spec.PROFILE_COLUMNS]
    return joined.select(*out)


def gap_since(date: str = "test_date_numeric", prev: str = "prev_test_date_numeric") -> Column:
    """Years since the previous sitting, only when the previous date is known (> 0)."""
    return F.when(F.col(prev) > 0, F.col(date) - F.col(prev))


def history_order_sequence(df: DataFrame, order: list[Column]) -> DataFrame:
    """Number the rows 1..n in a total order without a single-partition window.

    The frame is range-partitioned and sorted (Spark samples the sort keys, so
    one heavy key spreads over several partitions), checkpointed so both passes
    see the same rows in the same places, then each partition's row count is
    turned into a starting offset on a table of one row per partition.
    """
    from ..session import reliable_checkpoint

    sorted_df = df.orderBy(*order).select("*", F.spark_partition_id().alias("__pid"),
                                          F.monotonically_increasing_id().alias("__mid"))
    sorted_df = reliable_checkpoint(sorted_df)
    counts = sorted_df.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        (F.coalesce(F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
                    F.lit(0))).alias("__off"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    numbered = sorted_df.join(F.broadcast(offsets), "__pid")
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    return numbered.select((F.col("__off") + local + 1).alias("seq"),
                           *[c for c in df.columns])

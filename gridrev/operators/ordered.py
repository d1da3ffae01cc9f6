"""Ordered scans within large groups, split into buckets so no group is one task.

Operators such as "the previous reading of a window", "the next window of a
series" or "the greatest fetch time seen so far in a broker partition" need
the rows of a group in order.  A window over the whole group would send the
group to a single task, and one group (a hot series, a much-polled window, a
busy partition) may hold a large share of all rows.

Every row therefore also carries a bucket (a day, an offset range) that is
monotone in the order.  The scan runs as a window over ``group + bucket``;
what crosses a bucket boundary comes from a one-row-per-bucket summary, whose
own window per group is small (one row per day).  The result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_scan(
    df: DataFrame,
    group: list[str],
    order: list[str],
    bucket: Column,
    carry: list[str] | None = None,
    prev: bool = False,
    next_: bool = False,
    running_sum: str | None = None,
    running_max_before: str | None = None,
    changes: list[str] | None = None,
) -> DataFrame:
    """Add scan columns to ``df`` for rows ordered by ``order`` within ``group``.

    ``bucket`` must not decrease along the order (for example the day of the
    first order column).  Added columns:

    * ``_prev`` / ``_next``: struct of ``order + carry`` of the previous / next
      row of the group, NULL at the ends;
    * ``_running``: sum of ``running_sum`` over the group up to and including
      the row;
    * ``_max_before``: greatest ``running_max_before`` over the earlier rows of
      the group, NULL for the first;
    * ``_changed`` / ``_changes``: whether the row is the group's first or
      differs from the previous row in any of ``changes`` (NULL equals NULL,
      NaN equals NaN), and how many such rows there are up to and including
      it.

    Group columns must be non-NULL.  Only ``group``, ``order``, ``carry`` and
    the running columns are kept; pass any other needed column in ``carry``.
    Each row travels as one struct of ``order + carry``, sorted as a struct
    (field by field, NULL first); the per-bucket summary is taken from the
    same shuffled rows, so Spark reuses that shuffle and reads the input once.
    """
    changes = list(changes or [])
    carry = [c for c in (carry or []) + changes if c not in order and c not in group]
    carry = list(dict.fromkeys(carry))
    prev = prev or bool(changes)
    fields = order + carry
    running = [c for c in dict.fromkeys((running_sum, running_max_before)) if c and c not in fields + group]
    keys = group + ["_bucket"]

    def value(c: str) -> Column:
        return F.col(f"_row.{c}") if c in fields else F.col(c)

    data = df.select(
        *group, *running, bucket.alias("_bucket"), F.struct(*[F.col(c) for c in fields]).alias("_row")
    )
    w = Window.partitionBy(*keys).orderBy("_row")

    local = {"_rn": F.row_number().over(w)}
    # The bucket size reads a window output, which keeps the summary on the
    # same shuffled rows as the scan (one exchange, reused).
    summary_aggs = [F.max("_rn").alias("_bucket_rows")]
    if prev:
        local["_prev_local"] = F.lag("_row").over(w)
        summary_aggs.append(F.max("_row").alias("_last"))
    if next_:
        local["_next_local"] = F.lead("_row").over(w)
        summary_aggs.append(F.min("_row").alias("_first"))
    if running_sum:
        local["_running_local"] = F.sum(value(running_sum)).over(w.rowsBetween(Window.unboundedPreceding, 0))
        summary_aggs.append(F.sum(value(running_sum)).alias("_bucket_sum"))
    if running_max_before:
        local["_max_local"] = F.max(value(running_max_before)).over(w.rowsBetween(Window.unboundedPreceding, -1))
        summary_aggs.append(F.max(value(running_max_before)).alias("_bucket_max"))
    data = data.withColumns(local)
    if changes:
        # A row's own flag is known inside its bucket except for the bucket's
        # first row, which is settled against the previous bucket's last row.
        local_flag = F.when(
            F.col("_prev_local").isNotNull(), _differs(F.col("_row"), F.col("_prev_local"), changes).cast("int")
        )
        data = data.withColumn("_flag_local", local_flag).withColumn(
            "_flags_local", F.sum(F.coalesce("_flag_local", F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0))
        )
        summary_aggs.append(F.sum(F.coalesce("_flag_local", F.lit(0))).alias("_bucket_flags"))
        if not next_:
            summary_aggs.append(F.min("_row").alias("_first"))

    wb = Window.partitionBy(*group).orderBy("_bucket")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    summary = data.groupBy(*keys).agg(*summary_aggs)
    carried = {}
    if prev:
        carried["_prev_bucket"] = F.lag("_last").over(wb)
    if next_:
        carried["_next_bucket"] = F.lead("_first").over(wb)
    if running_sum:
        carried["_sum_before"] = F.coalesce(F.sum("_bucket_sum").over(before), F.lit(0))
    if running_max_before:
        carried["_max_bucket_before"] = F.max("_bucket_max").over(before)
    if changes:
        first_flag = (F.lag("_last").over(wb).isNull() | _differs(F.col("_first"), F.lag("_last").over(wb), changes)).cast(
            "int"
        )
        summary = summary.withColumn("_first_flag", first_flag)
        carried["_first_flag"] = F.col("_first_flag")
        carried["_flags_before"] = F.coalesce(
            F.sum(F.col("_first_flag") + F.col("_bucket_flags")).over(before), F.lit(0)
        )
    summary = summary.select(*keys, *[v.alias(k) for k, v in carried.items()])

    out = data.join(summary, keys, "left")
    result = {}
    if prev:
        result["_prev"] = F.coalesce("_prev_local", "_prev_bucket")
    if next_:
        result["_next"] = F.coalesce("_next_local", "_next_bucket")
    if running_sum:
        result["_running"] = F.col("_running_local") + F.col("_sum_before")
    if running_max_before:
        result["_max_before"] = F.greatest("_max_local", "_max_bucket_before")
    if changes:
        result["_changed"] = F.coalesce(F.col("_flag_local"), F.col("_first_flag")) == 1
        result["_changes"] = F.col("_flags_before") + F.col("_first_flag") + F.col("_flags_local")
    return out.select(
        *group, *[F.col(f"_row.{c}").alias(c) for c in fields], *running, *[v.alias(k) for k, v in result.items()]
    )


def _differs(a: Column, b: Column, fields: list[str]) -> Column:
    """True when two row structs differ in any of ``fields`` (NULL-safe; NaN equals NaN)."""
    out = F.lit(False)
    for f in fields:
        out = out | ~a.getField(f).eqNullSafe(b.getField(f))
    return out


def with_day_context(df: DataFrame, ts: str, lookback_seconds: int = 0, lookahead_seconds: int = 0) -> DataFrame:
    """Copy rows into neighbouring day buckets so day-local windows see their context.

    Every row goes to its own UTC day (``_home`` true) and, as context
    (``_home`` false), to each day that starts within ``lookahead_seconds``
    before it (for "next row" windows) or ends within ``lookback_seconds``
    after it (for trailing windows).  The day is in ``_day``.
    """
    micros = F.unix_micros(F.col(ts))
    day_us = 86_400_000_000
    home = F.floor(micros / day_us)
    first = F.floor((micros - F.lit(lookahead_seconds * 1_000_000)) / day_us)
    last = F.floor((micros + F.lit(max(lookback_seconds * 1_000_000 - 1, 0))) / day_us)
    days = F.sequence(F.least(first, home), F.greatest(last, home))
    return df.withColumn("_home_day", home).withColumn("_day", F.explode(days)).withColumn(
        "_home", F.col("_day") == F.col("_home_day")
    ).drop("_home_day")

"""Slowly changing dimension merges and point-in-time lookups.

Merges return a new DataFrame; the caller writes it to a new location and never
overwrites the table being read. Versions are half-open intervals
[valid_from, valid_to) with a null valid_to while open.

All per-key work is a window partitioned by the natural key (a shuffle by key,
then a sort within each key), so the merge scales with the number of keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import epoch_micros
from .joins import NULL_SALT_BUCKETS
from .keys import UNKNOWN_KEY, assign_keys, max_key
from .ranges import range_bounds, range_count, range_of


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def scd0_merge(dim: DataFrame, incoming: DataFrame, key: str, sk: str,
               order_by: Sequence[str] | None = None) -> DataFrame:
    """Static dimension: append incoming rows whose key is not yet present, with
    new surrogate keys above every existing one; existing rows never change."""
    new = incoming.join(dim.select(key), key, "left_anti")
    start = max_key(dim, sk)
    keyed = assign_keys(new, sk, order_by or [key], start=start)
    return dim.unionByName(keyed.select(*dim.columns))


def scd1_merge(dim: DataFrame, latest: DataFrame, key: str, sk: str,
               attributes: Sequence[str], keep_if_null: Sequence[str] = ()) -> DataFrame:
    """Overwrite-on-change merge.

    ``latest`` holds one row per key with the winning values. Existing keys keep
    their surrogate key and take the new attributes (for ``keep_if_null``
    attributes a null means unchanged); keys absent from ``latest`` are kept as
    they are; new keys get surrogate keys above every existing one.
    """
    upd = latest.select(key, F.lit(True).alias("_upd"),
                        *[F.col(a).alias(f"_new_{a}") for a in attributes])
    merged = dim.join(upd, key, "full")
    matched = F.coalesce(F.col("_upd"), F.lit(False))
    values = {}
    for a in attributes:
        new, old = F.col(f"_new_{a}"), F.col(a)
        value = F.coalesce(new, old) if a in keep_if_null else new
        values[a] = F.when(matched, value).otherwise(old)
    out = merged.withColumns(values).drop("_upd", *[f"_new_{a}" for a in attributes])
    existing = out.filter(F.col(sk).isNotNull())
    start = max_key(dim, sk)
    added = assign_keys(out.filter(F.col(sk).isNull()).drop(sk), sk, [key], start=start)
    return existing.unionByName(added.select(*existing.columns))


def scd2_merge(dim: DataFrame, changes: DataFrame, key: str, sk: str,
               tracked: Sequence[str], effective_at: str,
               extra: dict[str, Column] | None = None) -> DataFrame:
    """Type 2 merge of a batch of changes into a versioned dimension.

    ``changes`` must already be valid and free of conflicts: (key, tracked...,
    effective_at) rows for keys that have a current version, strictly after its
    valid_from. Per key, in time order, a change equal (nulls equal) to the
    version valid just before it adds nothing; every other change closes that
    version at its time and opens a new one with a new surrogate key. Closed
    versions and the unknown member (key -1) pass through unchanged. ``extra``
    gives values for other columns of new versions (audit columns).
    """
    open_rows = F.col("is_current") & (F.col(sk) != UNKNOWN_KEY)
    current = dim.filter(open_rows)
    history = dim.filter(~open_rows)
    seq = current.select(key, *tracked, F.col("valid_from").alias("_at"),
                         F.col(sk).alias("_sk"), F.lit(0).alias("_src"))
    seq = seq.unionByName(changes.select(key, *tracked, F.col(effective_at).alias("_at"),
                                         F.lit(None).cast("long").alias("_sk"),
                                         F.lit(1).alias("_src")))
    w = Window.partitionBy(key).orderBy("_at", "_src")
    same = _all([F.col(t).eqNullSafe(F.lag(t).over(w)) for t in tracked])
    kept = seq.withColumn("_same", F.coalesce(same, F.lit(False))) \
        .filter((F.col("_src") == 0) | ~F.col("_same")).drop("_same")
    kept = kept.withColumn("_next", F.lead("_at").over(w))
    closed_or_open = kept.select(
        key, *tracked, "_sk", "_src", F.col("_at").alias("valid_from"),
        F.col("_next").alias("valid_to"), F.col("_next").isNull().alias("is_current"))
    old = closed_or_open.filter(F.col("_src") == 0)
    old = current.drop("valid_to", "is_current").join(
        old.select(key, F.col("_sk").alias(sk), "valid_to", "is_current"), [key, sk])
    new = closed_or_open.filter(F.col("_src") == 1).drop("_sk", "_src")
    start = max_key(dim, sk)
    new = assign_keys(new, sk, [key, "valid_from"], start=start)
    fill = {c: F.lit(None).cast(t) for c, t in dim.dtypes if c not in new.columns}
    fill.update(extra or {})
    new = new.withColumns({c: v.cast(dict(dim.dtypes)[c]) for c, v in fill.items()})
    return history.unionByName(old.select(*dim.columns)).unionByName(new.select(*dim.columns))


def with_open_start(versions: DataFrame, key: str) -> DataFrame:
    """Add ``lookup_from``: null for each key's earliest version (valid from the
    earliest time), else valid_from."""
    w = Window.partitionBy(key)
    first = F.min("valid_from").over(w)
    return versions.withColumn("lookup_from", F.when(F.col("valid_from") == first, F.lit(None))
                               .otherwise(F.col("valid_from")))


def as_of_join(events: DataFrame, versions: DataFrame, key: str, at: str,
               how: str = "inner", salt_by: Sequence[str] | None = None,
               sample: DataFrame | None = None, ranges: int | None = None) -> DataFrame:
    """Join each event to the version of its key valid at time ``at``.

    A version starting exactly at ``at`` is chosen. ``versions`` needs key, lookup_from (null = open
    start) and valid_to (null = open end).

    Events are split into ranges of time, and every version is carried into all ranges that it
    reaches. The join is on key and range, so the events of one busy key are spread over many tasks,
    and each meets only the key's versions of its own range. The bounds of the ranges come from
    ``sample`` (default: the events), a table with the column ``at``. In a left join, events with a
    null key are spread by ``salt_by`` instead.
    """
    sampled = sample if sample is not None else events
    bounds = range_bounds(sampled, epoch_micros(at), range_count(events, ranges), salt_by)
    reached = F.sequence(F.when(F.col("lookup_from").isNull(), 0).otherwise(range_of(epoch_micros("lookup_from"), bounds)),
                         F.when(F.col("valid_to").isNull(), len(bounds)).otherwise(range_of(epoch_micros("valid_to"), bounds)))
    # A version that ends before it starts is never valid.
    usable = F.coalesce(F.col("lookup_from") < F.col("valid_to"), F.lit(True))
    v = versions.where(usable).withColumn("_v_range", F.explode(reached)).withColumnRenamed(key, "_v_key")
    basis = [F.col(c) for c in (salt_by or events.columns)]
    place = range_of(epoch_micros(at), bounds)
    if how != "inner":
        place = F.when(F.col(key).isNull(), -1 - F.pmod(F.xxhash64(*basis), F.lit(NULL_SALT_BUCKETS))).otherwise(place)
    events = events.withColumn("_e_range", place)
    cond = ((events[key] == v["_v_key"]) & (events["_e_range"] == v["_v_range"])
            & (v["lookup_from"].isNull() | (v["lookup_from"] <= events[at]))
            & (v["valid_to"].isNull() | (events[at] < v["valid_to"])))
    return events.join(v, cond, how).drop("_v_key", "_v_range", "_e_range", "lookup_from", "valid_to")


def interval_problems(versions: DataFrame, key: str, sk: str) -> DataFrame:
    """Problems of a versioned dimension: (key, problem, versions).

    'no_current', 'many_current', 'overlap' (intervals intersect; a null
    valid_to is open), 'bad_interval' (valid_to not after valid_from),
    'current_closed' (current with a valid_to) and 'sk_reused' (a surrogate key
    on several rows). Overlaps compare each version with the latest end of the
    versions that start before it, so any intersecting pair is found.
    """
    far = F.lit("9999-12-31 23:59:59").cast("timestamp_ntz")
    w_order = Window.partitionBy(key).orderBy("valid_from", sk) \
        .rowsBetween(Window.unboundedPreceding, -1)
    marked = versions.withColumn(
        "_prev_end", F.max(F.coalesce("valid_to", far)).over(w_order))
    per_key = marked.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("is_current")).alias("_cur"),
        F.count_if(F.col("valid_from") < F.col("_prev_end")).alias("_overlap"),
        F.count_if(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from")))
        .alias("_bad"),
        F.count_if(F.col("is_current") & F.col("valid_to").isNotNull()).alias("_closed"))
    reused = (versions.groupBy(sk).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
              .join(versions.select(key, sk), sk).select(key).distinct()
              .withColumn("_reused", F.lit(True)))
    per_key = per_key.join(reused, key, "left")
    problems = F.array_compact(F.array(
        F.when(F.col("_cur") == 0, F.lit("no_current")),
        F.when(F.col("_cur") > 1, F.lit("many_current")),
        F.when(F.col("_overlap") > 0, F.lit("overlap")),
        F.when(F.col("_bad") > 0, F.lit("bad_interval")),
        F.when(F.col("_closed") > 0, F.lit("current_closed")),
        F.when(F.col("_reused").isNotNull(), F.lit("sk_reused"))))
    return per_key.select(key, F.explode(problems).alias("problem"),
                          F.col("versions").cast("long"))

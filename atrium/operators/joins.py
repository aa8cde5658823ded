"""Joins that Spark does not provide natively: skew-tolerant lookups, substring joins and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    substring,
    xxhash64,
)

from atrium.functions.times import to_interval, time_bucket
from atrium.operators.frames import fits_broadcast, shuffle_partitions
from atrium.operators.ordered import with_lead
from atrium.scratch import materialize_unless_scan

ANCHOR_LENGTH = 2
# A hot key is split into salt buckets of at least this many rows.
ROWS_PER_PART = 100
# Salt buckets hash to arbitrary partitions, so many are needed per partition to balance the load.
PARTS_PER_PARTITION = 16


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a dimension with one row per key.

    A dimension known to be small is broadcast. Otherwise hot keys are salted with a hash of ``spread_by``,
    and their dimension rows are replicated for each salt value. Finding the hot keys takes an extra
    pass, so input that is expensive to compute is materialized first. ``how`` is ``left`` or ``inner``.
    """
    if fits_broadcast(dimension):
        return rows.join(broadcast(dimension), list(key), how)
    rows = materialize_unless_scan(rows)
    hot_keys = broadcast(_find_hot_keys(rows, key))
    n_salts = coalesce("_parts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(hot_keys, struct(*key) == col("_key"), "left")
        return joined.withColumn("_salt", salt).drop("_key", "_parts")

    salted_rows = add_salt(rows, pmod(xxhash64(*spread_by), n_salts))
    salted_dimension = add_salt(dimension, explode(sequence(lit(0), n_salts - 1)))
    return salted_rows.join(salted_dimension, [*key, "_salt"], how).drop("_salt")


def _find_hot_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return up to N most frequent keys, including null, for N shuffle partitions; no other key can fill one."""
    n_partitions = shuffle_partitions(rows.sparkSession)
    counts = rows.groupBy(*key).count().filter(col("count") > ROWS_PER_PART)
    n_salts = least(
        floor(col("count") / ROWS_PER_PART), lit(n_partitions * PARTS_PER_PARTITION)
    )
    hot_keys = counts.orderBy(desc("count"), *key).limit(n_partitions)
    return hot_keys.select(struct(*key).alias("_key"), n_salts.alias("_parts"))


def anchor(search_term: Column) -> Column:
    """Return the prefix used as a search term's join key; see :func:`extract_anchors`."""
    return substring(search_term, 1, ANCHOR_LENGTH)


def extract_anchors(text: Column) -> Column:
    """Return the text's distinct character n-grams, up to ``ANCHOR_LENGTH`` long, for use as join keys.

    A text that contains a term also contains the term's :func:`anchor`. Exploding these keys turns a
    join on ``contains`` into an equi-join that misses no matches and produces each pair at most once.
    """
    ngrams = (
        regexp_extract_all(text, lit(f"(?s)(?=(.{{{n}}}))"), 1)
        for n in range(1, ANCHOR_LENGTH + 1)
    )
    return array_distinct(concat(*ngrams))


def as_of_join(
    events: DataFrame,
    readings: DataFrame,
    key: Sequence[str],
    event_time: str,
    reading_time: str,
    max_age: timedelta,
    resolution: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Left-join each event to its key's latest reading at or before the event time, within ``max_age``.

    Readings must be unique per key and time. Each is replicated to the ``resolution``-wide time buckets in
    which it is valid, so events join on key and bucket and a hot key is distributed across buckets.
    """
    reading_ts = col(reading_time)
    event_ts = col(event_time)
    expiry_ts = reading_ts + to_interval(max_age)
    next_ts = col("_next")
    buckets = sequence(
        time_bucket(reading_ts, resolution),
        time_bucket(least(expiry_ts, next_ts), resolution),
    )
    with_next = with_lead(
        readings,
        "_next",
        reading_ts,
        key,
        [reading_time],
        slice_no=time_bucket(reading_ts, max_age),
    )
    bucketed_readings = with_next.withColumn("_slice", explode(buckets))

    key_conditions = [col(name) == col(f"_key_{name}") for name in key]
    in_valid_range = event_ts.between(reading_ts, expiry_ts) & (
        next_ts.isNull() | (event_ts < next_ts)
    )
    return events.join(
        bucketed_readings.withColumnsRenamed({name: f"_key_{name}" for name in key}),
        [
            *key_conditions,
            time_bucket(event_ts, resolution) == col("_slice"),
            in_valid_range,
        ],
        "left",
    ).drop("_next", "_slice", *(f"_key_{name}" for name in key))

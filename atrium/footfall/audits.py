"""Data quality audits for people counters: corrections from re-ingestion, incomplete extracts and camera outages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    to_date,
    when,
)

from atrium.footfall.people_flow import FLOW, get_valid_items
from atrium.operators.latest import last_per_key

CAMERA_RUN_KEY = ("id_camera", "run_at")
_WORD_BITS = 64


def compute_merge_metrics(pages: DataFrame) -> DataFrame:
    """Count the rows each run inserts, updates and actually changes, in one pass instead of a merge per run."""
    latest_per_run = last_per_key(
        get_valid_items(pages),
        [*FLOW.key, "dt_criacao"],
        ["page_id", "item_no"],
        n_items=count("*"),
    )
    # After deduplication, each camera and hour has one row per run that read it.
    previous_counts = lag(struct("nr_entrada", "nr_saida")).over(
        Window.partitionBy(*FLOW.key).orderBy("dt_criacao")
    )
    stored = col("stored")
    metrics = (
        latest_per_run.withColumn("stored", previous_counts)
        .groupBy(col("dt_criacao").alias("run_at"))
        .agg(
            F.sum("n_items").alias("items_kept"),
            count_if(stored.isNull()).alias("rows_inserted"),
            count(stored).alias("rows_updated"),
            count_if(stored != struct("nr_entrada", "nr_saida")).alias("rows_changed"),
            F.sum(col("nr_entrada").cast("bigint") - stored["nr_entrada"]).alias(
                "entrada_correction"
            ),
        )
    )
    return pages.select("run_at").distinct().join(metrics, "run_at", "left").fillna(0)


def check_page_completeness(pages: DataFrame) -> DataFrame:
    """Check per camera and run that the pages cover all item offsets without gaps, and count overlapping items.

    The offsets a page covers are encoded as a bitmap of 64-bit words. The union of any number of pages
    is then a bitwise OR per word, which needs no sort and is partially aggregated before the shuffle.
    """
    page_sizes = pages.filter(col("id_camera") != "").select(
        *CAMERA_RUN_KEY,
        col("skip_n").cast("bigint"),
        "page_id",
        "total_items",
        "has_more",
        coalesce(array_size("report_items.created_at"), lit(0)).alias("n_items"),
    )
    latest_pages = last_per_key(
        page_sizes, [*CAMERA_RUN_KEY, "skip_n"], ["page_id"], n_pages=count("*")
    )

    first_offset = col("skip_n")
    n_items = col("n_items")
    last_offset = first_offset + greatest(n_items - 1, lit(0))
    word_indexes = posexplode(
        sequence(floor(first_offset / _WORD_BITS), floor(last_offset / _WORD_BITS))
    ).alias("nth", "word")
    word_start = col("word") * _WORD_BITS
    bitmask = _range_bitmask(
        greatest(first_offset - word_start, lit(0)),
        least(last_offset - word_start, lit(_WORD_BITS - 1)),
    )
    is_first_word = col("nth") == 0
    has_items = n_items > 0
    coverage_by_word = (
        latest_pages.select("*", word_indexes)
        .groupBy(*CAMERA_RUN_KEY, "word")
        .agg(
            F.sum(when(is_first_word, col("n_pages"))).alias("n_pages"),
            F.sum(when(is_first_word, n_items)).alias("n_items"),
            bit_or(when(has_items, bitmask).otherwise(0)).alias("bits"),
            F.min(when(has_items, first_offset)).alias("first"),
            F.max(when(has_items, last_offset)).alias("last"),
            F.max("total_items").alias("total_items"),
            F.max(first_offset).alias("last_page"),
            F.max(when(has_items & col("has_more"), first_offset)).alias(
                "last_page_with_more"
            ),
        )
    )

    received = F.sum(bit_count("bits"))
    expected = F.max("total_items")
    is_contiguous = (received == 0) | (
        (F.min("first") == 0) & (F.max("last") == received - 1)
    )
    has_final_page = ~F.max("last_page").eqNullSafe(F.max("last_page_with_more"))
    return coverage_by_word.groupBy(*CAMERA_RUN_KEY).agg(
        F.sum("n_pages").alias("n_pages"),
        received.alias("items_received"),
        (F.sum("n_items") - received).alias("items_overlapping"),
        expected.alias("items_expected"),
        (
            is_contiguous
            & (expected.isNull() | (expected == received))
            & has_final_page
        ).alias("is_complete"),
    )


def _range_bitmask(low_bit: Column, high_bit: Column) -> Column:
    """Return a 64-bit mask with bits ``low_bit`` to ``high_bit`` (inclusive) set."""
    all_ones = lit(-1).cast("bigint")
    lower_bound_mask = call_function("shiftleft", all_ones, low_bit.cast("int"))
    upper_bound_mask = call_function(
        "shiftrightunsigned", all_ones, (_WORD_BITS - 1 - high_bit).cast("int")
    )
    return lower_bound_mask.bitwiseAND(upper_bound_mask)


def find_outages(flow: DataFrame) -> DataFrame:
    """Find each camera's gaps of one or more full days between two days that have counts."""
    active_days = flow.select("id_camera", to_date("dt_fluxo").alias("day")).distinct()
    # Window partitions stay small: each camera has at most one row per calendar day.
    with_next_day = active_days.withColumn(
        "resumed", lead("day").over(Window.partitionBy("id_camera").orderBy("day"))
    )
    return with_next_day.select(
        "id_camera",
        date_add("day", 1).alias("first_day"),
        date_sub("resumed", 1).alias("last_day"),
        (datediff("resumed", "day") - 1).alias("n_days"),
    ).filter(col("n_days") > 0)

"""Categorical encodings of customer rows: integer codes and Weight of Evidence.

Both work on a long (feature, category) view of the five categorical features:
each customer row becomes five narrow rows inside the map task, and one
``groupBy`` with map-side partial aggregation counts them. Category text is
the raw value (integers in plain decimal); a null is its own category.

Weight of Evidence of a category is ln((events / E) / (non_events / N)) with
E and N the label totals, so a positive value means riskier than average. A
category with a zero cell gets 0.5 added to both of its counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.operators.joins import SALT_BUCKETS, fits_broadcast
from scorewright.workspace import shared_dir

# Added to both counts of a category with zero events or zero non-events.
ZERO_CELL_ADJUSTMENT = 0.5
# Distinct values per partition when ranking category values.
RANK_ROWS_PER_PARTITION = 1_000_000


def long_categories(rows: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., feature, category, num): one row per input row and feature.

    ``num`` is the integer value for integral features (for numeric ordering)
    and null for text features.
    """
    dtypes = dict(rows.dtypes)
    items = []
    for f in features:
        integral = dtypes[f] in ("int", "bigint", "smallint", "tinyint")
        items.append(
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f).cast("string").alias("category"),
                (F.col(f).cast("long") if integral else F.lit(None).cast("long")).alias("num"),
            )
        )
    return rows.select(*keep, F.explode(F.array(*items)).alias("c")).select(
        *keep, "c.feature", "c.category", "c.num"
    )


def category_codes(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """(feature, category, code): 0-based rank of each non-null value per feature.

    Integers rank numerically, text by binary (code point) order. Distinct
    values are range-partitioned and sorted, so no task holds a whole
    feature: each row's position inside its partition is fixed once by a
    checkpoint, and a small table of per-(feature, partition) counts gives
    each block's offset within its feature.
    """
    distinct = (
        long_categories(rows, features)
        .where(F.col("category").isNotNull())
        .groupBy("feature", "category")
        .agg(F.max("num").alias("num"))
    )
    order = [F.col("feature"), F.col("num").asc_nulls_last(), F.col("category")]
    parts = max(1, math.ceil(distinct.count() / RANK_ROWS_PER_PARTITION))
    shared_dir(rows.sparkSession)
    positioned = (
        distinct.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint()
    )
    positioned = positioned.withColumn("_part", F.shiftright("_id", 33)).withColumn(
        "_pos", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    )
    blocks = positioned.groupBy("feature", "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy("feature").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "feature", "_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    code = F.col("_offset") + F.col("_pos") - F.col("_first")
    return positioned.join(F.broadcast(offsets), ["feature", "_part"]).select(
        "feature", "category", code.cast("int").alias("code")
    )


def encode_codes(rows: DataFrame, codes: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace each feature by its code; null and unseen values become -1."""
    found = look_up(rows, codes, "code", features)
    return found.select(*[F.coalesce(f"_code_{c}", F.lit(-1)).alias(c) if c in features else c for c in rows.columns])


def look_up(rows: DataFrame, table: DataFrame, value: str, features: Sequence[str]) -> DataFrame:
    """``rows`` with ``_{value}_{feature}``: what ``table`` says of each feature's category text.

    A table within bounds is broadcast. A larger one is joined by a shuffle, with
    every entry repeated for each salt, so that one common category's rows are
    spread over several tasks.
    """
    small = table.select("feature", "category", value)
    salts = 1
    if fits_broadcast(small):
        small = F.broadcast(small)
    else:
        salts = SALT_BUCKETS
        small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        rows = rows.withColumn("_row_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(salts)).cast("int"))
    for f in features:
        entry = small.where(F.col("feature") == f).withColumnRenamed("category", f"_cat_{f}")
        entry = entry.withColumnRenamed(value, f"_{value}_{f}").drop("feature")
        same = F.col(f).cast("string").eqNullSafe(F.col(f"_cat_{f}"))
        if salts > 1:
            same = same & (F.col("_row_salt") == F.col("_salt"))
        rows = rows.join(entry, same, "left").drop(f"_cat_{f}", "_salt")
    return rows.drop("_row_salt")


def woe_counts(rows: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """(feature, category, events, non_events, total_events, total_non_events).

    Label totals per feature are a five-row aggregate joined back by broadcast,
    so no task has to hold all categories of a feature.
    """
    counted = (
        long_categories(rows, features, keep=[label])
        .groupBy("feature", "category")
        .agg(
            F.sum(F.col(label).cast("long")).alias("events"),
            F.sum((F.lit(1) - F.col(label)).cast("long")).alias("non_events"),
        )
    )
    totals = counted.groupBy("feature").agg(
        F.sum("events").alias("total_events"), F.sum("non_events").alias("total_non_events")
    )
    return counted.join(F.broadcast(totals), "feature")


def woe_from_counts(counts: DataFrame) -> DataFrame:
    """Adds ``woe``; fails the job when the label has a single class."""
    zero_cell = (F.col("events") == 0) | (F.col("non_events") == 0)
    adj = F.when(zero_cell, F.lit(ZERO_CELL_ADJUSTMENT)).otherwise(F.lit(0.0))
    ev = F.col("events") + adj
    ne = F.col("non_events") + adj
    one_class = (F.col("total_events") == 0) | (F.col("total_non_events") == 0)
    woe = F.log((ev / F.col("total_events")) / (ne / F.col("total_non_events")))
    guarded = F.when(
        one_class,
        F.raise_error(F.lit("Weight of Evidence needs both label classes")).cast("double"),
    ).otherwise(woe)
    return counts.withColumn("woe", guarded)


def woe_table(rows: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    return woe_from_counts(woe_counts(rows, features, label))


def information_value(woe: DataFrame) -> DataFrame:
    """Per feature: sum of (event share - non-event share) * WoE, unadjusted shares."""
    share_gap = F.col("events") / F.col("total_events") - F.col("non_events") / F.col(
        "total_non_events"
    )
    return woe.groupBy("feature").agg(
        F.sum(share_gap * F.col("woe")).alias("iv"), F.count(F.lit(1)).alias("categories")
    )


def woe_encode(rows: DataFrame, woe_map: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace each feature value by the WoE of its exact category text.

    A null value takes the feature's null-category WoE; a value or null with no
    matching row gets 0. Each lookup is a null-safe join against the (small,
    size-checked) map, broadcast when within the bound.
    """
    found = look_up(rows, woe_map, "woe", features)
    return found.select(*[F.coalesce(f"_woe_{c}", F.lit(0.0)).alias(c) if c in features else c for c in rows.columns])

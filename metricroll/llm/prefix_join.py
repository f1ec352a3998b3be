"""Join strings to their prefixes with a sort-merge range join, using only DataFrame operations.

The strings that start with a prefix form an interval in sort order, and any two such intervals are nested or disjoint.
A sweep over the sorted strings and interval endpoints therefore only needs a stack. The prefixes on the stack differ in
length and can all be recovered from the current string, so the stack can be a bitmap with one slot per (length, value)
pair: a push sets a bit, a pop clears it, and the sweep is a running XOR. Spark sweeps the range partitions in parallel,
each starting from the stack left by the preceding partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricroll.cluster import checkpoint_df


def join_prefixes(df: DataFrame, key: Column, prefixes: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` starts with a ``prefix``.

    The added ``stack`` column lists each matching prefix and its ``value``, longest last.

    ``prefixes`` may be of any size, but should have few distinct values, because the distinct (length, value) pairs are
    collected to the driver. Rows with the same key can span several partitions, unless they are equal in all columns.
    """
    prefixes = prefixes.select(
        "prefix", "value", F.length("prefix").alias("length")
    ).distinct()
    slots = sorted(map(tuple, prefixes.select("length", "value").distinct().collect()))
    lengths = F.lit([length for length, _ in slots]).cast("array<int>")
    values = F.lit([value for _, value in slots]).cast(
        f"array<{prefixes.schema['value'].dataType.simpleString()}>"
    )
    slot_table = F.arrays_zip(lengths.alias("length"), values.alias("value"))
    masks = [f"mask_{i}" for i in range(len(slots) // 64 + 1)]

    # The byte 0xFF never occurs in UTF-8, so appending it to a prefix gives the interval's exclusive upper bound.
    start = F.col("prefix").cast("binary")
    slot = (F.array_position(slot_table, F.struct("length", "value")) - 1).cast("int")
    endpoints = prefixes.select(
        F.explode(F.array(start, F.concat(start, F.lit(b"\xff")))).alias("key"),
        slot.alias("slot"),
    )
    probes = df.select(key.cast("binary").alias("key"), F.struct("*").alias("row"))
    swept = _sweep(
        probes.unionByName(endpoints, allowMissingColumns=True), masks
    ).filter(F.col("row").isNotNull())

    def is_active(_: Column, slot: Column) -> Column:
        return F.getbit(F.array(*masks)[F.shiftright(slot, 6)], slot % 64) == 1

    def build_stack_entry(slot: Column) -> Column:
        prefix = F.left(F.col("key").cast("string"), slot["length"])
        return F.struct(prefix.alias("prefix"), slot["value"].alias("value"))

    matched = swept.filter(" OR ".join(f"{mask} != 0" for mask in masks))
    return matched.select(
        "row.*",
        F.transform(F.filter(slot_table, is_active), build_stack_entry).alias("stack"),
    )


def _sweep(events: DataFrame, masks: list[str]) -> DataFrame:
    """Add the ``masks`` columns: the running XOR of slot bits up to each event. Endpoints sort before rows on ties."""
    sort_cols = ["key", "row"]
    # Range boundaries come from sampling, so checkpoint to give both consumers the same partitioning.
    events = checkpoint_df(
        events.repartitionByRange(*sort_cols).withColumn("part", F.spark_partition_id())
    )
    xor_exprs = {
        mask: F.bit_xor(F.expr(f"if(slot div 64 = {i}, shiftleft(1L, slot % 64), 0L)"))
        for i, mask in enumerate(masks)
    }
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    initial_masks = (
        events.groupBy("part")
        .agg(*(expr.alias(mask) for mask, expr in xor_exprs.items()))
        .select(
            "part",
            *(
                F.coalesce(F.bit_xor(mask).over(preceding_window), F.lit(0)).alias(mask)
                for mask in masks
            ),
        )
    )
    running_window = (
        Window.partitionBy("part")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Safe to broadcast: there is only one row per shuffle partition.
    joined = events.join(F.broadcast(initial_masks), "part")
    return joined.withColumns(
        {
            mask: expr.over(running_window).bitwiseXOR(F.col(mask))
            for mask, expr in xor_exprs.items()
        }
    )

"""Sharding by fixed virtual slots.

Records are hashed into a fixed number of virtual slots. A small versioned table maps every slot
to a shard. Balancing edits that table by the bytes measured per slot: only the slots that it
moves change shard, and no record is hashed again.

Nulls count as values of their own, and a null text has no bytes. Rows that are equal in id and
text share a slot. An empty table has slots without bytes and gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

N_SLOTS = 4096
RECORD_OVERHEAD = 8


def measured_records(docs: DataFrame, n_slots: int = N_SLOTS, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One narrow row per record: doc_id, size (UTF-8 bytes plus a fixed overhead), text_crc32
    (0 without text) and virtual_slot."""
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return (docs.select(F.col(id_col).alias("doc_id"),
                        (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"))
            .withColumn("virtual_slot",
                        F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(n_slots)).cast("int")))


def slot_totals(records: DataFrame, n_slots: int = N_SLOTS) -> DataFrame:
    """Bytes and rows of every slot, zeros for slots without records."""
    slots = records.sparkSession.range(n_slots).select(F.col("id").cast("int").alias("virtual_slot"))
    totals = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    return slots.join(totals, "virtual_slot", "left").na.fill(0, ["bytes", "rows"])


def first_slot_map(spark: SparkSession, n_shards: int, n_slots: int = N_SLOTS) -> DataFrame:
    """The map before any sizes are known: slots dealt to the shards in turn."""
    slot = F.col("id").cast("int")
    return spark.range(n_slots).select(slot.alias("virtual_slot"), (slot % n_shards).alias("shard"))


def save_slot_map(slot_map: DataFrame, path: str, version: int) -> None:
    """Store a map as one more version; versions that exist are never changed."""
    slot_map.select("virtual_slot", "shard").coalesce(1).write.parquet(f"{path}/version={version}")


def read_slot_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{path}/version={version}")


def _place_largest_first(kept: Column, moving: Column) -> Column:
    """Give each moving slot, largest first, to the shard with the fewest bytes so far.

    `kept` holds the bytes that every shard keeps, `moving` structs of bytes and virtual_slot.
    """
    start = F.struct(kept.alias("loads"), F.array().cast("array<struct<virtual_slot:int,shard:int>>").alias("placed"))

    def place(state: Column, slot: Column) -> Column:
        lightest = F.array((F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int"))
        return F.element_at(F.transform(lightest, lambda shard: F.struct(
            F.transform(state["loads"], lambda load, i: F.when(i == shard, load + slot["bytes"]).otherwise(load))
            .alias("loads"),
            F.concat(state["placed"], F.array(F.struct(slot["virtual_slot"].alias("virtual_slot"),
                                                       shard.alias("shard")))).alias("placed"))), 1)

    return F.aggregate(moving, start, place, lambda state: state["placed"])


def rebalanced_slot_map(slot_map: DataFrame, totals: DataFrame, n_shards: int) -> DataFrame:
    """The map edited so that all shards hold nearly equal bytes.

    A shard keeps its largest slots up to its fair share of all bytes; the others move to where
    there is room. The work is on one row per slot, never on records.
    """
    by_size = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    share = totals.agg((F.sum("bytes") / n_shards).alias("share"))
    slots = (slot_map.join(totals, "virtual_slot").join(F.broadcast(share))
             .withColumn("stays", (F.sum("bytes").over(by_size.rowsBetween(Window.unboundedPreceding, 0))
                                   <= F.col("share")) & (F.col("shard") < n_shards)))
    moving = F.transform(F.sort_array(F.collect_list(F.when(~F.col("stays"), F.struct("bytes", "virtual_slot"))),
                                      asc=False), lambda s: s)
    kept = F.array(*[F.coalesce(F.sum(F.when(F.col("stays") & (F.col("shard") == shard), F.col("bytes"))),
                                F.lit(0).cast("long")) for shard in range(n_shards)])
    moved = (slots.agg(kept.alias("kept"), moving.alias("moving"))
             .select(F.explode(_place_largest_first(F.col("kept"), F.col("moving"))).alias("slot"))
             .select("slot.virtual_slot", "slot.shard"))
    return slots.where("stays").select("virtual_slot", "shard").unionByName(moved)


def assign_shards(records: DataFrame, slot_map: DataFrame, totals: DataFrame) -> DataFrame:
    """The records with their shard and slot, their place in the shard, counted from 0 without gaps.

    A place is the rows of the shard's earlier virtual slots plus the rank inside the own one, so
    no task sees a whole shard.
    """
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slot_map.join(totals, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("earlier_rows"))
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32"))
    return (records.withColumn("rank", rank).join(F.broadcast(offsets), "virtual_slot")
            .withColumn("slot", (F.col("earlier_rows") + F.col("rank") - 1).cast("long"))
            .drop("rank", "earlier_rows"))

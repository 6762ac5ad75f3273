"""Sharding through fixed virtual slots.

Records hash into a fixed number of slots.  A small table maps slots to shards; it
is the only thing that changes when shards are added or grow uneven, and each edit
is stored as a new version.  The default edit levels the bytes per shard.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lightpath.session import new_run_folder

SLOTS = 4096


def with_slots(documents: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``(doc_id, size, text_crc32, virtual_slot)``; a null text has no bytes, and each row counts one more."""
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return documents.select(
        "doc_id", (F.length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("virtual_slot"))


def level(slot_bytes: dict[int, int], shard_of: dict[int, int], shards: int) -> dict[int, int]:
    """Move slots until no move or swap-free step evens out the shards any further.

    ``shard_of`` is the map to edit; slots it lacks count as new.  Largest slots are placed
    first, each on the lightest shard, and a slot that already has a shard stays there while
    that shard is no fuller than its fair share.
    """
    fair = sum(slot_bytes.values()) / shards
    load, out = [0] * shards, {}
    order = sorted(slot_bytes, key=lambda slot: (-slot_bytes[slot], slot))
    movable = []
    for slot in order:
        home = shard_of.get(slot)
        if home is not None and home < shards and load[home] + slot_bytes[slot] <= fair:
            out[slot], load[home] = home, load[home] + slot_bytes[slot]
        else:
            movable.append(slot)
    for slot in movable:
        shard = min(range(shards), key=load.__getitem__)
        out[slot], load[shard] = shard, load[shard] + slot_bytes[slot]
    return out


def store_map(spark: SparkSession, shard_of: dict[int, int], folder: str, version: int) -> None:
    """Write one version of the map below ``folder``."""
    rows = spark.createDataFrame(sorted(shard_of.items()), "virtual_slot int, shard int")
    rows.coalesce(1).write.parquet(f"{folder}/version={version}")


def newest_map(spark: SparkSession, folder: str) -> tuple[int, dict[int, int]]:
    """The newest stored version of the map and its number; -1 and an empty map if there is none."""
    try:
        versions = spark.read.schema("virtual_slot int, shard int, version int").parquet(folder)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return -1, {}
        raise
    newest = versions.agg(F.max("version")).first()[0]
    return newest, {row.virtual_slot: row.shard for row in versions.where(F.col("version") == newest).collect()}


def shard_documents(documents: DataFrame, shards: int = 16, slots: int = SLOTS,
                    folder: str | None = None) -> DataFrame:
    """``(doc_id, size, text_crc32, virtual_slot, shard, place)``: shards of nearly equal bytes.

    ``place`` numbers the rows of a shard from 0 without gaps.  It is the sum of the
    counts of the shard's earlier slots plus the row's number within its slot, so no task
    sorts a whole shard.  Null ids share one slot; repeated rows take neighbouring places.

    The newest map in ``folder`` is edited to level the bytes over ``shards`` shards and stored as the
    next version; slots move only where that is needed.  Without a map it starts as slot modulo shards
    (version 0).  Only one line per slot, at most ``slots``, reaches the driver.
    """
    folder = folder or new_run_folder(documents.sparkSession, "slot-map")
    rows = with_slots(documents, slots)
    totals = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    spark = documents.sparkSession
    version, held = newest_map(spark, folder)
    if version < 0:
        version, held = 0, {slot: slot % shards for slot in range(slots)}
        store_map(spark, held, folder, version)
    unused = {slot: shard if shard < shards else slot % shards for slot, shard in held.items()}
    edited = unused | level({t.virtual_slot: t.bytes for t in totals}, held, shards)
    if edited != held:
        store_map(spark, edited, folder, version + 1)

    begins, filled = {}, [0] * shards
    for total in sorted(totals, key=lambda t: t.virtual_slot):
        begins[total.virtual_slot] = filled[edited[total.virtual_slot]]
        filled[edited[total.virtual_slot]] += total.rows
    placed = documents.sparkSession.createDataFrame(
        [(slot, edited[slot], begin) for slot, begin in begins.items()], "virtual_slot int, shard int, begin long")
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    return (rows.withColumn("nth", F.row_number().over(within) - 1)
                .join(F.broadcast(placed), "virtual_slot")
                .select("doc_id", "size", "text_crc32", "virtual_slot", "shard",
                        (F.col("begin") + F.col("nth")).alias("place")))


def shard_report(documents: DataFrame) -> DataFrame:
    """The 16-shard layout under the law of equal bytes."""
    return shard_documents(documents).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")

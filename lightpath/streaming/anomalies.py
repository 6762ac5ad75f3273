"""Attenuation anomalies: slices that depart from what their wave shaper lately reported.

Values with the same topic partition, device and frequency form a series in the order of
their offsets.  Every batch starts from the latest values of each series, which the batch
before it left in a table, so batches may be cut anywhere and repeated at any time.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lightpath.operators import decode
from lightpath.sources.topics import WSS_TOPIC
from lightpath.streaming.jobs import StreamSettings, records, sink_name, start
from lightpath.streaming.tables import slice_path, write_slice

SERIES = ("partition", "device_id", "frequency")
VALUE_SCHEMA = ("partition INT, offset BIGINT, pos INT, device_id BIGINT, frequency DOUBLE, port_number INT, "
                "attenuation DOUBLE")
ANOMALY_SCHEMA = f"{VALUE_SCHEMA}, expected DOUBLE"
# Values that a new one is compared with, and how many there must be.
LATEST, LEAST = 20, 10


def find_anomalies(values: DataFrame, sigmas: float = 3.0, least_difference: float = 0.1) -> DataFrame:
    """``values`` that differ from the mean of their predecessors by more than ``sigmas`` standard deviations."""
    before = Window.partitionBy(*SERIES).orderBy("offset", "pos").rowsBetween(-LATEST, -1)
    difference = F.abs(F.col("attenuation") - F.col("expected"))
    return values.select(
        "*", F.avg("attenuation").over(before).alias("expected"), F.stddev_samp("attenuation").over(before).alias("sigma"),
        F.count("attenuation").over(before).alias("earlier"),
    ).where((F.col("earlier") >= LEAST) & (difference > sigmas * F.col("sigma"))
            & (F.round(difference, 6) > least_difference)).drop("sigma", "earlier")


@dataclass
class AnomalySink:
    """Per batch, write the anomalies and the latest values of every series as slices of two tables.

    A record is new if its offset lies above the last one of its series: brokers deliver a
    partition in the order of offsets, so anything else is a repeated delivery.
    """

    anomalies: str
    recent: str
    sink: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        entries = decode.active_slices(decode.explode_entries(batch.dropDuplicates(["partition", "offset"]))).where(
            "frequency IS NOT NULL AND device_id IS NOT NULL AND attenuation IS NOT NULL")
        values = entries.select("partition", "offset", "pos", "device_id", "frequency", "port_number", "attenuation")
        if batch_id:
            known = spark.read.schema(VALUE_SCHEMA).parquet(slice_path(self.recent, f"{self.sink}-{batch_id - 1:012d}"))
            last = known.groupBy(*SERIES).agg(F.max("offset").alias("last"))
            fresh = values.join(last, list(SERIES), "left").where(F.col("last").isNull() | (F.col("offset") > F.col("last")))
            values = fresh.drop("last").select(*values.columns, F.lit(True).alias("new")).unionByName(
                known.withColumn("new", F.lit(False)))
        else:
            values = values.withColumn("new", F.lit(True))
        values = values.persist()
        try:
            load = f"{self.sink}-{batch_id:012d}"
            write_slice(find_anomalies(values).where("new").drop("new"), self.anomalies, load)
            newest = Window.partitionBy(*SERIES).orderBy(F.desc("offset"), F.desc("pos"))
            write_slice(values.drop("new").withColumn("nth", F.row_number().over(newest)).where(
                F.col("nth") <= LATEST).drop("nth"), self.recent, load)
        finally:
            values.unpersist()


def start_anomalies(spark: SparkSession, settings: StreamSettings, warehouse: str, checkpoint: str) -> StreamingQuery:
    """Wave shaper topic -> ``<warehouse>/attenuation_anomalies``."""
    snapshots = decode.wss_snapshots(records(spark, settings, WSS_TOPIC), distinct=False, precision=settings.precision)
    sink = AnomalySink(os.path.join(warehouse, "attenuation_anomalies"), os.path.join(warehouse, "recent_attenuation"),
                       sink_name(checkpoint))
    return start(snapshots, sink, checkpoint, settings, "attenuation_anomalies")

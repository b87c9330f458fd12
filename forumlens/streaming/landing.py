"""Landing the post topic in a stored table, every published post once.

Brokers deliver some records twice. A repeat has the value and timestamp of a record with a lower
offset in its partition, and may come days later, so the stream keeps a table of the digests of all records
that it has taken. It is partitioned by the day of the record: a batch compares its records with
those of their own days only, however long the topic's history is.

All tables are written per micro-batch under the batch's number, so a batch that runs again after a crash
replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.messages import decode_post_fields, value_text

TAKEN_SCHEMA = "partition int, offset long, digest string"
POST_STREAM_SCHEMA = ("partition int, offset long, ts timestamp, topic string, author string, "
                      "joinDate string, content string")
REJECTED_SCHEMA = "partition int, offset long, ts timestamp, value string"


def start_table(spark: SparkSession, schema: str, path: str) -> None:
    """Make sure that a table written per batch can be read before its first batch."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def first_deliveries(batch: DataFrame, batch_id: int, taken_path: str) -> DataFrame:
    """The records of a micro-batch that repeat no earlier one, in this batch or before.

    Offsets of a partition must arrive in ascending order, as brokers deliver them. Null values with equal
    timestamps repeat each other.
    """
    spark = batch.sparkSession
    start_table(spark, TAKEN_SCHEMA, f"{taken_path}/day=none/batch=-1")
    parts = [F.coalesce(F.unix_micros("timestamp").cast("string"), F.lit("-")), F.coalesce(F.hex("value"), F.lit("-"))]
    firsts = (batch.select("partition", "offset", F.sha2(F.concat_ws(":", *parts), 256).alias("digest"),
                           F.coalesce(F.date_format("timestamp", "yyyy-MM-dd"), F.lit("none")).alias("day"))
              .groupBy("partition", "day", "digest").agg(F.min("offset").alias("offset")))
    days = [r.day for r in firsts.select("day").distinct().collect()]       # a batch spans few days
    taken = (spark.read.schema(f"{TAKEN_SCHEMA}, day string, batch long").parquet(taken_path)
             .where(F.col("day").isin(days)))
    (firsts.join(taken.where(F.col("batch") < batch_id), ["partition", "day", "digest"], "left_anti")
     .withColumn("batch", F.lit(batch_id)).select("partition", "offset", "digest", "day", "batch")
     .write.partitionBy("day", "batch").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(taken_path))
    own = (spark.read.schema(f"{TAKEN_SCHEMA}, day string, batch long").parquet(taken_path)
           .where(F.col("day").isin(days) & (F.col("batch") == batch_id)))
    return batch.join(own.select("partition", "offset"), ["partition", "offset"], "left_semi")


def land_batch(batch: DataFrame, batch_id: int, store_path: str, rejected_path: str, taken_path: str) -> None:
    """Append a micro-batch of records to the post table, and the malformed ones to the quarantine."""
    text = value_text("value")
    fields = decode_post_fields(text)
    records = first_deliveries(batch, batch_id, taken_path).select(
        "partition", "offset", F.col("timestamp").alias("ts"), text.alias("value"),
        *[fields[name].alias(name) for name in ("topic", "author", "joinDate", "content", "malformed")])
    (records.where("NOT malformed").drop("value", "malformed")
     .write.mode("overwrite").parquet(f"{store_path}/batch={batch_id}"))
    (records.where("malformed").select("partition", "offset", "ts", "value")
     .write.mode("overwrite").parquet(f"{rejected_path}/batch={batch_id}"))

"""Broker topics: reading post messages and publishing results.

A topic is either a Kafka topic (``servers`` given; needs the Kafka connector
on the classpath) or a table in the broker's record layout stored as Parquet
(``key, value, topic, partition, offset, timestamp, timestampType``). Both
read as the same DataFrame, in batch or as a stream, so every downstream
operator is oblivious to where records come from.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from forumlens.functions.messages import decode_post_fields, value_text

RECORD_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])


def read_topic(spark: SparkSession, path: str | None = None, *, topic: str | None = None,
               servers: str | None = None, start: str = "earliest",
               streaming: bool = False, max_files_per_trigger: int | None = None,
               since: datetime | None = None) -> DataFrame:
    """Records of a topic, from the ``earliest`` offsets or only those arriving
    after the start (``latest``).

    For a stored topic read as a stream, ``latest`` takes the files written
    after ``since``, by default the moment of this call. A job that resumes
    from its checkpoint passes the moment of its first start, or it would miss
    what arrived while it was down; the jobs of ``streaming.jobs`` keep that moment.
    """
    if start not in ("earliest", "latest"):
        raise ValueError("start must be 'earliest' or 'latest'")
    if servers is not None:
        reader = spark.readStream if streaming else spark.read
        df = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", start))
        if not streaming:
            df = df.option("endingOffsets", "latest")
        return df.load()
    if streaming:
        reader = spark.readStream.schema(RECORD_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if _is_file(spark, path):
            # A single stored file: stream its folder, filtered to that file.
            parent, name = path.rstrip("/").rsplit("/", 1)
            df = reader.option("pathGlobFilter", name).parquet(parent)
        else:
            df = reader.parquet(path)
    else:
        df = spark.read.parquet(path)
    if start == "latest" and streaming:
        begun = since or datetime.now(timezone.utc)
        df = df.where(F.col("_metadata.file_modification_time") > F.lit(begun))
    elif start == "latest":
        # Everything stored so far was written before the subscription began.
        df = df.where(F.lit(False))
    return df


def _file_status(spark: SparkSession, path: str):
    """What a Hadoop file system says about ``path``, or None if nothing is there."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath) if fs.exists(hpath) else None


def _is_file(spark: SparkSession, path: str) -> bool:
    status = _file_status(spark, path)
    return status is not None and status.isFile()


def record_text(records: DataFrame) -> DataFrame:
    """``(partition, offset, value, timestamp)`` with the value as UTF-8 text."""
    return records.select("partition", "offset", value_text("value").alias("value"), "timestamp")


def decode_posts(records: DataFrame) -> DataFrame:
    """``(partition, offset, ts, topic, author, content, malformed)`` per record."""
    fields = decode_post_fields(value_text("value"))
    return records.select("partition", "offset", F.col("timestamp").alias("ts"),
                          *[fields[k].alias(k) for k in ("topic", "author", "content", "malformed")])


def malformed_records(records: DataFrame) -> DataFrame:
    """``(partition, offset, ts, value)`` of the records that are not one JSON
    object, with the raw value as text (null stays null)."""
    text = value_text("value")
    return (records.where(decode_post_fields(text)["malformed"])
            .select("partition", "offset", F.col("timestamp").alias("ts"), text.alias("value")))


def to_records(values: DataFrame, topic: str, partitions: int | None = None,
               timestamp=None, start_offset: int = 0) -> DataFrame:
    """Lay out message values as broker records for a file-backed topic.

    By default every Spark partition becomes one topic partition and a
    record's offset is its position in it, so no shuffle is needed. With
    ``partitions`` set, rows are hashed over that many topic partitions and
    numbered inside each (in ``_order`` when the frame carries that column).
    """
    ts = (timestamp if timestamp is not None else F.current_timestamp()).cast("timestamp")
    if partitions is None:
        pid = F.spark_partition_id()
        offset = (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
                  + F.lit(start_offset))
        laid = values.select("value", pid.alias("partition"), offset.alias("offset"))
    else:
        order = F.col("_order") if "_order" in values.columns else F.monotonically_increasing_id()
        base = values.withColumn("_o", order).withColumn(
            "partition", F.pmod(F.xxhash64("_o"), F.lit(partitions)).cast("int"))
        w = Window.partitionBy("partition").orderBy("_o")
        laid = base.select("value", "partition",
                           (F.row_number().over(w) - 1 + F.lit(start_offset)).alias("offset"))
    return laid.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.col("partition").cast("int"),
        F.col("offset").cast("long"),
        ts.alias("timestamp"),
        F.lit(0).alias("timestampType"))


def publish(values: DataFrame, topic: str, *, servers: str | None = None,
            path: str | None = None, partitions: int | None = None) -> None:
    """Send each row's ``value`` as one unkeyed message to a topic.

    With ``servers`` the Kafka sink is used; otherwise the records are
    appended to the Parquet topic table at ``path``, where each partition's offsets
    go on after its last record. A stored topic takes one publisher at a time.
    """
    if servers is not None:
        (values.select(F.col("value").cast("binary").alias("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
        return
    if path is None:
        raise ValueError("publish needs Kafka servers or a topic table path")
    records = to_records(values, topic, partitions)
    if _file_status(values.sparkSession, path) is not None:
        stored = values.sparkSession.read.schema(RECORD_SCHEMA).parquet(path)
        ends = stored.groupBy("partition").agg((F.max("offset") + 1).alias("end"))     # one row per topic partition
        records = (records.join(F.broadcast(ends), "partition", "left")
                   .withColumn("offset", F.col("offset") + F.coalesce("end", F.lit(0))).select(*RECORD_SCHEMA.names))
    records.write.mode("append").parquet(path)

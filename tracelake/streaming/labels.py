"""Upsert labels continuously as model replies arrive.

Each micro-batch of replies is parsed; rejected lines go to a quarantine table
(partition = epoch) and accepted labels are added to the
classification table with their rank, so a reply that arrives after a newer
reply for the same session never overwrites it, and a replayed batch changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracelake.session import materialize
from tracelake.plans import labelling as L

REPLY_SCHEMA = (
    "reply_id bigint, batch_name string, sent_ids array<string>, replied_at timestamp, response string, error string"
)


def reply_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REPLY_SCHEMA).option("recursiveFileLookup", "true")
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(source)


def classification_path(work: str) -> str:
    return f"{work.rstrip('/')}/classification"


def start_label_upserts(replies: DataFrame, label_lines: DataFrame | None, work: str, checkpoint: str,
                        available_now: bool = False, interval: str = "1 minute") -> StreamingQuery:
    spark = replies.sparkSession
    table = classification_path(work)
    quarantine = f"{work.rstrip('/')}/rejected_lines"

    def handle(batch: DataFrame, epoch: int) -> None:
        if epoch == 0 and label_lines is not None:
            L.upsert_into_table(spark, table, label_lines, None, batch=0)
        batch = materialize(batch)
        (
            L.rejected_reply_lines(batch).withColumn("epoch", F.lit(epoch).cast("bigint"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch")
            .parquet(quarantine)
        )
        L.upsert_into_table(spark, table, None, batch, batch=epoch + 1)

    writer = replies.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_classification(spark: SparkSession, work: str) -> DataFrame:
    return L.read_labels(spark, classification_path(work)).select(*L.CLASSIFICATION_COLUMNS)

"""The change feed as a batch or a streaming source.

Change records are read with a declared schema; nothing is inferred, so a
stream can start before any file has arrived and every micro-batch sees the
same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary import schemas


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Change records stored as Parquet at ``path`` (a file or a folder)."""
    return spark.read.schema(schemas.CHANGE_RECORD).parquet(path)


def stream_feed(
    spark: SparkSession,
    folder: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Change records arriving as Parquet files in ``folder``, as a stream.

    Progress (which files were read) lives in the query's checkpoint, so a
    restarted query reads only files it has not seen.
    """
    reader = spark.readStream.schema(schemas.CHANGE_RECORD).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


# Change records as a stream function delivers them: batches of records under
# "Records", each with its row images as nested JSON objects.
ENVELOPE = T.StructType(
    [
        T.StructField(
            "Records",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("seq", T.LongType()),
                        T.StructField("eventID", T.StringType()),
                        T.StructField("eventName", T.StringType()),
                        T.StructField("eventSourceARN", T.StringType()),
                        T.StructField(
                            "dynamodb",
                            T.StructType(
                                [
                                    T.StructField("ApproximateCreationDateTime", T.DoubleType()),
                                    T.StructField("Keys", T.StringType()),
                                    T.StructField("NewImage", T.StringType()),
                                    T.StructField("OldImage", T.StringType()),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)


def records_from_envelopes(envelopes: DataFrame) -> DataFrame:
    """Flatten batches of change records (``Records`` arrays) into one row per
    record in the change-record schema.

    Images declared as strings keep their JSON text, so the image decoder
    applies unchanged.  The arrival time is the modification time of the
    file that carried the batch; the creation time is the record's own
    approximate creation time (epoch seconds) when present.
    """
    arrived = F.to_utc_timestamp(F.col("_metadata.file_modification_time"), F.current_timezone())
    records = envelopes.select(
        F.explode("Records").alias("r"), arrived.cast("timestamp_ntz").alias("_arrived")
    )
    created = F.timestamp_seconds(F.col("r.dynamodb.ApproximateCreationDateTime"))
    return records.select(
        F.col("r.seq").alias("seq"),
        F.col("r.eventID").alias("event_id"),
        F.col("r.eventName").alias("event_name"),
        F.col("r.eventSourceARN").alias("source_arn"),
        F.to_utc_timestamp(created, F.current_timezone()).cast("timestamp_ntz").alias("created_at"),
        F.col("_arrived").alias("arrived_at"),
        F.col("r.dynamodb.Keys").alias("keys"),
        F.col("r.dynamodb.NewImage").alias("new_image"),
        F.col("r.dynamodb.OldImage").alias("old_image"),
    )


def read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Change-record batches stored as JSON files, flattened to change records."""
    return records_from_envelopes(spark.read.schema(ENVELOPE).json(path))


def stream_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Change-record batches arriving as JSON files, flattened, as a stream."""
    return records_from_envelopes(spark.readStream.schema(ENVELOPE).json(folder))

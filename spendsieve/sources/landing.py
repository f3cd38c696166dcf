"""The landing directory for incoming uploads.

An upload is processed only once a notification references it. A notification is a single-line JSON file under
``notices/`` that matches ``NOTIFICATION_SCHEMA``, written by an object store event hook or by this module. Streaming
notifications instead of data files lets a reused file name count as a new upload, which Spark's file source would skip.
"""

import json
import time
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, concat, lit, unix_micros, when

from spendsieve.functions.text import (
    parse_csv_fields,
    format_csv_line,
    json_object,
    has_unclosed_quote,
)
from spendsieve.operators.lookups import join_lookup
from spendsieve.operators.uploads import FEED_PREFIX
from spendsieve.sources.files import HadoopFileSystem, escape_glob

NOTIFICATION_SCHEMA = (
    "upload_id bigint, object_key string, uploaded_micros bigint, location string"
)
NOTIFICATION_ORDER = ("uploaded_micros", "upload_id")


def read_notifications(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read a landing directory's notifications as a stream."""
    HadoopFileSystem(spark).make_folder(f"{landing_dir}/notices")
    return spark.readStream.schema(NOTIFICATION_SCHEMA).json(f"{landing_dir}/notices")


def _iter_in_arrival_order(uploads: DataFrame) -> Iterator[Row]:
    """Iterate over uploads in arrival order, with each notification's JSON in the ``notice`` column."""
    notification = json_object("upload_id", "object_key", "uploaded_micros", "location")
    return (
        uploads.withColumn("notice", notification)
        .orderBy(*NOTIFICATION_ORDER)
        .toLocalIterator()
    )


def write_file_notifications(spark: SparkSession, landing_dir: str) -> int:
    """Write a notification for each new or overwritten file under ``raw/`` and return the number written.

    Files must appear atomically, as they do in an object store or when moved into place.
    """
    fs = HadoopFileSystem(spark)
    feed_dir = f"{landing_dir}/{FEED_PREFIX}"
    if not fs.exists(feed_dir):
        return 0
    listing = spark.read.load(
        escape_glob(feed_dir), format="binaryFile", recursiveFileLookup=True
    )
    uploads = listing.selectExpr(
        "shiftrightunsigned(xxhash64(path, modificationTime, length), 1) AS upload_id",
        f"concat('{FEED_PREFIX}', substr(path, {len(fs.qualified(feed_dir)) + 2})) AS object_key",
        "unix_micros(modificationTime) AS uploaded_micros",
        "path AS location",
    )
    fs.make_folder(f"{landing_dir}/notices")
    existing_notifications = spark.read.schema(NOTIFICATION_SCHEMA).json(
        escape_glob(f"{landing_dir}/notices")
    )
    return sum(
        fs.publish(f"{landing_dir}/notices/{upload.upload_id}.json", upload.notice)
        for upload in _iter_in_arrival_order(
            uploads.join(existing_notifications, "upload_id", "left_anti")
        )
    )


def write_multipart_notification(
    spark: SparkSession, landing_dir: str, object_key: str
) -> None:
    """Write a notification for an upload just stored under ``object_key`` as a directory of part files."""
    fs = HadoopFileSystem(spark)
    upload_id = uuid.uuid4().int >> 65
    metadata = {
        "upload_id": upload_id,
        "object_key": object_key,
        "uploaded_micros": time.time_ns() // 1000,
    }
    notification = metadata | {"location": fs.qualified(f"{landing_dir}/{object_key}")}
    fs.publish(f"{landing_dir}/notices/{upload_id}.json", json.dumps(notification))


def land_archive(uploads: DataFrame, lines: DataFrame, landing_dir: str) -> None:
    """Replay archived uploads into a landing directory, writing notifications in the original arrival order.

    Each upload is written as a directory of ordered part files, header first, so no task has to write a whole upload.
    Each archived line is one record, so lines with line breaks or unclosed quotes are re-quoted to parse as one record.
    """
    fs = HadoopFileSystem(uploads.sparkSession)
    delivery_id = uuid.uuid4().hex
    objects_dir = f"{landing_dir}/objects/{delivery_id}"
    matched_lines = join_lookup(
        lines, uploads.select("upload_id"), ["upload_id"], "left_semi"
    )
    needs_quoting = col("line_text").rlike("[\r\n]") | has_unclosed_quote("line_text")
    record = (
        when(needs_quoting, format_csv_line(parse_csv_fields("line_text")))
        .otherwise(col("line_text"))
        .alias("line_text")
    )
    matched_lines.orderBy("upload_id", "line_no").select(
        "upload_id", record
    ).write.partitionBy("upload_id").text(objects_dir)

    uploads_with_location = uploads.distinct().withColumns(
        {
            "uploaded_micros": unix_micros("uploaded_at"),
            "location": concat(lit(f"{objects_dir}/upload_id="), "upload_id"),
        }
    )
    for upload in _iter_in_arrival_order(uploads_with_location):
        fs.publish(
            f"{upload.location}/header.csv",
            "" if upload.header_line is None else f"{upload.header_line}\n",
        )
        fs.publish(
            f"{landing_dir}/notices/{upload.upload_id}-{delivery_id}.json",
            upload.notice,
        )

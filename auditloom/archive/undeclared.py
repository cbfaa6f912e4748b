"""Analyze record fields that are outside the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from auditloom.functions.json_text import get_integer_field, text_at
from auditloom.functions.times import utc_day
from auditloom.sources import envelopes

OBJECT_READ_ACTIONS = ("GetObject", "CopyObject")


def error_codes(files: DataFrame) -> DataFrame:
    """Compute error counts and rates per service and code, using the response's `errorCode` or else the record's."""
    record = col("record")
    response_error_code = text_at(record, "responseElements.errorCode")
    outcome_counts = (
        envelopes.explode_object_records(files)
        .groupBy(
            text_at(record, "eventSource").alias("event_source"),
            coalesce(response_error_code, text_at(record, "errorCode")).alias(
                "error_code"
            ),
        )
        .agg(
            count("*").alias("error_count"),
            count_if(response_error_code.isNull()).alias("record_level_count"),
        )
    )
    service_total = F.sum("error_count").over(Window.partitionBy("event_source"))
    return outcome_counts.withColumn(
        "error_rate", col("error_count") / service_total
    ).dropna(subset="error_code")


def bytes_read(files: DataFrame) -> DataFrame:
    """Aggregate reads, distinct objects and bytes sent per bucket, UTC day and source IP address."""
    record = col("record")
    # Prefilter before parsing: a file with a read action must contain "Object", unless the name uses Unicode escapes.
    text = col("json_text")
    candidates = files.filter(text.contains("Object") | text.contains("\\u"))
    read_events = (
        envelopes.explode_records(candidates)
        .filter(text_at(record, "eventName").isin(*OBJECT_READ_ACTIONS))
        .withColumn("bucket_name", text_at(record, "requestParameters.bucketName"))
        .dropna(subset="bucket_name")
    )
    return read_events.groupBy(
        "bucket_name",
        utc_day(envelopes.record_time(record)).alias("event_date"),
        text_at(record, "sourceIPAddress").alias("source_ip_address"),
    ).agg(
        count("*").alias("read_count"),
        count_distinct(text_at(record, "requestParameters.key")).alias(
            "unique_objects"
        ),
        coalesce(
            F.sum(get_integer_field(record, "additionalEventData.bytesTransferredOut")),
            lit(0),
        ).alias("bytes_out"),
    )

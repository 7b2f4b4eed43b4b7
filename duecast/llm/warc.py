"""Read and write web pages as WARC archives with payload deduplication."""

import json
import string
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.llm.scratch import skew_aware_join, keep
from duecast.llm.text import to_utf8_bytes
from duecast.llm.warc_source import WarcSource

PAGE_ID_FIELD = "WARC-Page-ID"
# Standard profile URI for a revisit record with an identical payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Base32 alphabets used by Spark and RFC 4648, respectively.
SPARK_DIGITS = string.digits + string.ascii_uppercase[:22]
RFC_DIGITS = string.ascii_uppercase + "234567"


def read_warc(
    spark: SparkSession,
    path: str,
    payload: bool = True,
    fields: Sequence[str] = (),
    where: Sequence[tuple] = (),
) -> DataFrame:
    """Read records from a WARC archive or a directory of archives. See ``WarcSource`` for the schema.

    ``where`` lists predicates on header columns, such as ``("record_type", "=", "response")``. They are
    pushed down to the reader, which skips the block of any record that fails one. Filtering, joining or
    reusing the returned DataFrame never changes what it reads. A corrupt archive fails the read.
    """
    _register_data_source(spark)
    partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    options = {
        "payload": payload,
        "fields": ",".join(fields),
        "maxPartitionBytes": partition_bytes,
    }
    return spark.read.load(path, "warc", where=json.dumps(list(where)), **options)


def write_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    **options,
) -> None:
    """Append one record per row of ``page_id``, ``url`` and ``html`` to the archives under ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is the
    response record and the others are revisit records referring to it. ``options`` are passed to ``WarcSource``.

    Null html is written as an empty payload, and long payloads are not truncated. A null url or id omits that
    field. Null ids sort lowest, and equal ids are distinguished by url. Exact duplicate rows produce
    duplicate records. Empty input produces an empty directory, and other columns are ignored.
    """
    _register_data_source(pages.sparkSession)
    payloads = pages.select(
        "page_id", "url", to_utf8_bytes("html").alias("payload")
    ).withColumn("sha1", F.sha1("payload"))
    keyed_df = payloads.withColumn(
        "record_id", _record_id(F.to_json(F.struct("page_id", "url", "sha1")))
    )
    originals = keep(
        keyed_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(
            F.count("*").alias("count"),
            F.max(F.struct("page_id", "record_id")).record_id.alias("original"),
        )
        .filter("count > 1")
    )
    is_revisit = F.col("original") != F.col("record_id")
    http_header = F.format_string(HTTP_HEADER_TEMPLATE, F.length("payload")).cast(
        "binary"
    )
    records = skew_aware_join(
        keyed_df, originals, ["sha1"], ["page_id"], "left"
    ).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        F.lit(
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ).alias("date"),
        F.col("url").alias("target_uri"),
        F.col("page_id").cast("string").alias(PAGE_ID_FIELD),
        F.concat(F.lit("sha1:"), _encode_base32(F.col("sha1"))).alias("payload_digest"),
        F.when(is_revisit, F.col("original")).alias("refers_to"),
        F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE).alias("WARC-Profile"),
        F.lit("application/http;msgtype=response").alias("content_type"),
        F.when(is_revisit, http_header)
        .otherwise(F.concat(http_header, "payload"))
        .alias("block"),
    )
    records.write.format("warc").options(**options).mode("append").save(path)


def read_page_inventory(spark: SparkSession, path: str) -> DataFrame:
    """List the pages in archives written by ``write_pages``, computing sizes and digests from the stored payloads.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1), ``record_type``,
    ``refers_to`` (a revisit's original page) and ``url``. If a revisit's original is missing, the columns
    derived from it are null.
    """

    def read_by_type(record_type: str, include_payload: bool) -> DataFrame:
        df = read_warc(
            spark,
            path,
            include_payload,
            [PAGE_ID_FIELD],
            where=[("record_type", "=", record_type)],
        )
        return df.withColumns(
            {"page_id": F.col("page_id").cast("long"), "url": F.col("target_uri")}
        )

    payload_exprs = [
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS sha1",
    ]
    responses = keep(
        read_by_type("response", True).selectExpr(
            "record_id", "record_type", "page_id", "url", *payload_exprs
        )
    )
    revisits = keep(
        read_by_type("revisit", False).selectExpr(
            "refers_to AS record_id", "record_type", "page_id", "url"
        )
    )
    targets = responses.selectExpr(
        "record_id", "page_id AS refers_to", "payload_bytes", "sha1"
    )
    originals = keep(
        revisits.groupBy("record_id")
        .count()
        .join(targets.dropDuplicates(["record_id"]), "record_id")
    )
    resolved_df = skew_aware_join(
        revisits, originals, ["record_id"], ["page_id"], "left"
    )
    return responses.unionByName(resolved_df, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        _encode_base32(F.col("sha1")).alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )


def _register_data_source(spark: SparkSession) -> None:
    if (
        not spark._jsparkSession.sessionState()
        .dataSourceManager()
        .dataSourceExists(WarcSource.name())
    ):
        spark.dataSource.register(WarcSource)


def _record_id(name: Column) -> Column:
    """Build a deterministic, name-based UUID so that retried tasks write the same ids."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _encode_base32(sha1: Column) -> Column:
    groups = [
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    return F.translate(F.concat(*groups), SPARK_DIGITS, RFC_DIGITS)

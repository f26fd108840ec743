"""A content-addressed web archive: every payload once, record headers apart, records rebuilt by joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quorum.llm.stored import stored

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "


def _uuid(*parts: Column) -> Column:
    """A record id that depends on the given columns only, in the form of a UUID."""
    digest = F.md5(F.concat_ws("\n", *parts))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def write_archive(pages: DataFrame, folder: str, date: str, least_shared: int = 1000) -> None:
    """Store one WARC record per row of `pages` (`page_id`, `url`, `html`) as two tables below `folder`.

    `payloads` has every distinct payload once (`address`: its SHA-256, `payload`: its bytes), and
    `headers` the exact header block of each record with the address of its payload.  Of
    records with equal payloads of at least `least_shared` bytes, that with the greatest
    page_id is a response and the others revisit it; all other records are responses.  Null
    counts as empty; of rows that repeat a page_id one is the response.  `date` is the
    WARC-Date of all records, like 2024-05-01T00:00:00Z.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumn("address", F.sha2("payload", 256))
    hashed.select("address", "payload").distinct().write.parquet(f"{folder}/payloads")
    rows = stored(
        hashed.select(
            "page_id", "url", "address", F.sha1("payload").alias("sha1"), F.octet_length("payload").cast("bigint").alias("n_bytes")
        ).withColumn("row", F.monotonically_increasing_id())
    )
    first = rows.where(F.col("n_bytes") >= least_shared).groupBy("address").agg(F.max(F.struct("page_id", "row")).alias("first"))
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "%0A")
    revisits = F.col("first").isNotNull() & (F.col("first.row") != F.col("row"))
    record = lambda page, row: _uuid(page.cast("string"), F.col("address"), row.cast("string"))
    http = F.concat(F.lit(HTTP), F.col("n_bytes").cast("string"), F.lit("\r\n\r\n"))
    fields = [
        ("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        ("WARC-Record-ID", record(F.col("page_id"), F.col("row"))),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", uri),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        ("WARC-Refers-To", F.when(revisits, record(F.col("first.page_id"), F.col("first.row")))),
        ("WARC-Profile", F.when(revisits, PROFILE)),
        ("Page-ID", F.col("page_id").cast("string")),
        ("Refers-To-Page-ID", F.when(revisits, F.col("first.page_id").cast("string"))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", (F.octet_length(http) + F.when(revisits, 0).otherwise(F.col("n_bytes"))).cast("string")),
    ]
    lines = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in fields])
    headers = rows.join(first, "address", "left").select("address", F.concat(lines, F.lit("\r\n\r\n"), http).alias("header"))
    headers.write.parquet(f"{folder}/headers")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Records of an archive, rebuilt from their headers and payloads.

    `record` has the bytes of the whole record, its `header` first; revisits get the payload of their response.
    `payload`, `payload_bytes` and `payload_digest` (SHA-1) are taken from these bytes.
    Every stored payload is checked against its address, so changed bytes raise an error.
    """
    good = F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload"))
    checked = F.coalesce(good, F.raise_error(F.lit("a stored payload does not match its digest")).cast("binary"))
    payloads = spark.read.parquet(f"{folder}/payloads").select("address", checked.alias("stored"))
    header = F.col("header").cast("binary")
    records = spark.read.parquet(f"{folder}/headers").join(payloads, "address").select("header", F.concat(header, "stored").alias("record"))
    payload = F.substring("record", F.octet_length("header") + 1, F.octet_length("record"))
    return records.withColumn("payload", payload).withColumns(
        {"payload_bytes": F.octet_length("payload").cast("bigint"), "payload_digest": F.sha1("payload")}
    )


def header_field(name: str) -> Column:
    """The value of a field of a record's header; null if there is none."""
    value = F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(value != "", value)


def write_warc_files(records: DataFrame, folder: str) -> None:
    """Write records as read from an archive to WARC files, gzipped; payloads must be UTF-8.

    Spark's text writer ends each row with the blank lines that end a record.
    """
    block = F.when(header_field("WARC-Type") == "revisit", "").otherwise(F.col("payload").cast("string"))
    records.select(F.concat("header", block)).write.text(folder, compression="gzip", lineSep="\r\n\r\n")

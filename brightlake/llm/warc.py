"""A content-addressed WARC archive.

An archive is a folder with two tables.  ``records`` keeps the exact header
block of every WARC record, and ``payloads`` keeps each distinct payload once,
under its SHA-256 digest.  The original records come back by joining the two.
A page whose payload is already told by another record becomes a ``revisit``
record that names that record and repeats its payload digest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.session import read_source, shared_root, work_dir

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE = "\r\n"


@dataclass(frozen=True)
class Archive:
    """Where the two tables of an archive lie."""

    folder: str

    @property
    def records(self) -> str:
        return f"{self.folder.rstrip('/')}/records"

    @property
    def payloads(self) -> str:
        return f"{self.folder.rstrip('/')}/payloads"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 digest of ``payload`` in upper-case base32, as WARC headers write it."""
    digest = F.sha1(payload)
    letters = []
    for start in range(1, 41, 5):  # 5 hex digits are 4 base32 digits
        bits = F.conv(F.substring(digest, start, 5), 16, 10).cast("int")
        letters += [F.lit(BASE32).substr(F.shiftright(bits, s).bitwiseAND(31) + 1, F.lit(1)) for s in (15, 10, 5, 0)]
    return F.concat(*letters)


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _header(first: Column) -> Column:
    """The header block of one record; ``first`` is the record that holds the payload, null for a response."""
    uri = F.regexp_replace(F.coalesce(F.col("url"), F.lit("")), r"[\x00-\x20\x7F]", "")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(_LINE))
    revisit = first.isNotNull()
    return F.concat(
        F.lit(f"WARC/1.1{_LINE}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id(F.col("page_id"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", uri),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(REVISIT_PROFILE)),
                                 line("WARC-Refers-To", _record_id(first["page_id"])))).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("n_bytes")).cast("string")),
        F.lit(_LINE),
    )


def write_archive(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", payload: str = "html",
                  min_revisit_bytes: int = 0) -> Archive:
    """Write one WARC record per row of ``pages`` into a new archive at ``folder``.

    Of records with equal payloads of at least ``min_revisit_bytes`` bytes the
    one with the largest id is the response and the others revisit it; shorter
    payloads are always responses.  A null payload counts as empty, a null url
    as an empty one, and a null id as smaller than any other.  Of rows that
    repeat the id as well, one is the response.  Equal payloads are stored once
    either way, and an empty table makes an empty archive.
    """
    spark = pages.sparkSession
    shared_root(spark)
    source = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"),
                          F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("payload"))
    digest = F.unhex(F.sha2("payload", 256)).alias("sha256")
    rows = source.select("page_id", "url", F.monotonically_increasing_id().alias("row"), digest,
                         sha1_base32(F.col("payload")).alias("sha1"),
                         F.octet_length("payload").cast("long").alias("n_bytes")).checkpoint()
    responses = (rows.filter(F.col("n_bytes") >= min_revisit_bytes).groupBy("sha256")
                 .agg(F.max(F.struct("page_id", "row")).alias("first")).checkpoint())
    first = F.when(F.col("first.row") != F.col("row"), F.col("first"))
    archive = Archive(folder)
    (rows.join(responses, "sha256", "left")
     .select(_header(first).cast("binary").alias("header"), "sha256").write.parquet(archive.records))
    (source.groupBy(digest).agg(F.first("payload").alias("payload")).write.parquet(archive.payloads))
    return archive


def read_archive(spark: SparkSession, archive: Archive) -> DataFrame:
    """The records of an archive, with their payloads: ``header, block, payload``.

    ``header`` and ``block`` followed by two line ends are the record's exact
    bytes; the block of a revisit is empty, while ``payload`` is the whole
    payload for both types.  A payload that no longer has its digest raises an
    error.
    """
    payloads = spark.read.parquet(archive.payloads)
    records = spark.read.parquet(archive.records)
    sound = F.unhex(F.sha2("payload", 256)) == F.col("sha256")
    payload = F.when(sound, F.col("payload")).otherwise(F.raise_error(F.lit("a stored payload has changed")))
    revisit = header_field(F.col("header"), "WARC-Type") == "revisit"
    return (records.join(payloads, "sha256").select("header", payload.alias("payload"))
            .select("header", F.when(revisit, F.lit(b"")).otherwise(F.col("payload")).alias("block"), "payload"))


def record_bytes() -> Column:
    """The exact bytes of a record of ``read_archive``, ready to be written to a .warc file."""
    return F.concat(F.col("header"), F.col("block"), F.lit((2 * _LINE).encode()))


def header_field(header: Column, name: str) -> Column:
    """The value of a named field of a WARC header block; null if it is missing."""
    value = F.regexp_extract(header.cast("string"), rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(value != "", value)


def _page_id(header: Column, field: str) -> Column:
    return F.nullif(F.regexp_extract(F.coalesce(header_field(header, field), F.lit("")), "^<urn:page:(.*)>$", 1),
                    F.lit("")).cast("long")


def archive_pages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, read the archive back, and describe each record: its payload, type and what it revisits."""
    archive = write_archive(read_source(spark, source_dir, "pages"), work_dir(spark, "warc"))
    header = F.col("header")
    return read_archive(spark, archive).select(
        _page_id(header, "WARC-Record-ID").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.regexp_replace(header_field(header, "WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        header_field(header, "WARC-Type").alias("record_type"),
        _page_id(header, "WARC-Refers-To").alias("refers_to"))

"""Fetched XML feed files: usability, record scan and typed flattening.

Each ``feed_files`` row holds one fetched document. A document is parsed once, inside the JVM,
with ``from_xml`` and a fixed all-text schema; records then flow as ordinary rows. A large document
is first divided between two records into smaller documents, so that no task parses it alone. Landing
the same file twice produces identical rows, so files are de-duplicated by ``file_id``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hygeo.functions.geometry import point
from hygeo.functions.text import lenient_decimal, lenient_int
from hygeo.session import broadcast_if_small, ship_package

RECORD_TAG = "EstablishmentDetail"

# Leaves read from each record, all as text: (column, element path).
RECORD_LEAVES = [
    ("fhrsid", "FHRSID"),
    ("business_name", "BusinessName"),
    ("business_type", "BusinessType"),
    ("rating_text", "RatingValue"),
    ("longitude_text", "Geocode/Longitude"),
    ("latitude_text", "Geocode/Latitude"),
    ("hygiene_text", "Scores/Hygiene"),
    ("structural_text", "Scores/Structural"),
    ("management_text", "Scores/ConfidenceInManagement"),
]

_S = T.StringType()
RECORD_SCHEMA = T.StructType([
    T.StructField("FHRSID", _S), T.StructField("BusinessName", _S), T.StructField("BusinessType", _S),
    T.StructField("RatingValue", _S),
    T.StructField("Geocode", T.StructType([T.StructField("Longitude", _S), T.StructField("Latitude", _S)])),
    T.StructField("Scores", T.StructType([T.StructField("Hygiene", _S), T.StructField("Structural", _S),
                                          T.StructField("ConfidenceInManagement", _S)])),
])
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("Establishments", T.StructType([T.StructField(RECORD_TAG, T.ArrayType(RECORD_SCHEMA))])),
    T.StructField("_corrupt_record", _S),
])
XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
               "ignoreSurroundingSpaces": "false"}

# Comments, processing instructions and white space, which may stand around the root element.
_MISC = r"(?:\s++|<!--[\s\S]*?-->|<\?[\s\S]*?\?>)"
# Name of the root element, after the prolog.
_ROOT_PATTERN = (rf"^(?:{_MISC}|<!DOCTYPE[^>\[]*+(?:\[[^\]]*+\]\s*+)?>)*+<([A-Za-z_][A-Za-z0-9_.:-]*+)")
_END_PATTERN = r"^\s*+>\z"
_EMPTY_ROOT_PATTERN = rf"{_ROOT_PATTERN}[^<>]*+(?<=/)>\z"
# What may follow the root. It goes first, as a comment may itself hold the root's closing tag.
_TRAILER_PATTERN = rf"(?<=>){_MISC}++\z"
# Characters at either end of a document that mostly show its root element's tags.
_END_CHARS = 1024

#: Bytes after which a document is divided.
PART_BYTES = 4 << 20
# What stands before the first record of a document that can be divided: the root's tag (1) with its
# name (2), and other elements (3).
_HEAD = re.compile(rb"(?s)(?:\s|<\?.*?\?>)*(<([A-Za-z_][\w.:-]*)[^<>]*>)((?:(?!<Establishments>|<!).)*)"
                   rb"<Establishments>\s*<EstablishmentDetail>")
_BETWEEN_RECORDS = re.compile(rb"</EstablishmentDetail>\s*(?=<EstablishmentDetail>)")


def _can_end(part: bytes) -> bool:
    """Whether a part that ends between two record tags ends outside of records, comments and the like."""
    pairs = ((b"<!--", b"-->"), (b"<![CDATA[", b"]]>"), (b"<?", b"?>"))
    return (part.count(b"<EstablishmentDetail>") == part.count(b"</EstablishmentDetail>")
            and b"</Establishments" not in part and all(part.rfind(a) <= part.rfind(b) for a, b in pairs))


def _parts(document: pa.Buffer, part_bytes: int) -> Iterator[bytes]:
    """The document as smaller ones with the same root, each with the next records.

    All are well-formed if the document is. One without records where they belong stays whole.
    """
    start, size, opening, closing = 0, part_bytes, b"", b""
    while start + size < document.size:
        text = document.slice(start, min(size + part_bytes, document.size - start)).to_pybytes()
        if not closing:
            head = _HEAD.match(text)
            if not head or len(re.findall(rb"<[^/]", head[3])) != len(re.findall(rb"</|/>", head[3])):
                break
            root, closing = head[1] + b"<Establishments>", b"</Establishments></" + head[2] + b">"
        found = _BETWEEN_RECORDS.search(text, size)
        if not found or not _can_end(text[:found.end()]):
            size *= 2
            continue
        yield opening + text[:found.end()] + closing
        start, size, opening = start + found.end(), part_bytes, root
    yield opening + document.slice(start).to_pybytes()


def _divider(part_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *others, xml = batch.columns
            for i, document in enumerate(xml):
                for part, text in enumerate(_parts(document.as_buffer(), part_bytes) if document.is_valid else [None]):
                    yield pa.RecordBatch.from_arrays(
                        [*(c.slice(i, 1) for c in others), pa.array([text], xml.type), pa.array([part], pa.int32())],
                        names=[*batch.schema.names, "part"])
    return run


def divided_files(feed_files: DataFrame) -> DataFrame:
    """The files with large documents divided: one row for each ``part``, numbered from 0, with ``has_body``.

    Parts are dealt over all shuffle partitions. The number is given, as Spark would otherwise join
    partitions by their compressed size, and documents take many times that once unpacked.
    """
    ship_package(feed_files.sparkSession)
    files = feed_files.select("file_id", "url", "fetched_at", "landed_at", "http_status", "xml")
    parts = files.mapInArrow(_divider(PART_BYTES), T.StructType([*files.schema.fields, T.StructField("part", T.IntegerType())]))
    return parts.withColumn("has_body", F.col("xml").isNotNull()).repartition(_partitions(feed_files), "file_id", "part")


def _partitions(feed_files: DataFrame) -> int:
    return int(feed_files.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread_files(feed_files: DataFrame) -> DataFrame:
    """The files dealt by file_id over all shuffle partitions, with ``has_body``.

    The number is given, as Spark would otherwise join partitions by their compressed size, and
    documents take many times that once unpacked. ``has_body`` is found while reading: without a
    step in between, Spark would drop the coalescing that keeps the readers few.
    """
    return feed_files.withColumn("has_body", F.col("xml").isNotNull()).repartition(_partitions(feed_files), "file_id")


def _closes_root(xml: Column) -> Column:
    """Whether nothing but comments, processing instructions and white space follows the root
    element: ``from_xml`` judges a document only up to the root's end.

    Patterns copy what they search, so the whole document is searched only if its ends don't tell.
    """
    name = F.regexp_extract(F.substring(xml, 1, _END_CHARS), rf"{_ROOT_PATTERN}(?=[^A-Za-z0-9_.:-])", 1)
    tail = F.regexp_replace(F.right(xml, F.lit(_END_CHARS)), r"\s++\z", "")
    plain = (name != "") & F.endswith(tail, F.concat(F.lit("</"), name, F.lit(">")))
    return F.when(plain, True).otherwise(_closes_root_anywhere(xml))


def _closes_root_anywhere(xml: Column) -> Column:
    """``_closes_root`` from the whole document."""
    root = F.regexp_extract(xml, _ROOT_PATTERN, 1)
    xml = F.regexp_replace(xml, _TRAILER_PATTERN, "")
    after = F.call_function("substring_index", xml, F.concat(F.lit("</"), root), F.lit(-1))
    return (root != "") & (after.rlike(_END_PATTERN) | xml.rlike(_EMPTY_ROOT_PATTERN))


def parsed_files(feed_files: DataFrame) -> DataFrame:
    """file_id, part, url, fetched_at, landed_at, http_status, reason, records.

    The document is parsed inside a generator so that filters on the outcome cannot be pushed
    below it, which would parse each document once per reference.

    ``reason`` is null for a usable file, else the first of 'http_status', 'no_body',
    'malformed'; all parts of a file have the same. ``records`` is the array of raw record structs
    of one part of a usable file, ``n_records`` their number in the whole file and ``n_before`` that
    in earlier parts.

    Repeated landings of a file are identical copies. They are dropped after parsing, as this sorts
    the rows of a task: records take far less room than documents.
    """
    parts = _parse(divided_files(feed_files)).dropDuplicates(["file_id", "part"]).repartition(_partitions(feed_files), "file_id")
    of_file = Window.partitionBy("file_id")
    earlier = of_file.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    size = F.size("records").cast("long")
    return parts.select(
        "file_id", "part", "url", "fetched_at", "landed_at", "http_status", F.max("reason").over(of_file).alias("reason"), "records",
        F.sum(size).over(of_file).alias("n_records"), F.coalesce(F.sum(size).over(earlier), F.lit(0)).alias("n_before"))


def _parse(files: DataFrame) -> DataFrame:
    doc = F.from_xml(F.col("xml"), DOCUMENT_SCHEMA, XML_OPTIONS)
    ok_status = F.col("http_status") == 200
    has_body = F.col("has_body")
    parsed = files.select("file_id", "part", "url", "fetched_at", "landed_at", "http_status",
                          "has_body",
                          F.explode(F.array(F.when(ok_status & has_body, doc))).alias("_doc"),
                          F.when(ok_status & has_body, _closes_root(F.col("xml"))).alias("_closed"))
    malformed = F.col("_doc._corrupt_record").isNotNull() | F.col("_doc").isNull() | ~F.col("_closed")
    reason = (F.when(~ok_status, "http_status").when(~F.col("has_body"), "no_body")
              .when(malformed, "malformed"))
    records = F.coalesce(F.col(f"_doc.Establishments.{RECORD_TAG}"), F.array().cast(T.ArrayType(RECORD_SCHEMA)))
    return parsed.select("file_id", "part", "url", "fetched_at", "landed_at", "http_status",
                         reason.alias("reason"), F.when(reason.isNull(), records).alias("records"))


def parsed_files_stream(feed_files: DataFrame) -> DataFrame:
    """``parsed_files`` for a stream: no de-duplication here (the stream de-duplicates by
    file_id in its state), and documents stay whole."""
    return _parse(spread_files(feed_files).withColumn("part", F.lit(0)))


def usable_files(feed_files: DataFrame) -> DataFrame:
    """Usable files with their record count: file_id, url, fetched_at, landed_at, n_records, records, part, n_before.

    A large file has a row for each part of its records; ``n_before`` counts those in earlier parts.
    """
    p = parsed_files(feed_files).filter(F.col("reason").isNull())
    return p.select("file_id", "url", "fetched_at", "landed_at", "n_records", "records", "part", "n_before")


def parse_errors(feed_files: DataFrame) -> DataFrame:
    """Unusable files with the first failing reason."""
    return parsed_files(feed_files).filter(F.col("reason").isNotNull() & (F.col("part") == 0)) \
        .select("file_id", "url", "fetched_at", "reason")


def latest_fetch(usable: DataFrame) -> DataFrame:
    """Per url, the usable file with the latest fetched_at (ties: larger file_id)."""
    best = F.max(F.struct("fetched_at", "file_id", "n_records")).alias("_best")
    out = usable.groupBy("url").agg(best)
    return out.select("url", F.col("_best.file_id").alias("file_id"),
                      F.col("_best.fetched_at").alias("fetched_at"),
                      F.col("_best.n_records").alias("n_records"))


def scan_records(files: DataFrame) -> DataFrame:
    """One row per record of the given usable files, with 1-based ``pos`` and its text leaves."""
    exploded = files.select("file_id", "url", "fetched_at", "n_before", F.posexplode("records").alias("_p", "_r"))
    leaves = [F.col("_r." + path.replace("/", ".")).alias(name) for name, path in RECORD_LEAVES]
    return exploded.select("file_id", "url", "fetched_at", (F.col("n_before") + F.col("_p") + 1).cast("int").alias("pos"), *leaves)


def flatten_records(scanned: DataFrame, *also: str) -> DataFrame:
    """Typed establishment rows with lenient numbers and the location and score gates, and the
    scanned columns named in ``also``."""
    lon = lenient_decimal(F.col("longitude_text"))
    lat = lenient_decimal(F.col("latitude_text"))
    has_loc = lon.isNotNull() & lat.isNotNull()
    gate = F.col("structural_text").isNotNull()
    short = T.ShortType()
    return scanned.select(
        "file_id", "pos",
        lenient_int(F.col("fhrsid"), T.LongType()).alias("id"),
        "business_name", "business_type",
        lenient_int(F.col("rating_text"), short).alias("rating_value"),
        F.when(has_loc, lat).alias("latitude"),
        F.when(has_loc, lon).alias("longitude"),
        F.when(gate, lenient_int(F.col("hygiene_text"), short)).alias("score_hygiene"),
        F.when(gate, lenient_int(F.col("structural_text"), short)).alias("score_structural"),
        F.when(gate, lenient_int(F.col("management_text"), short)).alias("score_management"),
        "url",
        F.when(has_loc, point(lon, lat)).alias("pt"), *also,
    )


def read_feed_documents(spark, paths: list[str] | str, manifest=None):
    """Scan XML feed files landed on storage, one row per record, with Spark's XML reader.

    Unlike a document held in one table cell, files on storage are split across tasks by the
    reader, so a very large feed is scanned in parallel. Each record carries its file path;
    ``manifest`` (file_path, url) maps files to their source address (a broadcast join, one
    row per file). Returns the columns of ``scan_records`` with ``file_path`` in place of
    ``file_id`` and without ``fetched_at``.
    """
    reader = (spark.read.format("xml").option("rowTag", RECORD_TAG).option("ignoreSurroundingSpaces", "false")
              .option("mode", "PERMISSIVE").schema(RECORD_SCHEMA))
    raw = reader.load(paths)
    leaves = [F.col(path.replace("/", ".")).alias(name) for name, path in RECORD_LEAVES]
    recs = raw.select(F.col("_metadata.file_path").alias("file_path"), *leaves)
    if manifest is not None:
        recs = recs.join(F.broadcast(manifest.select("file_path", "url")), "file_path", "left")
    else:
        recs = recs.withColumn("url", F.col("file_path"))
    return recs


def files_in_folder(spark, folder: str, manifest: DataFrame) -> DataFrame:
    """Fetched feed files of a folder as rows of ``feed_files``: each file is one document.

    ``manifest`` (file_name, file_id, url, fetched_at) says where each file came from. Files that it
    doesn't name are ignored, and entries without a file give no row. The manifest has one short row a
    file and is broadcast after a size check, so that file contents are not shuffled.
    """
    # Spark gives names percent-encoded, with a plus sign as it is.
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    read = spark.read.text(folder, wholetext=True).select(name.alias("file_name"), F.col("value").alias("xml"))
    known = broadcast_if_small(manifest.select("file_name", "file_id", "url", "fetched_at"))
    return read.join(known, "file_name").select("file_id", "url", "fetched_at", F.col("fetched_at").alias("landed_at"),
                                                F.lit(200).alias("http_status"), "xml")

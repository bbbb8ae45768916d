"""Raw deliveries on storage: listing delivered files and landing JSON envelope files of any size.

Listing uses Spark's ``binaryFile`` source with only path, length and modification time
selected, so file contents are never read. Names are kept as ``GATEWAY/file`` (the last two
path segments), the form the landed tables use.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.errors import DataQualityError
from kerbside.session import checkpoint_root, configure, new_run
from kerbside.sources.envelopes import RECORD_FIELDS, record_fields
from kerbside.sources.json_stream import EnvelopeReader
from kerbside.sources.manifest import SLICE_FILE_PATTERN
from kerbside.streaming.state import read_versions, write_version

_TAIL = r"([^/]+/[^/]+)\z"


def delivered_name(path: Column) -> Column:
    """``GATEWAY/file`` of a path."""
    return F.regexp_extract(path, _TAIL, 1)


def list_delivered_files(spark: SparkSession, root: str, pattern: str = "*.json*") -> DataFrame:
    """Delivered environment files below ``root`` as (file_name, gateway, slice_date, slice,
    size_bytes, received_at); slice parts are null for names outside the slice pattern."""
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
               .option("recursiveFileLookup", True).load(root)
               .select("path", "length", "modificationTime"))
    name = delivered_name(F.col("path"))
    matched = name.rlike(SLICE_FILE_PATTERN)
    return listing.select(
        name.alias("file_name"),
        F.regexp_extract(name, r"^([^/]+)/", 1).alias("gateway"),
        F.try_to_date(F.when(matched, F.regexp_extract(name, SLICE_FILE_PATTERN, 2)), "yyyy-MM-dd").alias("slice_date"),
        F.when(matched, F.regexp_extract(name, SLICE_FILE_PATTERN, 3)).alias("slice"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
    )


def _read_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of sorted pieces (source_file, size, piece), and per file a last row with its error."""
    names = ["source_file", "array", "pos", "element", "error"]
    types = [pa.string(), pa.int32(), pa.int64(), pa.string(), pa.string()]
    out, file, reader, held, left = [], None, None, "", 0

    def finish() -> None:
        # The separator is missing at the very end unless the file's size leaves room for it.
        end = held + "}" * (left == 1)
        out.extend((file, *r, None) for r in reader.read(end, last=True))
        if left not in (0, 1):
            reader.error = reader.error or "the file starts with a byte order mark or is not UTF-8"
        out.append((file, reader.array, None, None, reader.error))

    for batch in batches:
        for name, size, length, piece in zip(*(c.to_pylist() for c in batch.columns)):
            if name != file:
                if reader:
                    finish()
                file, reader, left = name, EnvelopeReader(), size
            else:
                out.extend((file, *r, None) for r in reader.read(held + "}"))
                left -= 1
            held = piece
            left -= length
        if len(out) > 1000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
            out.clear()
    if reader:
        finish()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


def envelope_file_elements(spark: SparkSession, root: str, pattern: str = "*.json", name=delivered_name) -> DataFrame:
    """(source_file, array, pos, element, error): the records of every envelope file below ``root``, as JSON text.

    Files are cut behind every closing brace, in parallel, and each file's pieces are put in order and read as a
    stream. So no task holds more than a record, and a file may be far larger than memory. A file's last row has no
    ``pos`` and tells why the file is not valid JSON (null if it is).
    """
    pieces = (spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", True).option("lineSep", "}").text(root)
              .select(name(F.col("_metadata.file_path")).alias("source_file"), F.col("_metadata.file_size").alias("size"),
                      F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("i"),
                      F.octet_length("value").alias("length"), "value"))
    return (pieces.repartition("source_file").sortWithinPartitions("source_file", "block", "i")
            .select("source_file", "size", "length", "value")
            .mapInArrow(_read_pieces, "source_file string, array int, pos long, element string, error string"))


def land_with_quarantine(spark: SparkSession, root: str, landing_dir: str, pattern: str = "*.json", fields=RECORD_FIELDS,
                        name=delivered_name) -> tuple[DataFrame, DataFrame]:
    """Land the envelope files below ``root``: all landed records, and all quarantined files with their errors.

    Records have ``source_file``, ``pos`` and ``fields`` as text. A file that is not exactly one JSON document gives
    no record. Files that ``landing_dir`` knows from an earlier landing are left out, so landing again adds nothing.
    """
    configure(spark)
    landing = landing_dir.rstrip("/")
    known = read_versions(spark, f"{landing}/elements")
    version = 0 if known is None else 1 + (known.agg(F.max("v")).first()[0] or 0)
    rows = envelope_file_elements(spark, root, pattern, name)
    if known is not None:
        rows = rows.join(known.where("pos is null").select("source_file").distinct(), "source_file", "left_anti")
    write_version(rows, f"{landing}/elements", version)
    landed = read_versions(spark, f"{landing}/elements")
    files = landed.where("pos is null").select("source_file", "array", "error")
    # Of an array that is named twice the last one counts.
    valid = landed.where("pos is not null").join(files.where("error is null").select("source_file", "array"), ["source_file", "array"], "left_semi")
    return record_fields(valid, fields), files.where("error is not null").select("source_file", "error")


def land_envelope_files(spark: SparkSession, root: str, landing_dir: str | None = None, pattern: str = "*.json") -> DataFrame:
    """Records of every envelope file below ``root`` (fields as text, with file and position).

    Fails on a file that is not valid JSON, naming every such file: a truncated delivery must not turn into
    silently missing readings. Without ``landing_dir`` the records land below the checkpoint root.
    """
    landing = landing_dir or new_run(f"{checkpoint_root(spark)}/kerbside/envelope_files")
    records, quarantine = land_with_quarantine(spark, root, landing, pattern)
    bad = sorted(r["source_file"] for r in quarantine.collect())
    if bad:
        raise DataQualityError(f"{len(bad)} files are not valid JSON: {', '.join(bad)}", bad)
    return records

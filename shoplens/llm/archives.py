"""Convert legacy ARC web archives to WARC, and read both.

An ARC file begins with a version block, whose second line names the fields of all
header lines after it: five in version 1, ten in version 2.  The last field of a header
line declares how many bytes follow.  WARC needs more than that, so record IDs, dates,
types and payload digests are worked out from what an ARC record holds, and payloads
that occur several times are stored once.

Spark reads and writes the files, so they can lie in any storage that it reaches.
Files must be compressed with gzip, as crawlers store them: Spark would cut others
anywhere.  Each task reads files from front to back and keeps one record in memory.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_1 = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
VERSION_2 = ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset",
             "Filename", "Archive-length"]
# Repeated payloads are broadcast up to this number, some 50 MB.
BROADCAST_PAYLOADS = 300_000
# Stands for a missing record number inside a record ID, which has 62 bits for numbers.
_NO_NUMBER = -(1 << 61)
_BATCH_BYTES = 8 << 20
_ARC = pa.schema([("archive", pa.string()), ("at", pa.int64()), ("url", pa.string()), ("ip", pa.string()),
                  ("archived", pa.string()), ("content_type", pa.string()), ("head", pa.binary()), ("payload", pa.binary()),
                  ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
_WARC = pa.schema([("record_type", pa.string()), ("record_id", pa.string()), ("number", pa.int64()), ("date", pa.string()),
                   ("url", pa.string()), ("refers_to", pa.string()), ("refers_to_number", pa.int64()), ("head", pa.binary()),
                   ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_())])


class _File:
    """The bytes of one file, as they arrive line by line."""

    def __init__(self, parts: Iterator[bytes]):
        self._parts, self._data, self._at = parts, b"", 0

    def _more(self) -> bool:
        parts, size = [self._data[self._at:]], 0
        # Fetching as much again as is waiting keeps long records from being copied over and over.
        while size <= len(parts[0]) and (part := next(self._parts, None)) is not None:
            parts.append(part)
            size += len(part)
        self._data, self._at = b"".join(parts), 0
        return size > 0

    def line(self) -> bytes | None:
        """The next line without its end, or None at the end of the file."""
        while (end := self._data.find(b"\n", self._at)) < 0:
            if not self._more():
                return None
        line, self._at = self._data[self._at:end], end + 1
        return line.removesuffix(b"\r")

    def take(self, size: int) -> bytes | None:
        """The next ``size`` bytes, or None if the file ends before."""
        while len(self._data) - self._at < size:
            if not self._more():
                return None
        self._at += size
        return self._data[self._at - size:self._at]


def _files(batches: Iterator[pa.RecordBatch]) -> Iterator[_File]:
    """The files whose lines a task reads."""
    def parts():
        for batch in batches:
            lines = zip(batch.column("file").to_pylist(), batch.column("value").to_pylist())
            for file, group in groupby(lines, lambda line: line[0]):
                yield file, b"\n".join([value for _, value in group]) + b"\n"

    for _, group in groupby(parts(), lambda part: part[0]):
        yield _File(part for _, part in group)


def _read(spark: SparkSession, path: str, parse, schema: pa.Schema) -> DataFrame:
    """Apply ``parse`` to every file below ``path``; it yields records, as dictionaries."""
    lines = spark.read.option("lineSep", "\n").text(path)
    if any(not name.endswith(".gz") for name in lines.inputFiles()):
        raise ValueError(f"{path} holds files that are not compressed with gzip")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for file in _files(batches):
            for row in parse(file):
                rows.append(row)
                size += 500 + len(row["payload"] or b"")
                if size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    names = {pa.string(): "string", pa.binary(): "binary", pa.int64(): "long", pa.bool_(): "boolean"}
    return (lines.select(F.col("value").cast("binary").alias("value"), F.xxhash64("_metadata.file_path").alias("file"))
                 .mapInArrow(records, ", ".join(f"{f.name} {names[f.type]}" for f in schema)))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _split_answer(block: bytes) -> tuple[bytes | None, bytes]:
    """The header block of a server's answer, if there is one, and the payload."""
    if not block.startswith(b"HTTP/"):
        return None, block
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[:end.end()], block[end.end():]) if end else (block, b"")


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all ARC files below ``path``, of either version.

    Returns (archive, at, url, ip, archived, content_type, head, payload, payload_bytes,
    payload_digest); ``archive`` and ``at`` name the file and the record's place in it, and
    the version block is record 0.  Without ``payloads`` these stay null but are described.
    Lines that are no header line where one is due are skipped, and so is a last record
    that ends before its declared length.
    """
    def parse(file: _File) -> Iterator[dict]:
        names, archive, at = VERSION_1, None, 0
        while (line := file.line()) is not None:
            text = line.decode("utf-8", "replace")
            opening = text.startswith("filedesc://")
            # A version block has the fields of version 1, whatever it announces; an address can hold spaces.
            due = VERSION_1 if opening else names
            fields = dict(zip(due, text.rsplit(" ", len(due) - 1)))
            length = fields.get("Archive-length", "")
            if not re.fullmatch("[0-9]+", length) or (block := file.take(int(length))) is None:
                continue
            head, payload = (None, block) if opening else _split_answer(block)
            if opening:
                archive, at = fields["URL"].removeprefix("filedesc://"), 0
                announced = block.decode("utf-8", "replace").split("\n")
                names = announced[1].split() if len(announced) > 1 and "Archive-length" in announced[1] else VERSION_1
            yield {"archive": archive, "at": at, "url": fields["URL"], "ip": fields["IP-address"],
                   "archived": fields["Archive-date"], "content_type": fields["Content-type"], "head": head,
                   "payload": payload if payloads else None, "payload_bytes": len(payload), "payload_digest": _digest(payload)}
            at += 1

    return _read(spark, path, parse, _ARC)


def _record_id(number: Column) -> Column:
    """A record ID that repeats for the same record only: a UUID of version 8 whose last 62 bits hold ``number``."""
    seed = F.sha1(F.concat_ws(" ", F.coalesce("archive", F.lit("")), "at", "url", "archived", "payload_digest"))
    low = F.coalesce(number, F.lit(_NO_NUMBER)).bitwiseAND((1 << 62) - 1).bitwiseOR(-(1 << 63))
    low = F.lower(F.hex(low))
    parts = [F.substring(seed, 1, 8), F.substring(seed, 9, 4), F.concat(F.lit("8"), F.substring(seed, 13, 3)),
             F.substring(low, 1, 4), F.substring(low, 5, 12)]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _number_in(record_id: str | None) -> int | None:
    """The number that ``_record_id`` put into a record ID; null for foreign IDs."""
    found = re.fullmatch(r"<urn:uuid:[0-9a-f]{8}-[0-9a-f]{4}-8[0-9a-f]{3}-([89ab][0-9a-f]{3})-([0-9a-f]{12})>", record_id or "")
    if not found:
        return None
    low = int(found[1] + found[2], 16) & (1 << 62) - 1
    number = low - (1 << 62) if low >> 61 else low
    return None if number == _NO_NUMBER else number


def convert_arc(spark: SparkSession, source: str, target: str, number: Column | None = None,
                min_revisit_bytes: int = 1) -> None:
    """Write the records of all ARC files below ``source`` as WARC files to the new folder ``target``.

    Each server answer becomes a ``response``, a version block a ``warcinfo``, and anything
    else a ``resource`` record.  Of answers with equal payloads of at least
    ``min_revisit_bytes``, the one with the largest ``number`` keeps the payload, and the
    others become ``revisit`` records that refer to it.  ``number`` is a column made from
    those of ``read_arc``, between -2 ** 61 and 2 ** 61, by default a hash of the record's
    place.  A missing one counts as smallest, and equal ones go by their place.
    """
    number = F.pmod(F.xxhash64("archive", "at"), F.lit(1 << 61)) if number is None else number
    answer = F.col("head").isNotNull()

    def described(records: DataFrame) -> DataFrame:
        return records.withColumn("number", number.cast("long")).withColumn("record_id", _record_id(F.col("number")))

    order = F.struct(F.coalesce("number", F.lit(_NO_NUMBER)), "archive", "at")
    repeated = (described(read_arc(spark, source, payloads=False)).where(answer & (F.col("payload_bytes") >= min_revisit_bytes))
                .groupBy("payload_digest").agg(F.max_by("record_id", order).alias("kept_id"), F.count(F.lit(1)).alias("times"))
                .where("times > 1").select("payload_digest", "kept_id").checkpoint())
    records = described(read_arc(spark, source))
    if repeated.limit(BROADCAST_PAYLOADS + 1).count() <= BROADCAST_PAYLOADS:
        records = records.join(F.broadcast(repeated), "payload_digest", "left")
    else:
        # A payload can fill a third of all records, so each one is dealt over 32 keys.
        part = F.explode(F.array(*map(F.lit, range(32)))).alias("part")
        records = (records.withColumn("part", F.pmod("at", F.lit(32)).cast("int"))
                          .join(repeated.select("*", part), ["payload_digest", "part"], "left"))
    revisit = answer & F.coalesce(F.col("kept_id") != F.col("record_id"), F.lit(False))
    record_type = (F.when(F.col("url").startswith("filedesc://"), "warcinfo").when(revisit, "revisit")
                    .when(answer, "response").otherwise("resource"))
    digits = F.rpad(F.regexp_extract("archived", r"^([0-9]{8,14})", 1), 14, "0")
    date = F.coalesce(F.try_to_timestamp(digits, F.lit("yyyyMMddHHmmss")), F.lit("1970-01-01").cast("timestamp"))
    block_bytes = F.coalesce(F.length("head"), F.lit(0)) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"))
    fields = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), field("WARC-Type", record_type), field("WARC-Record-ID", F.col("record_id")),
        field("WARC-Date", F.date_format(date, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.when(record_type == "warcinfo", field("WARC-Filename", F.col("archive"))).otherwise(field("WARC-Target-URI", F.col("url"))),
        F.when(~F.col("ip").isin("0.0.0.0", "-"), field("WARC-IP-Address", F.col("ip"))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        field("WARC-Payload-Length", F.col("payload_bytes")),
        F.when(revisit, field("WARC-Refers-To", F.col("kept_id"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(answer, "Content-Type: application/http; msgtype=response").otherwise(field("Content-Type", F.col("content_type"))),
        field("Content-Length", block_bytes), F.lit("\r\n"))
    empty = F.lit(b"")
    block = F.concat(fields.cast("binary"), F.coalesce("head", empty), F.when(revisit, empty).otherwise(F.col("payload")))
    # Two line breaks end a record, which is how the text writer separates its rows.
    (records.select(block.cast("string").alias("value")).write
            .option("lineSep", "\r\n\r\n").option("compression", "gzip").text(target))


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all WARC files below ``path``.

    Returns (record_type, record_id, number, date, url, refers_to, refers_to_number, head,
    payload, payload_bytes, payload_digest, intact).  Numbers are those given to
    ``convert_arc``, null in other IDs.  The size and digest of a payload are those of the
    stored bytes, or as declared where a record leaves its payload out; ``intact`` tells
    whether the stored bytes match the declared digest.
    """
    def parse(file: _File) -> Iterator[dict]:
        while (line := file.line()) is not None:
            if not line.startswith(b"WARC/"):
                continue
            fields = {}
            while line := file.line():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name.lower()] = value.strip()
            length = fields.get("content-length", "")
            if not re.fullmatch("[0-9]+", length) or (block := file.take(int(length))) is None:
                continue
            head, payload = _split_answer(block)
            digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
            left_out = fields.get("warc-type") == "revisit"
            size = fields.get("warc-payload-length") if left_out else len(payload)
            stored = None if left_out else _digest(payload)
            yield {"record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"),
                   "number": _number_in(fields.get("warc-record-id")), "date": fields.get("warc-date"),
                   "url": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
                   "refers_to_number": _number_in(fields.get("warc-refers-to")), "head": head,
                   "payload": payload if payloads and not left_out else None, "payload_bytes": None if size is None else int(size),
                   "payload_digest": stored or digest, "intact": None if left_out or not digest else stored == digest}

    return _read(spark, path, parse, _WARC)

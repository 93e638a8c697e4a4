"""Archive conversion: exact round trips of records with odd payloads.

All pages below are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from shoplens.llm import archives
from shoplens.llm.archives import VERSION_1, VERSION_2, convert_arc, read_arc, read_warc

PAYLOADS = [b"", b"\r\n\r\n", b"\n", b"x\r", b"x\r\n\r", b"\r\nWARC/1.1\r\n\r\n", b"filedesc://x 0 0 0 5\n", b"\xff\x00\xfe", "é\n日".encode(),
            b"same", b"same", b"", b"same", b"a\n" * 200_000, b"\x1f\x8b"]


def record(version, url, date, body):
    extra = " 200 - - 0 x.arc" if version == 2 else ""
    return f"{url} 192.0.2.1 {date} text/html{extra} {len(body)}\n".encode() + body + b"\n"


def write_arc(folder, name, version, records):
    """One ARC file, each record a gzip member of its own."""
    block = f"{version} 0 test\n{' '.join(VERSION_2 if version == 2 else VERSION_1)}\n".encode()
    first = f"filedesc://{name} 0.0.0.0 20200101000000 text/plain {len(block)}\n".encode() + block + b"\n"
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}.gz", "wb") as file:
        file.write(b"".join(gzip.compress(r) for r in [first, *records]))


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize("most", [300_000, 0])
@pytest.mark.parametrize("least", [0, 1, 5])
def test_conversion_keeps_every_record(spark, scratch_dir, monkeypatch, most, least):
    monkeypatch.setattr(archives, "BROADCAST_PAYLOADS", most)
    answer = lambda i, p: b"HTTP/1.0 200 OK\r\nNumber: %d\r\n\r\n" % i + p
    for version in (1, 2):
        numbered = [(i, p) for i, p in enumerate(PAYLOADS) if i % 2 == version - 1]
        records = [record(version, f"http://example.com/a b?{i}", "20210203040506", answer(i, p)) for i, p in numbered]
        records.insert(2, b"not a header line\n\n")
        if version == 2:
            records.append(record(version, "dns:example.com", "2021", b"192.0.2.1"))
            records.append(record(version, "http://example.com/cut", "x", b"HTTP/1.0 200 OK\r\n\r\n" + b"y" * 50)[:-20])
        write_arc(f"{scratch_dir}/arc", f"{version}.arc", version, records)
    number = F.regexp_extract(F.col("head").cast("string"), "Number: ([0-9]+)", 1)
    convert_arc(spark, f"{scratch_dir}/arc", f"{scratch_dir}/warc", F.when(number != "", number).cast("long"), least)
    rows = read_warc(spark, f"{scratch_dir}/warc").collect()
    assert sorted(r.record_type for r in rows if r.number is None) == ["resource", "warcinfo", "warcinfo"]
    assert len({r.record_id for r in rows}) == len(rows) == len(PAYLOADS) + 3
    found = {r.number: r for r in rows if r.number is not None}
    kept = {p: i for i, p in enumerate(PAYLOADS)}
    for i, p in enumerate(PAYLOADS):
        row, revisits = found[i], len(p) >= least and kept[p] != i
        assert (row.payload_bytes, row.payload_digest) == (len(p), digest(p))
        assert (row.record_type, row.refers_to_number) == (("revisit", kept[p]) if revisits else ("response", None))
        assert row.payload == (None if revisits else p) and row.intact == (None if revisits else True)
        assert row.refers_to == (found[kept[p]].record_id if revisits else None)
        assert (row.url, row.date) == (f"http://example.com/a b?{i}", "2021-02-03T04:05:06Z")


def test_repeated_and_missing_numbers(spark, scratch_dir):
    body = b"HTTP/1.0 200 OK\r\n\r\nx"
    write_arc(f"{scratch_dir}/arc", "1.arc", 1, [record(1, "http://example.com", "20210203040506", body)] * 3)
    for name, number in (("none", F.lit(None)), ("equal", F.lit(-5)), ("default", None)):
        convert_arc(spark, f"{scratch_dir}/arc", f"{scratch_dir}/{name}", number)
        rows = read_warc(spark, f"{scratch_dir}/{name}", payloads=False).where("record_type != 'warcinfo'").collect()
        assert sorted(r.record_type for r in rows) == ["response", "revisit", "revisit"]
        assert len({r.record_id for r in rows}) == 3
        assert name == "default" or {r.number for r in rows} == {None if name == "none" else -5}


def test_plain_and_empty_files(spark, scratch_dir):
    spark.range(3).selectExpr("string(id)").write.text(f"{scratch_dir}/plain")
    with pytest.raises(ValueError):
        read_arc(spark, f"{scratch_dir}/plain")
    write_arc(f"{scratch_dir}/arc", "1.arc", 1, [])
    convert_arc(spark, f"{scratch_dir}/arc", f"{scratch_dir}/warc")
    assert [r.record_type for r in read_warc(spark, f"{scratch_dir}/warc").collect()] == ["warcinfo"]

"""Find credentials in texts, by their form and by how little they compress.

Some secrets have a known form: an assignment to a name like ``password``, an
access key, a long run of hexadecimal digits.  Others are only recognised by
being random text in a sensitive place.  For those, every long mixed token soon
after a word like ``key`` or ``auth``, symbols included and across line breaks, is
compressed together with the text before it, with a dictionary of common
identifiers.  Known names and repeated text add few bytes, a secret adds nearly
its whole length.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_HEX_BYTES = bytes(1 if chr(b) in "0123456789abcdef" else 0 for b in range(256))

# Names that code uses around credentials; text made of them is not a secret.
IDENTIFIERS = """access_token refresh_token client_id client_secret private_key public_key api_key authorization
bearer credentials username password session_id request response headers config settings environment default
connection database production development localhost example placeholder changeme undefined function return
import export const string number boolean object array length value index result getElementById application
service account storage bucket region endpoint version signature certificate encryption algorithm base64 sha256
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 XXXXXXXXXXXXXXXX 0000000000000000"""
_STEMS = ("auth", "bearer", "credential", "private", "signature", "session", "cookie", "passphrase", "passw", "pwd",
          "secret", "token", "key")
_SENSITIVE = re.compile(rf"(?:{'|'.join(_STEMS)})\w*", re.IGNORECASE | re.ASCII)
# A name inside a token, as in key=value; the value follows.
_NAMED = re.compile(rf"""(?:{'|'.join(_STEMS)})\w*["']?[:=]""", re.IGNORECASE | re.ASCII)
_SHORTEST = 16
# Lines of base64, the last of any length, or any run of visible characters.
_TOKEN = re.compile(r"(?<![!-~])(?:[A-Za-z0-9+/]{40,}(?:\r?\n[A-Za-z0-9+/]{40,})*\r?\n[A-Za-z0-9+/]+={0,2}(?![!-~])"
                    rf"|[!-~]{{{_SHORTEST},}})")
_OPENING, _CLOSING = "\"'`([{<:=,;", "\"'`)]}>,;:.!?"
_REACH = 120  # characters from a sensitive word to the start of its token


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 identifiers: str = IDENTIFIERS, min_novelty: float = 0.8, context_chars: int = 200) -> DataFrame:
    """Return (doc_id, spans), one row per input row.

    ``spans`` is an array of (kind, start, end, novelty), ordered by start and then
    by kind; positions count code points and the end is exclusive.  Matches of the
    known forms are all kept.  Further tokens are added as ``novel`` when they hold
    letters and digits, overlap no other span and add at least ``min_novelty``
    compressed bytes per character to the ``context_chars`` before them.  Null
    texts have no spans; other columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        primed = _compressor(identifiers)
        for batch in batches:
            spans = [_spans(t or "", primed, min_novelty, context_chars) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, _SPANS)], ["doc_id", "spans"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {id_type}, spans array<struct<kind:string,start:long,end:long,novelty:double>>")


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                             ("novelty", pa.float64())]))


def _compressor(identifiers: str) -> zstandard.ZstdCompressor:
    """Shortens repeated text only: with these settings a small alphabet, as of base64, saves nothing."""
    params = zstandard.ZstdCompressionParameters.from_level(
        3, strategy=zstandard.STRATEGY_FAST, target_length=1, min_match=5, write_content_size=False)
    return zstandard.ZstdCompressor(compression_params=params, dict_data=zstandard.ZstdCompressionDict(
        identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))


def _candidates(text: str) -> Iterator[tuple[int, int]]:
    """Long tokens with letters and digits that follow a sensitive word."""
    words = [m.end() for m in _SENSITIVE.finditer(text)]
    for token in _TOKEN.finditer(text) if words else ():
        start, end = token.span()
        named = [m.end() for m in _NAMED.finditer(text, start, end)]
        before = bisect_right(words, start)
        if named:
            start = named[-1]
        elif not before or words[before - 1] < start - _REACH:
            continue
        value = text[start:end].lstrip(_OPENING)
        start, value = end - len(value), value.rstrip(_CLOSING)
        if len(value) >= _SHORTEST and re.search("[0-9]", value) and re.search("[A-Za-z]", value):
            yield start, start + len(value)


def _spans(text: str, primed: zstandard.ZstdCompressor, min_novelty: float, context_chars: int) -> list[dict]:
    found = []
    lowered = text.lower()
    if any(w in lowered for w in ("passw", "secret", "token", "api")):
        found += [(0, m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(1, *m.span()) for m in _ACCESS.finditer(text)]
    if b"\1" * 24 in text.encode("utf-8", "replace").translate(_HEX_BYTES):
        found += [(2, *m.span()) for m in _HEX.finditer(text)]
    known = list(found)
    if any(w in lowered for w in _STEMS):
        for start, end in _candidates(text):
            if all(end <= a or start >= b for _, a, b in known) and \
                    _novelty(text, start, end, primed, context_chars) >= min_novelty:
                found.append((3, start, end))
    return [{"kind": KINDS[kind], "start": start, "end": end,
             "novelty": _novelty(text, start, end, primed, context_chars)}
            for kind, start, end in sorted(found, key=lambda s: (s[1], s[0]))]


def _novelty(text: str, start: int, end: int, primed: zstandard.ZstdCompressor, context_chars: int) -> float:
    """Bytes that a span adds to the compressed text before it, per byte of the span."""
    before = text[max(0, start - context_chars):start].encode("utf-8", "replace")
    span = text[start:end].encode("utf-8", "replace")
    return (len(primed.compress(before + span)) - len(primed.compress(before))) / len(span)

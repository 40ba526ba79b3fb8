"""Derived WARC records: from each response, one record of metadata and one of plain text.

Both refer to the response by its record id and carry its address and date; the metadata keeps
its HTTP headers and digests.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DERIVED = ("array<struct<record_id: string, warc_type: string, refers_to: string, target_uri: string, "
           "date: string, block_digest: string, record: binary>>")

_HIDDEN = re.compile(r"(?is)<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)")
_BREAKS = re.compile(r"(?i)</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|section|article|nav|header|footer|title|head|body|pre|blockquote)\b[^>]*>")
_TAG = re.compile(r"<[!/a-zA-Z][^>]*>")
_BLANKS = re.compile(r"[ \t\r\f\v\xa0]+")


def html_to_text(page: str) -> str:
    """The visible text of a page, one line for each block."""
    page = _TAG.sub("", _BREAKS.sub("\n", _HIDDEN.sub(" ", page)))
    lines = (_BLANKS.sub(" ", line).strip() for line in html.unescape(page).split("\n"))
    return "\n".join(line for line in lines if line)


def parse_headers(block: bytes) -> tuple[str, list[tuple[str, str]]]:
    """First line and header fields of a block; lines that continue a field are joined to it."""
    first, *lines = re.sub(rb"\r?\n[ \t]+", b" ", block).decode("utf-8", "replace").splitlines() or [""]
    return first, [(name.strip(), value.strip()) for name, colon, value in (line.partition(":") for line in lines) if colon]


def field(headers: list[tuple[str, str]], name: str) -> str:
    return next((value for key, value in headers if key.lower() == name.lower()), "")


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def unpacked(body: bytes) -> bytes:
    """What all members of a gzip or deflate body hold together; bytes after the last one are ignored."""
    parts = []
    while body:
        member = zlib.decompressobj(47)
        try:
            parts.append(member.decompress(body))
        except zlib.error:
            if not parts:
                raise
            break
        body = member.unused_data
    return b"".join(parts)


def _text_of(body: bytes, http: list[tuple[str, str]]) -> str | None:
    """The plain text of an HTTP body; None where it is no text or cannot be unpacked."""
    kind = field(http, "Content-Type").lower()
    if kind and not kind.startswith(("text/", "application/xhtml")):
        return None
    encoding = field(http, "Content-Encoding").lower()
    if encoding in ("gzip", "x-gzip", "deflate"):
        try:
            body = unpacked(body)
        except zlib.error:
            return None
    elif encoding not in ("", "identity"):
        return None
    charset = re.search(r"charset=[\"']?([\w-]+)", kind)
    try:
        page = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = body.decode("utf-8", "replace")
    return page if kind.startswith("text/plain") else html_to_text(page)


def _record(kind: str, source: list[tuple[str, str]], content_type: str, block: bytes) -> dict:
    refers_to = field(source, "WARC-Record-ID")
    made = {"record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} of {refers_to}')}>", "warc_type": kind,
            "refers_to": refers_to, "target_uri": field(source, "WARC-Target-URI"), "date": field(source, "WARC-Date"),
            "block_digest": digest(block)}
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {made['record_id']}", f"WARC-Refers-To: {refers_to}",
             f"WARC-Target-URI: {made['target_uri']}", f"WARC-Date: {made['date']}",
             f"WARC-Block-Digest: {made['block_digest']}", f"Content-Type: {content_type}", f"Content-Length: {len(block)}"]
    return made | {"record": "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"}


def derive(record: bytes | None) -> list[dict]:
    """The metadata and conversion records of one response record.

    Anything else (null, another record type, no record id) gives none; a response whose body is
    not text gives metadata only. Ids follow from the source's, so that a rerun makes the same.
    """
    head, _, block = (record or b"").partition(b"\r\n\r\n")
    version, source = parse_headers(head)
    if not version.startswith("WARC/") or field(source, "WARC-Type") != "response" or not field(source, "WARC-Record-ID"):
        return []
    length = field(source, "Content-Length")
    block = block[:int(length)] if length.isdigit() else block.removesuffix(b"\r\n\r\n")
    http_head, _, body = block.partition(b"\r\n\r\n")
    status, http = parse_headers(http_head)
    fields = [("http-status", status), *((f"http-header-{name.lower()}", value) for name, value in http),
              ("source-block-digest", field(source, "WARC-Block-Digest") or digest(block)),
              ("source-payload-digest", field(source, "WARC-Payload-Digest") or digest(body)),
              ("source-content-length", str(len(body)))]
    made = [_record("metadata", source, "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields).encode())]
    text = _text_of(body, http)
    if text is not None:
        made.append(_record("conversion", source, "text/plain; charset=UTF-8", text.encode()))
    return made


def derived_records(responses: DataFrame) -> DataFrame:
    """One row for each derived record, with the other columns of ``responses`` before its own.

    ``responses`` has the bytes of one WARC record in ``record``; columns named like those of a
    derived record are left out.
    """
    def derive_all(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for records in batches:
            yield pd.Series([derive(record) for record in records])

    own = {"record_id", "warc_type", "refers_to", "target_uri", "date", "block_digest", "record"}
    others = [F.col(f"`{name}`") for name in responses.columns if name.lower() not in own]
    return responses.select(*others, F.pandas_udf(derive_all, DERIVED)("record").alias("__made")).select(
        *others, F.inline("__made"))

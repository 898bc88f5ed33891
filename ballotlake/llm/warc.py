"""Derivative records of web archives: link metadata and plain text.

Each archived response gives two WARC records that refer to it: ``metadata``
with its title, outgoing links, source headers and digests, and ``conversion``
with the page's text.  ``write_warc`` writes records as WARC files.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlake.llm.html_text import read_page

DERIVED = ("record_id string, record_type string, refers_to string, target_uri string, warc_date string, "
           "source_block_digest string, source_payload_digest string, block_digest string, content_type string, "
           "content_length long, content string")
NAMESPACE = uuid.UUID("5f1b6c1e-6a8e-4b7e-9d55-0d6f3c1f7a10")
END = "\r\n\r\n"


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as WARC headers give it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """Status line, headers (lower-case names; repeated ones joined by commas) and payload."""
    head, gap, payload = block.partition(b"\r\n\r\n")
    if not gap:
        head, gap, payload = block.partition(b"\n\n")
    status, *lines = head.decode("latin-1").splitlines() or [""]
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            headers[name] = f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
    return status, headers, payload


def decode_payload(payload: bytes, content_type: str) -> str:
    """Text in the declared character set, or UTF-8; undecodable bytes are replaced."""
    named = re.search(r"charset=[\"']?([\w.:-]+)", content_type, re.I)
    try:
        return payload.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def _absolute(base: str, link: str) -> str:
    try:
        return urljoin(base, link)
    except ValueError:
        return link


def derive(record_id: str | None, uri: str | None, date: str | None, block: bytes | None) -> list[tuple]:
    """The metadata and the conversion record of one response."""
    block = block or b""
    status, headers, payload = split_response(block)
    page = read_page(decode_payload(payload, headers.get("content-type", "")))
    whole, body = digest(block), digest(payload)
    links = list(dict.fromkeys(_absolute(uri or "", link) for link in page.links))
    about = {"status": status, "headers": headers, "title": page.title, "links": links,
             "block_digest": whole, "payload_digest": body}
    rows = []
    for kind, content_type, content in (
            ("metadata", "application/json", json.dumps(about, ensure_ascii=False, sort_keys=True)),
            ("conversion", "text/plain", "\n".join(text for _, text in page.blocks))):
        data = content.encode("utf-8", "replace")
        name = uuid.uuid5(NAMESPACE, f"{kind} {record_id} {uri} {date} {whole}")
        rows.append((f"<urn:uuid:{name}>", kind, record_id, uri, date, whole, body, digest(data), content_type,
                     len(data), data.decode()))
    return rows


def derivative_records(responses: DataFrame) -> DataFrame:
    """Two rows for each row of ``responses(record_id, target_uri, warc_date, block)``.

    ``block`` is the archived HTTP response with its headers.  Ids derive from
    the source record, so reruns agree and repeated rows give equal records.
    Null and empty blocks give records with empty contents; null ids, addresses
    and dates stay null.  Other columns are ignored.
    """
    names = [column.split()[0] for column in DERIVED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                columns = [c.to_pylist() for c in batch.slice(low, 500).columns]
                rows = [row for response in zip(*columns) for row in derive(*response)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64() if n == "content_length" else pa.string())
                     for n, c in zip(names, zip(*rows))], names)

    return responses.select(*[F.col(c).cast("string") for c in ("record_id", "target_uri", "warc_date")],
                            F.col("block").cast("binary")).mapInArrow(run, DERIVED)


def write_warc(records: DataFrame, path: str, compression: str | None = None) -> None:
    """Write derivative records as WARC 1.1 files, one for each partition."""
    header = [("WARC-Type", "record_type"), ("WARC-Record-ID", "record_id"), ("WARC-Refers-To", "refers_to"),
              ("WARC-Target-URI", "target_uri"), ("WARC-Date", "warc_date"), ("WARC-Block-Digest", "block_digest"),
              ("Content-Type", "content_type"), ("Content-Length", "content_length")]
    lines = [F.concat(F.lit(f"{name}: "), F.col(column).cast("string")) for name, column in header]
    # concat_ws leaves out the headers that are null; the separator of the files ends each record.
    record = F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(END), F.col("content"))
    records.select(record.alias("value")).write.option("lineSep", END).option(
        "compression", compression or "none").text(path)

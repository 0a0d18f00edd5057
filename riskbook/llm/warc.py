"""Derived WARC records: metadata and plain text for archived web responses.

Every response record gives two records that refer to it by its id: a ``metadata`` record with the
source's own headers, title and links, and a ``conversion`` record with the page as plain text.  Both carry
the digest of the source's payload and one of their own block.  Record ids follow from the source's
id, so a repeated run gives the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbook.llm.common import text_slices

COLUMNS = ("type", "record_id", "refers_to", "target_uri", "date", "content_type", "source_digest", "block_digest", "block")

UNSEEN = re.compile(r"(?is)<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)")
ATTRIBUTES = r"""(?:[^<>"']|"[^"<]*"|'[^'<]*')*+>"""
BREAK = re.compile(r"(?i)</?(?:p|div|br|hr|li|ul|ol|dl|dt|dd|h[1-6]|table|tr|article|section|nav|header|footer|main|aside|pre|form"
                   rf"|blockquote|body|figure|figcaption|option)\b{ATTRIBUTES}")
TAG = re.compile(rf"</?[a-zA-Z]{ATTRIBUTES}|<[!?/a-zA-Z][^<>]*>")
TITLE = re.compile(r"(?is)<title\b[^>]*>(.*?)</title\s*>")
LINK = re.compile(r"""(?i)<a\b[^<>]*?\bhref\s*=\s*(?:"([^"<>]*)"|'([^'<>]*)'|([^\s"'<>]+))""")


def plain_text(page: str) -> str:
    """The visible text of an HTML page: a line for each block element, single spaces, no empty lines."""
    text = TAG.sub("", BREAK.sub("\n", UNSEEN.sub(" ", page)))
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as WARC files write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def source_fields(headers: str, page: str, uri: str) -> str:
    """The block of a metadata record: the source's status line and headers in their order, then title and links."""
    lines = [line for line in headers.replace("\r\n", "\n").split("\n") if line.strip()]
    fields = [f"source-status: {lines.pop(0)}"] if lines and ":" not in lines[0] else []
    fields += [f"source-header: {line}" for line in lines]
    if title := TITLE.search(page):
        fields.append("title: " + " ".join(html.unescape(title[1]).split()))
    for link in dict.fromkeys(html.unescape("".join(filter(None, m.groups()))).strip() for m in LINK.finditer(page)):
        try:
            fields.append("outlink: " + " ".join(urljoin(uri, link).split()))
        except ValueError:  # not an address
            continue
    return "".join(f"{field}\r\n" for field in fields)


def derived_records(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record (COLUMNS) for each row of ``record_id, target_uri, date, headers, payload``.

    ``headers`` is the HTTP status line and headers, ``payload`` the page as text.  Nulls count as empty;
    a response without an id gives records that refer to nothing and are named for its address and
    payload.  An optional column ``source_digest`` has the digests of the sources' payloads as archived, which
    are kept as they are; where it is null, the digest is that of the payload's text in UTF-8.  Repeated responses give repeated records with equal ids.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "payload"):
            out = {name: [] for name in COLUMNS}
            for row in rows.to_pylist():
                page, uri = row["payload"] or "", row["target_uri"] or ""
                source = row["source_digest"] or digest(page.encode("utf-8", "replace"))
                for kind, content_type, block in (
                        ("metadata", "application/warc-fields", source_fields(row["headers"] or "", page, uri)),
                        ("conversion", "text/plain; charset=utf-8", plain_text(page))):
                    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{row['record_id'] or uri + ' ' + source} {kind}")
                    values = (kind, f"<urn:uuid:{name}>", row["record_id"], row["target_uri"], row["date"], content_type,
                              source, digest(block.encode("utf-8", "replace")), block)
                    for column, value in zip(out.values(), values):
                        column.append(value)
            yield pa.RecordBatch.from_pydict({name: pa.array(v, pa.string()) for name, v in out.items()})

    columns = ("record_id", "target_uri", "date", "headers", "payload")
    known = F.col("source_digest") if "source_digest" in responses.columns else F.lit(None)
    return responses.select(*(F.col(c).cast("string") for c in columns), known.cast("string").alias("source_digest")).mapInArrow(run, ", ".join(f"{c} string" for c in COLUMNS))


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as WARC 1.1 files, compressed with gzip."""
    fields = {"WARC-Type": "type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to", "WARC-Target-URI": "target_uri",
              "WARC-Date": "date", "WARC-Source-Payload-Digest": "source_digest", "WARC-Block-Digest": "block_digest",
              "Content-Type": "content_type"}
    head = [F.concat(F.lit(f"{name}: "), F.col(column), F.lit("\r\n")) for name, column in fields.items()]
    size = F.concat(F.lit("Content-Length: "), F.octet_length("block"), F.lit("\r\n\r\n"))
    record = F.concat_ws("", F.lit("WARC/1.1\r\n"), *head, size, "block")
    # Two line ends close a record.
    records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)

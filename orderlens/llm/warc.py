"""Derived WARC records: metadata and plain text for each archived response.

Every response record yields a ``metadata`` record with its source headers, title and links
as JSON, and, where its payload is text, a ``conversion`` record with the plain text. Both
refer to the response by ``WARC-Refers-To``, keep its date and target, and carry their own
digests. Identifiers are derived from the response's, so a repeated run gives the same ones.

Concatenating the ``record`` column of the result gives a valid WARC file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DERIVED = (
    "warc_type string, record_id string, refers_to string, target_uri string, warc_date string, "
    "source_digest string, block_digest string, block binary, record binary"
)
_FIELDS = ["warc_type", "record_id", "refers_to", "target_uri", "warc_date", "source_digest", "block_digest"]

# A head need not be closed: it ends before the first text or element that cannot stand in one.
_HEAD = (
    r"<head\b[^>]*>(?:\s+|<!--.*?(?:-->|\Z)|<(script|style|template|noscript|noframes)\b.*?(?:</\2\s*>|\Z)"
    r"|<title\b[^>]*>(?:(?:(?!</head\b|<body\b|<title\b).)*?</title\s*>|[^<]*)"
    r"|<(?:base|basefont|bgsound|head|html|link|meta)\b[^>]*>|<[!?][^>]*>|</(?!(?:head|body|html|br)\b)[^>]*>)*+"
)
# Elements whose content is not shown as text, and those that end a line.
_HIDDEN = re.compile(rf"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)|{_HEAD}", re.S | re.I)
_BREAK = re.compile(
    r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre"
    r"|section|table|td|th|tr|ul)\b[^>]*>", re.I,
)
_TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
_TITLE, _TITLE_END = re.compile(r"<title\b[^>]*>", re.I), re.compile(r"</title\s*>", re.I)
# A link's whole tag comes first, so that no text is searched for an address more than once.
_LINK = re.compile(r"""<a\s(?:"[^"<]*"|'[^'<]*'|[^>])*+>""", re.I)
_ADDRESS = re.compile(r"""\bhref\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_OPENING = re.compile(r"</?[a-zA-Z!?]")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.I)


def digest(data: bytes) -> str:
    """A WARC digest: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _headers(head: bytes) -> tuple[str, list[tuple[str, str]]]:
    """The first line, and the fields after it; a continued line belongs to the field before."""
    lines = re.sub(rb"\r?\n[ \t]+", b" ", head).decode("utf-8", "replace").splitlines()
    pairs = [line.partition(":") for line in lines[1:] if ":" in line]
    return (lines or [""])[0], [(name.strip(), value.strip()) for name, _, value in pairs]


def _get(fields: list[tuple[str, str]], name: str) -> str | None:
    return next((value for key, value in fields if key.lower() == name.lower()), None)


def _split(data: bytes) -> tuple[bytes, bytes]:
    """What stands before and after the first empty line."""
    at = re.search(rb"\r?\n\r?\n", data)
    return (data[: at.start()], data[at.end() :]) if at else (data, b"")


def _unchunked(body: bytes) -> bytes:
    parts = []
    while match := re.match(rb"([0-9a-fA-F]+)[^\r\n]*\r?\n", body):
        size = int(match[1], 16)
        parts.append(body[match.end() : match.end() + size])
        if not size:
            break
        body = body[match.end() + size :].lstrip(b"\r\n")
    return b"".join(parts)


def payload(fields: list[tuple[str, str]], body: bytes) -> bytes:
    """The body without its transfer and content encoding; as it is if that is damaged."""
    try:
        if "chunked" in (_get(fields, "Transfer-Encoding") or "").lower():
            body = _unchunked(body)
        encoding = (_get(fields, "Content-Encoding") or "").lower()
        if "gzip" in encoding:
            return gzip.decompress(body)
        return zlib.decompress(body) if "deflate" in encoding else body
    except (OSError, EOFError, zlib.error):
        return body


def _decoded(data: bytes, content_type: str) -> str:
    named = _CHARSET.search(content_type.encode()) or _CHARSET.search(data[:2048])
    try:
        return data.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        return data.decode("utf-8", "replace")


def without_open_tag(markup: str) -> str:
    """``markup`` up to a tag at its end that is never closed. Every other tag has an end, so
    that looking for it takes no time that grows with the square of a damaged page's length."""
    end = markup.rfind(">") + 1
    opening = _OPENING.search(markup, end)
    return markup[: opening.start()] if opening else markup


def title(markup: str) -> str | None:
    """What stands between the first title's tags, white space collapsed."""
    opening = _TITLE.search(markup)
    end = opening and _TITLE_END.search(markup, opening.end())
    return " ".join(html.unescape(markup[opening.end() : end.start()]).split()) if end else None


def links(markup: str) -> list[str]:
    """The addresses that a page links to, in order."""
    found = (_ADDRESS.search(tag[0]) for tag in _LINK.finditer(markup))
    return [html.unescape(next(x for x in m.groups() if x is not None)) for m in found if m]


def plain_text(markup: str) -> str:
    """The text that a page shows: a line for each block, white space collapsed."""
    text = _HIDDEN.sub(" ", without_open_tag(markup))
    text = _TAG.sub("", _BREAK.sub("\n", re.sub(r"\s+", " ", text)))
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def _record(kind: str, content_type: str, source: dict, block: bytes) -> dict:
    own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source["record_id"]} {source["source_digest"]}')}>"
    fields = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", own),
        ("WARC-Refers-To", source["record_id"]),
        ("WARC-Target-URI", source["target_uri"]),
        ("WARC-Date", source["warc_date"]),
        ("WARC-Block-Digest", digest(block)),
        ("Content-Type", content_type),
        ("Content-Length", str(len(block))),
    ]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return {
        "warc_type": kind,
        "record_id": own,
        "refers_to": source["record_id"],
        "target_uri": source["target_uri"],
        "warc_date": source["warc_date"],
        "source_digest": source["source_digest"],
        "block_digest": digest(block),
        "block": block,
        "record": b"WARC/1.0\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n",
    }


def derive(record: bytes | None) -> list[dict]:
    """The metadata record of a WARC response, and its conversion if the payload is text.
    Nothing for other records, for null and for data without a WARC header."""
    head, rest = _split(record or b"")
    version, warc = _headers(head)
    if not version.startswith("WARC/") or (_get(warc, "WARC-Type") or "").lower() != "response":
        return []
    length = _get(warc, "Content-Length") or ""
    block = rest[: int(length)] if length.isdecimal() else rest
    http_head, body = _split(block)
    status, http = _headers(http_head)
    data = payload(http, body)
    source = {
        "record_id": _get(warc, "WARC-Record-ID"),
        "target_uri": _get(warc, "WARC-Target-URI"),
        "warc_date": _get(warc, "WARC-Date"),
        "source_digest": _get(warc, "WARC-Payload-Digest") or digest(body),
    }
    content_type = _get(http, "Content-Type") or "text/html"
    markup = "html" in content_type.lower() or "xml" in content_type.lower()
    about = {
        "warc_headers": warc,
        "http_status": status,
        "http_headers": http,
        "payload_digest": source["source_digest"],
        "payload_length": len(data),
    }
    text = None
    if markup or content_type.lower().startswith("text/"):
        text = _decoded(data, content_type)
    if markup:
        text = without_open_tag(text)
        about["title"] = title(text)
        about["links"] = links(text)
        text = plain_text(text)
    found = [_record("metadata", "application/json", source, json.dumps(about, ensure_ascii=False).encode())]
    if text is not None:
        found.append(_record("conversion", "text/plain; charset=utf-8", source, text.encode()))
    return found


def derived_records(responses: DataFrame, key: str) -> DataFrame:
    """The records derived from ``responses``, one row each, beside the row's ``key``.
    ``record`` holds a whole WARC record: its header, an empty line and its block."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, row) for i, record in enumerate(batch["record"].to_pylist()) for row in derive(record)]
            rows = [row for _, row in found]
            columns = [pa.array([row[name] for row in rows], pa.string()) for name in _FIELDS]
            columns += [pa.array([row[name] for row in rows], pa.binary()) for name in ("block", "record")]
            own = batch[key].take(pa.array([i for i, _ in found], pa.int64()))
            yield pa.RecordBatch.from_arrays([own, *columns], [key, *_FIELDS, "block", "record"])

    kind = responses.schema[key].dataType.simpleString()
    return responses.select(F.col(key), F.col("record")).mapInArrow(build, f"`{key}` {kind}, {DERIVED}")

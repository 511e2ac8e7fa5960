"""Encode and read WARC 1.1 records, one gzip member per record, and format their CDXJ index lines."""

import hashlib
import json
import re
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3
_READ_BYTES = 2**14
_HTML_CONTENT_TYPE = "text/html; charset=utf-8"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*)://(?P<authority>[^/?#]*)(?P<path>[^?#]*)\??(?P<query>[^#]*)"
)
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}


@dataclass(frozen=True)
class WarcRecord:
    """A parsed record with its byte offset and length in the file, WARC and HTTP headers, and payload."""

    offset: int
    length: int
    headers: Mapping[str, str]
    http_headers: Mapping[str, str]
    payload: bytes


def encode_record(
    capture: Mapping, payload: bytes, digest: str, original: Mapping | None = None
) -> bytes:
    """Encode a response record, or a revisit record if `original` is given.

    Both `capture` and `original` must have a `page_id`, a `url` and an ISO `date`.
    """
    http = _encode_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": _HTML_CONTENT_TYPE, "Content-Length": len(payload)},
    )
    block = http if original else http + payload
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _encode_target_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    return (
        compressor.compress(_encode_headers("WARC/1.1", headers) + block + b"\r\n\r\n")
        + compressor.flush()
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Stream an archive's records, holding one in memory at a time. Raises if the archive is corrupt or truncated."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (chunk := pending or stream.read(_READ_BYTES)):
                raise ValueError(
                    f"The archive ends within the record at byte {offset}."
                )
            parts.append(decompressor.decompress(chunk))
            pending = decompressor.unused_data
            length += len(chunk) - len(pending)
        headers, body = _split_headers(b"".join(parts))
        yield WarcRecord(
            offset,
            length,
            headers,
            *_split_headers(body[: int(headers["Content-Length"])]),
        )
        offset += length


def format_index_line(record: WarcRecord, filename: str) -> str:
    """Format a record's URL key, timestamp and metadata as an ASCII CDXJ line. Lines sort by key, then by time.

    A response's size and digest are validated against its payload. A revisit has no payload, so it reports
    the size and digest of the original record.
    """
    headers = record.headers
    size = int(record.http_headers["Content-Length"])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    is_response = headers["WARC-Type"] == "response"
    if is_response and (size, digest) != (
        len(record.payload),
        hashlib.sha256(record.payload).hexdigest(),
    ):
        raise ValueError(
            f"The payload at byte {record.offset} of {filename} doesn't match its headers."
        )
    page_id_headers = {"page_id": "Page-ID", "refers_to": "Refers-To-Page-ID"}
    metadata = {
        **{
            name: int(headers[header])
            for name, header in page_id_headers.items()
            if header in headers
        },
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "payload_bytes": size,
        "payload_digest": digest,
        "filename": filename,
        "offset": record.offset,
        "length": record.length,
    }
    timestamp = "".join(filter(str.isdigit, headers["WARC-Date"]))
    return f"{url_key(metadata['url'])} {timestamp} {json.dumps(metadata, separators=(',', ':'))}"


def url_key(url: str) -> str:
    """Canonicalise a URL to a SURT key that sorts a site's pages together, such as `org,example)/a?x=1&y=2`.

    Ignores case, scheme, credentials, `www`, default ports, trailing slashes, the fragment and the order of
    query parameters. Input that isn't a URL with a host is only lower-cased.
    """
    parts = _URL_PATTERN.match(url.lower())
    if not parts:
        return url.lower()
    host = (
        parts["authority"]
        .rpartition("@")[2]
        .removesuffix(_DEFAULT_PORTS.get(parts["scheme"], ":"))
    )
    hostname, colon, port = host.partition(":")
    labels = hostname.removeprefix("www.").rstrip(".").split(".")
    query = "&".join(sorted(filter(None, parts["query"].split("&"))))
    return f"{','.join(reversed(labels))}{colon}{port}){parts['path'].rstrip('/') or '/'}{query and '?'}{query}"


def _encode_target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _record_id(capture: Mapping, digest: str) -> str:
    name = f"{capture['page_id']} {capture['date']} {digest} {_encode_target_uri(capture['url'])}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _split_headers(content: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = content.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body

"""Serialization of WARC 1.1 records and Zstandard-compressed WARC files.

A file starts with a skippable frame containing a compression dictionary. Each record is a separate
frame, which allows random access by offset, while the dictionary captures content shared by records.
"""

from __future__ import annotations

import base64
import hashlib
import io
import string
import struct
import urllib.parse
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import zstandard

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 110 * 2**10
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_SKIPPABLE_HEADER = struct.Struct("<II")
_MIN_SAMPLES = 16


def sha1_base32(content: bytes) -> str:
    """Return the base32-encoded SHA-1 digest conventionally used in WARC files."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def target_uri(url: str | None) -> str:
    """Percent-encode spaces, control characters and non-ASCII in a URL for use in a header."""
    return urllib.parse.quote(url, safe=string.punctuation) if url else "about:blank"


def format_record(headers: dict[str, object], payload: bytes) -> bytes:
    """Serialize a response or revisit record. Revisits keep the HTTP headers but omit the body."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if headers["WARC-Type"] != "revisit":
        block += payload
    headers = headers | {
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each uncompressed WARC record, with lowercase header names."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers.get("content-length", 0)))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('warc-record-id')} is cut short")
        yield headers, block


def init_compressor(
    file: BinaryIO, samples: Sequence[bytes], level: int
) -> zstandard.ZstdCompressor:
    """Train a dictionary on sample records, write its frame, and return a compressor that uses it.

    If training fails, fall back to compressing without a dictionary, which the format allows.
    """
    train_set = list(samples) * -(-_MIN_SAMPLES // len(samples))
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, train_set, k=200, d=8, level=level
        )
    except zstandard.ZstdError:
        return zstandard.ZstdCompressor(level, write_checksum=True)
    dict_data = zstandard.compress(dictionary.as_bytes())
    file.write(_SKIPPABLE_HEADER.pack(DICTIONARY_MAGIC, len(dict_data)) + dict_data)
    return zstandard.ZstdCompressor(level, dictionary, write_checksum=True)


def init_decompressor(file: BinaryIO) -> zstandard.ZstdDecompressor:
    """Build a decompressor from the file's dictionary, if any, and advance to the first record."""
    header = file.read(_SKIPPABLE_HEADER.size).ljust(_SKIPPABLE_HEADER.size, b"\0")
    magic, size = _SKIPPABLE_HEADER.unpack(header)
    if magic != DICTIONARY_MAGIC:
        file.seek(0)
        return zstandard.ZstdDecompressor()
    dict_data = file.read(size)
    if dict_data.startswith(zstandard.FRAME_HEADER):
        dict_data = zstandard.decompress(dict_data)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dict_data))


def read_file(
    file: BinaryIO, offset: int | None = None
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield a file's records one at a time, starting at ``offset`` if given."""
    decompressor = init_decompressor(file)
    if offset is not None:
        file.seek(offset)
    buffer = b""
    while buffer := buffer or file.read(2**16):
        frame_decoder = decompressor.decompressobj()
        parts = [frame_decoder.decompress(buffer)]
        while not frame_decoder.eof:
            if not (chunk := file.read(2**16)):
                raise ValueError("the file ends inside a record")
            parts.append(frame_decoder.decompress(chunk))
        buffer = frame_decoder.unused_data
        yield from parse_records(io.BytesIO(b"".join(parts)))

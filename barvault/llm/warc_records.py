"""Serialize and parse WARC 1.1 records and their Zstandard frames."""

import hashlib
import io
import struct
from collections.abc import Iterator
from urllib.parse import quote

import zstandard

# Magic numbers for the skippable dictionary frame and for a regular compressed frame.
_DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)

NO_URL = "about:invalid"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"
_URL_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="


def build_page_record(page: dict, date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record if it has an `original_id`."""
    payload = page["payload"]
    is_revisit = page.get("original_id") is not None
    block = _HTTP_HEAD % len(payload) + _BLANK_LINE + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = f"<urn:uuid:{page['original_id']}>"
        headers["WARC-Refers-To-Target-URI"] = _encode_target_uri(page["original_url"])
        headers["WARC-Refers-To-Date"] = date
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the dictionary at the start of an archive."""
    return _DICTIONARY_MAGIC + struct.pack("<I", len(dictionary)) + dictionary


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's WARC headers, keyed by lowercase name, and its HTTP payload."""
    dictionary = None
    if archive.startswith(_DICTIONARY_MAGIC):
        (length,) = struct.unpack_from("<I", archive, 4)
        content = archive[8 : 8 + length]
        if content.startswith(_FRAME_MAGIC):
            content = zstandard.decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content)
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    stream = io.BufferedReader(
        decompressor.stream_reader(archive, read_across_frames=True)
    )
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("expected the start of a WARC record")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers.get("content-length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError("a WARC record is cut short")
        yield headers, block.partition(_BLANK_LINE)[2]


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode a URL, which also prevents line breaks from terminating its header."""
    return quote(url, safe=_URL_SAFE_CHARACTERS) if url else NO_URL

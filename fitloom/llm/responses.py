"""Parse an archived HTTP response into its status, headers, page title, links and plain text."""

import codecs
import html
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa

from fitloom.llm.warc import HEADERS_SCHEMA, parse_fields

RESPONSE_SCHEMA = (
    f"struct<status: int, headers: {HEADERS_SCHEMA}, media_type: string, title: string, metas: {HEADERS_SCHEMA},"
    " links: array<struct<tag: string, url: string>>, text: string, problem: string>"
)
MAX_INFLATED_BYTES = 256 << 20

_HEAD = re.compile(rb"HTTP/\S+ +(\d{3})[^\n]*\n((?:[^\r\n][^\n]*\n)*+)(?:\r?\n|\Z)")
_CHUNK = re.compile(rb"([0-9a-fA-F]{1,8})[ \t]*+(?:;[^\n]*+|\r?)\n")
_CHUNK_END = re.compile(rb"\r?\n")
_GZIP_MAGIC = b"\x1f\x8b"
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Browsers treat these charsets as Windows-1252, so pages that declare them contain Windows-1252 quotes and dashes.
_WINDOWS_1252_ALIASES = ("ascii", "iso8859-1")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.I)
_HTML_MEDIA_TYPES = ("text/html", "application/xhtml+xml")
_HIDDEN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template|title)\b[^<>]*+>(.*?)(?:</\1\s*>|\Z))",
    re.I | re.S,
)
_TAG = re.compile(
    r"""<([/!?]?[a-zA-Z][\w:-]*+)((?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+)>"""
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S+)))?""")
# The URL attribute of each linking element, and the block-level elements that produce line breaks.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
    "form": "action",
}
_BLOCK_TAGS = """address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr
    li main nav ol p pre section table tr ul""".split()
_TAG_SEPARATORS = {
    slash + name: "\n" for name in _BLOCK_TAGS for slash in ("", "/")
} | {"td": " ", "th": " "}


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding, returning the available data if the body is truncated.

    Some crawlers dechunk the body but keep the header, so a body without a complete first chunk is returned unchanged.
    """
    chunks, offset = [], 0
    while (size_match := _CHUNK.match(body, offset)) and (
        length := int(size_match[1], 16)
    ):
        chunks.append(body[size_match.end() : size_match.end() + length])
        if not (terminator := _CHUNK_END.match(body, size_match.end() + length)):
            return b"".join(chunks) if offset else body
        offset = terminator.end()
    return b"".join(chunks) if chunks or size_match else body


def _iter_decompressed_chunks(body: bytes, coding: str) -> Iterator[bytes]:
    if coding in _ARROW_CODECS:
        stream = pa.CompressedInputStream(pa.BufferReader(body), _ARROW_CODECS[coding])
        yield from iter(lambda: stream.read(1 << 18), b"")
    elif coding in ("gzip", "x-gzip", "deflate"):
        # Many servers send "deflate" without the zlib header, which specifies method 8 and is a multiple of 31.
        has_header = body.startswith(_GZIP_MAGIC) or (
            body[0] & 15 == 8 and int.from_bytes(body[:2]) % 31 == 0
        )
        while body:
            decoder = zlib.decompressobj(
                zlib.MAX_WBITS | 32
                if has_header or coding != "deflate"
                else -zlib.MAX_WBITS
            )
            yield decoder.decompress(body, MAX_INFLATED_BYTES + 1)
            body = (
                decoder.unused_data
                if decoder.unused_data.startswith(_GZIP_MAGIC)
                else b""
            )
    else:
        raise ValueError(f"unknown content encoding {coding}")


def _extract_payload(body: bytes, headers: dict[str, str]) -> bytes:
    if "chunked" in headers.get("transfer-encoding", ""):
        body = _decode_chunked(body)
    coding = headers.get("content-encoding") or "identity"
    if coding == "identity" or not body:
        return body
    decompressed = bytearray()
    for chunk in _iter_decompressed_chunks(body, coding):
        if len(decompressed) + len(chunk) > MAX_INFLATED_BYTES:
            raise ValueError(
                f"the payload inflates to more than {MAX_INFLATED_BYTES} bytes"
            )
        decompressed += chunk
    return bytes(decompressed)


def _detect_charset(payload: bytes, content_type: str) -> str:
    """Detect the charset from the byte order mark, the header or the page, in that order, defaulting to UTF-8."""
    if bom_charset := _BYTE_ORDER_MARKS.get(payload[:3]) or _BYTE_ORDER_MARKS.get(
        payload[:2]
    ):
        return bom_charset
    charset_match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        payload, 0, 2048
    )
    charset = (
        codecs.lookup(charset_match[1].decode()).name if charset_match else "utf-8"
    )
    return "cp1252" if charset in _WINDOWS_1252_ALIASES else charset


def _decode_payload(payload: bytes, content_type: str) -> str:
    try:
        if (charset := _detect_charset(payload, content_type)) != "utf-8":
            payload = payload.decode(charset, "replace").encode("utf-8", "replace")
    except (LookupError, ValueError):
        pass
    return payload.decode("utf-8-sig", "replace")


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): html.unescape(a or b or c)
        for name, a, b, c in _ATTRIBUTE.findall(source)
    }


def _normalise_whitespace(text: str) -> str:
    return "\n".join(
        filter(None, (" ".join(line.split()) for line in text.split("\n")))
    )


def _parse_html(source: str) -> dict:
    parts = _HIDDEN.split(source)
    titles = (
        content
        for name, content in zip(parts[1::3], parts[2::3])
        if name and name.lower() == "title"
    )
    title = next((" ".join(html.unescape(content).split()) for content in titles), None)
    parts, links, metas = _TAG.split("".join(parts[::3])), [], []
    text_parts = [parts[0]]
    for tag, raw_attrs, text in zip(
        map(str.lower, parts[1::3]), parts[2::3], parts[3::3]
    ):
        text_parts += (_TAG_SEPARATORS.get(tag, ""), text)
        if tag in _LINK_ATTRIBUTES and (
            url := _parse_attributes(raw_attrs).get(_LINK_ATTRIBUTES[tag])
        ):
            links.append((tag, url))
        elif tag == "meta" and "content" in (attrs := _parse_attributes(raw_attrs)):
            metas.append(
                (
                    attrs.get("name")
                    or attrs.get("property")
                    or attrs.get("http-equiv"),
                    attrs["content"],
                )
            )
    return {
        "title": title,
        "metas": metas,
        "links": links,
        "text": _normalise_whitespace(html.unescape("".join(text_parts))),
    }


def parse_response(block: bytes | None) -> dict:
    """Parse an HTTP response into the fields of ``RESPONSE_SCHEMA``.

    ``text`` is set only for HTML and plain text responses. ``problem`` describes any parsing or decoding error.
    """
    if not (head := _HEAD.match(block or b"")):
        return {"problem": "not an HTTP response"}
    fields = parse_fields(head[2].splitlines())
    headers = {name.lower(): value.lower() for name, value in fields}
    content_type = headers.get("content-type", "")
    media_type = content_type.partition(";")[0].strip()
    response = {
        "status": int(head[1]),
        "headers": fields,
        "media_type": media_type or None,
    }
    if media_type not in (*_HTML_MEDIA_TYPES, "text/plain"):
        return response
    try:
        text = _decode_payload(
            _extract_payload(block[head.end() :], headers), content_type
        )
        return response | (
            _parse_html(text) if media_type in _HTML_MEDIA_TYPES else {"text": text}
        )
    except (ValueError, OSError, zlib.error) as error:
        return response | {"problem": str(error)}

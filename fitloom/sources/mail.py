"""Parse raw MIME messages into columns of headers, layout and text parts."""

import email
import email.policy
import re
from collections.abc import Iterator
from email.message import Message

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, lit, try_element_at

from fitloom.runtime.batches import apply_arrow_udf
from fitloom.runtime.frames import ColumnOrName, column

MESSAGE_TYPE = (
    "subject string, layout string, headers array<struct<name: string, value: string>>, "
    "parts array<struct<type: string, text: string>>, error string"
)
_WHITE_SPACE = " \t\n\v\f\r"
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


class _PlainTextDefaultMessage(Message):
    """A MIME part whose content type defaults to ``text/plain``, even inside ``multipart/digest``."""

    def get_default_type(self) -> str:
        return "text/plain"


def _children(part: Message) -> list[Message] | None:
    content_type = part.get_content_type()
    if not content_type.startswith("multipart/") and content_type != "message/rfc822":
        return None
    return part.get_payload() if part.is_multipart() else []


def _describe_mime_layout(part: Message) -> str:
    children = _children(part)
    return (
        part.get_content_type()
        if children is None
        else f"multipart({', '.join(map(_describe_mime_layout, children))})"
    )


def _iter_text_parts(part: Message) -> Iterator[dict]:
    for child in _children(part) or ():
        yield from _iter_text_parts(child)
    if part.get_content_type() in ("text/plain", "text/html"):
        content = part.get_payload(decode=True) or b""
        try:
            text = content.decode(part.get_content_charset() or "ascii", "replace")
        except (LookupError, ValueError):
            text = content.decode("ascii", "replace")
        yield {
            "type": part.get_content_type(),
            "text": _replace_surrogates(text).strip(_WHITE_SPACE),
        }


def _replace_surrogates(text: str) -> str:
    return text if text.isascii() else _LONE_SURROGATE.sub("\ufffd", text)


def _decode_header_value(raw: str) -> str:
    text = raw.replace("\n", "")
    if "=?" in text or not text.isascii():
        text = _replace_surrogates(
            str(email.policy.default.header_factory("subject", text))
        )
    return text.strip(_WHITE_SPACE)


def _parse_message_bytes(content: bytes) -> dict:
    try:
        message = email.message_from_bytes(
            content.replace(b"\r\n", b"\n"), _PlainTextDefaultMessage
        )
        headers = [
            {"name": _replace_surrogates(name), "value": _decode_header_value(raw)}
            for name, raw in message.raw_items()
        ]
        subject = next(
            (
                header["value"]
                for header in headers
                if header["name"].lower() == "subject"
            ),
            None,
        )
        layout = _replace_surrogates(_describe_mime_layout(message))
        return {
            "subject": subject,
            "layout": layout,
            "headers": headers,
            "parts": list(_iter_text_parts(message)),
        }
    except Exception as error:
        # The stdlib parser raises many exception types on malicious mail, and a bad message must not fail the job.
        return {"headers": [], "parts": [], "error": ascii(error)}


def parse_message(content: ColumnOrName) -> Column:
    """Parse a message into a struct of ``subject``, ``layout``, ``headers`` and decoded plain-text and HTML ``parts``.

    The layout has the form ``multipart(text/plain, text/html)``. A missing or unknown charset falls back to ASCII,
    and undecodable bytes become U+FFFD. An unparseable message has no parts, and ``error`` holds the reason.
    """
    return apply_arrow_udf(
        lambda messages: [
            _parse_message_bytes(raw or b"") for raw in messages.to_pylist()
        ],
        MESSAGE_TYPE,
        content,
    )


def select_body_part(parts: ColumnOrName) -> Column:
    """Select the message body: the first plain-text part, else the last HTML part, else null."""
    plain_parts = F.filter(column(parts), lambda part: part["type"] == "text/plain")
    return coalesce(get(plain_parts, 0), try_element_at(column(parts), lit(-1)))

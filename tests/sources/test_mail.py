import pytest

from fitloom.sources.mail import select_body_part, parse_message

# All messages are synthetic test data, and some are deliberately malformed.
MESSAGES = {
    "empty": (b"", None, "text/plain", ""),
    "folded and encoded subject": (
        b"SUBJECT: =?utf-8?q?caf=C3=A9?=\r\n =?utf-8?b?IQ==?= and\r\n\tmore\r\nSubject: second\r\n\r\n a\r\nb ",
        "café! and\tmore",
        "text/plain",
        "a\nb",
    ),
    "unknown charset": (
        b"Content-Type: TEXT/Plain; charset=nope\n\ncaf\xe9",
        None,
        "text/plain",
        "caf�",
    ),
    "codec that is no charset": (
        b"Content-Type: text/plain; charset=zlib\n\nhi",
        None,
        "text/plain",
        "hi",
    ),
    "no text": (b"Subject:\nContent-Type: image/png\n\nxx", "", "image/png", None),
    "last html part of an unclosed multipart": (
        b"Content-Type: multipart/mixed; boundary=b\n\n"
        b"--b\nContent-Type: text/html\n\n1\n--b\nContent-Type: text/html\n\n2",
        None,
        "multipart(text/html, text/html)",
        "2",
    ),
    "forwarded message": (
        b"Content-Type: message/rfc822\n\nSubject: inner\nContent-Transfer-Encoding: base64\n\naGk=",
        None,
        "multipart(text/plain)",
        "hi",
    ),
    "nested beyond any limit": (
        b"Content-Type: message/rfc822\n\n" * 3000,
        None,
        None,
        None,
    ),
}


@pytest.fixture(scope="module")
def parsed(frame):
    raw_df = frame(
        [(name, case[0]) for name, case in MESSAGES.items()], "name string, raw binary"
    )
    messages_df = raw_df.select("name", parse_message("raw").alias("message")).select(
        "name", "message.*"
    )
    return {
        row[0]: row[1:]
        for row in messages_df.select(
            "name", "subject", "layout", select_body_part("parts")["text"]
        ).collect()
    }


@pytest.mark.parametrize("name", MESSAGES)
def test_parses_subject_mime_layout_and_body(parsed, name):
    assert parsed[name] == MESSAGES[name][1:]

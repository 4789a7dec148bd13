"""Cleaning and tokenising text columns."""

import html
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
    upper,
)

from fitloom.runtime.batches import apply_arrow_udf
from fitloom.runtime.frames import ColumnOrName, column

# Regex patterns for whitespace, words, URLs and numbers.
# NUMBER only matches a fractional part when it is followed by an exponent.
WHITE_SPACE = r"[ \t-\r]+"
WORD = r"[\p{L}\p{N}_]+"
LETTER_WORD = r"\p{L}+"
LINK = r"https?://[^ \t-\r]*"
NUMBER = r"[0-9]+(\.[0-9]*e[0-9]+)?"

# Regex replacements that convert HTML to text, applied in order: head, anchor tags, other tags, blank lines.
HTML_REWRITES = (
    (r"(?is)<head[^>]*+>.*?</head>", ""),
    (r"(?i)<a\p{IsWhite_Space}[^>]*+>", " HYPERLINK "),
    (r"<[^>]*+>|(<[^>]*+\z)", "$1"),
    (r"(?<!\p{IsWhite_Space})\p{IsWhite_Space}*\n", "\n"),
)

_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def find_all_matches(text: ColumnOrName, pattern: str) -> Column:
    """Return all matches of ``pattern`` in order, or an empty array for null text."""
    return regexp_extract_all(coalesce(column(text), lit("")), lit(pattern), 0)


def tokens(text: ColumnOrName) -> Column:
    """Split text on ASCII whitespace, preserving case and punctuation."""
    return array_remove(split(coalesce(column(text), lit("")), WHITE_SPACE), "")


def letter_words(text: ColumnOrName) -> Column:
    """Lowercase the text and extract its alphabetic tokens."""
    return find_all_matches(F.lower(column(text)), LETTER_WORD)


def normalised_words(
    text: ColumnOrName, lower=True, links=True, numbers=True, strip_punctuation=True
) -> Column:
    """Tokenise text, by default lowercasing it and replacing links with ``URL`` and numbers with ``NUMBER``."""
    text = F.lower(column(text)) if lower else column(text)
    if links:
        text = regexp_replace(text, LINK, " URL ")
    if numbers:
        text = regexp_replace(text, NUMBER, "NUMBER")
    return find_all_matches(text, WORD) if strip_punctuation else tokens(text)


def search_key(text: ColumnOrName) -> Column:
    """Uppercase and trim text for case-insensitive search."""
    return trim(upper(column(text)))


def unescape(text: ColumnOrName) -> Column:
    """Decode named and numeric HTML5 entities once. Spark has no built-in for the roughly 2,000 named entities."""

    def decode(texts: pa.Array) -> pa.Array:
        has_entity = pc.match_substring(texts, "&").fill_null(False)
        decoded = [
            html.unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", value))
            for value in texts.filter(has_entity).to_pylist()
        ]
        return pc.replace_with_mask(texts, has_entity, pa.array(decoded, texts.type))

    return apply_arrow_udf(decode, "string", text)


def html_to_text(markup: ColumnOrName) -> Column:
    """Convert HTML to plain text, replacing each link's opening tag with ``HYPERLINK``."""
    text = column(markup)
    for pattern, replacement in HTML_REWRITES:
        text = regexp_replace(text, pattern, replacement)
    return unescape(text)

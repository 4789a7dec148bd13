"""Small test corpora covering edge cases. All text is synthetic."""

import random
import re
import string
from collections import Counter

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").translate(_LOWER)


def generate_text(rng, n_words, vocab_size=3000):
    """Generate text with a long-tailed word distribution, including uppercase, accents and trailing commas."""
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return " ".join(
        f"{'wWÉé'[word_id % 4]}{word_id}{',' * (word_id % 7 == 0)}"
        for word_id in word_ids
    )


def make_edge_case_documents(seed=0, n=120):
    """Return ``(doc_id, text)`` rows covering edge cases.

    Includes exact and near-duplicate texts, shared passages, nulls, duplicate rows and IDs, and a long document.
    """
    rng = random.Random(seed)
    texts = [generate_text(rng, rng.randrange(1, 200)) for _ in range(n)]
    passage = generate_text(rng, 60)
    for i in range(0, n, 6):
        texts[i] = f"{texts[i]}\n{passage}\t{generate_text(rng, i % 5)}"
    texts += [
        texts[3],
        texts[3],
        texts[7] + " coda",
        f"  {texts[9]}\r\n",
        generate_text(rng, 30_000),
    ]
    texts += [
        None,
        "",
        " \t\x0b\x0c",
        "one",
        "one two",
        "no break \x1cfield 😀 \x00nul",
        "la " * 300,
        "la " * 40,
    ]
    rows = list(zip(rng.sample(range(-500, 5000), len(texts)), texts))
    return rows + [
        rows[1],
        (rows[2][0], passage),
        (None, passage),
        (None, None),
        (2**63 - 1, texts[4]),
        (-(2**63), ""),
    ]


def to_multiset(rows):
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(tuple(row) for row in rows)

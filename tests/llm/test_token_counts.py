import os
import random
import string

import pytest
from tokenizers import Tokenizer

from fitloom.llm.token_counts import BytePairCounter

TEXT_FRAGMENTS = [
    *"aaeEnst '\n\t\r.,=-0123é😀中 \u0085 \x1c\x00́",
    "  ",
    "'ll",
    "'S",
    "the",
    "<|endoftext|>",
    "<|",
]


def tokenizer_file(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assert_counts_match_tokenizer(documents, rows):
    counts = (
        documents(rows)
        .select("text", BytePairCounter.from_file(tokenizer_file()).count())
        .collect()
    )
    texts = [text or "" for text, _ in counts]
    expected = Tokenizer.from_file(tokenizer_file()).encode_batch(
        texts, add_special_tokens=False
    )
    assert len(counts) == len(rows)
    assert [
        (text, n) for (text, n), tokens in zip(counts, expected) if n != len(tokens)
    ] == []


def test_edge_case_texts(documents, odd_rows):
    rng = random.Random(10)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(5000)
    ]
    texts += [char * n for char in "a=\n " for n in (2, 3, 7, 64, 10_001)]
    texts.append("".join(rng.choices(string.ascii_letters, k=20_000)))
    assert_counts_match_tokenizer(documents, odd_rows + list(enumerate(texts)))


def test_multiple_unicode_scripts(documents):
    code_points = [
        *range(0x800),
        *range(0x2000, 0x2100),
        *range(0x3000, 0x3100),
        *range(0x1F600, 0x1F650),
    ]
    rows = [
        (code_point, "a{0}'s 1{0}'t {0}{0}  {0}.".format(chr(code_point)))
        for code_point in code_points
    ]
    assert_counts_match_tokenizer(documents, rows)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "<|endoftext|>")]])
def test_empty_null_and_special_token_inputs(documents, rows):
    assert_counts_match_tokenizer(documents, rows)


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCounter.from_file(tokenizer_file("word_bpe_49k.json"))

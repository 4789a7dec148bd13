"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, expr

from fitloom.llm.chat import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    audit_examples,
    expand_replies,
)
from tests.llm.corpora import to_multiset

TURNS_SCHEMA = "conv_id bigint, turn int, role string, text string"
HEADER_TEMPLATE = ChatTemplate("<|begin|>", ("<|role|>", "<|text|>", "<|end|>"))


def conversations(template):
    rng = random.Random(14)
    fragments = [
        *template.controls,
        "[",
        "<",
        "\\",
        "[\\INST]",
        "<\\\\/s>",
        "<\\|end|>",
        "$1",
        "\n",
        "é😀",
        " ok ",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "tool",
        None,
        template.named[1],
    ]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(6))),
        )
        for conv_id in [*range(60), None]
        for turn in range(300 if conv_id == 7 else rng.randrange(1, 8))
    ]
    rows += [
        rows[3],
        (1, 0, "user", "tie"),
        (2, None, "assistant", "late"),
        (3, 9, "assistant", None),
    ]
    rows += [(70, 0, "user", "never answered"), (71, 0, "assistant", "long " * 100_000)]
    return rng.sample(rows, len(rows))


def ordered_turns(rows):
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_short_conversation_has_expected_text_and_loss_spans(documents):
    messages = [("system", "Be brief."), ("user", "Hi </s>"), ("assistant", "Hello")]
    messages += [("user", "Bye"), ("assistant", "[INST]")]
    rows = [
        (1, turn, *message)
        for turn, message in enumerate([*messages, ("user", "unanswered")])
    ]
    first, second = (
        expand_replies(documents(rows, TURNS_SCHEMA)).orderBy("example").collect()
    )
    assert first.text == r"<s>[SYS]Be brief.[/SYS][INST]Hi <\/s>[/INST][REPLY]Hello</s>"
    assert second.text == first.text + r"[INST]Bye[/INST][REPLY][\INST]</s>"
    assert [row.text[row.loss_start : row.loss_stop] for row in (first, second)] == [
        "Hello",
        r"[\INST]",
    ]


@pytest.mark.parametrize("template", [INSTRUCTION_TEMPLATE, HEADER_TEMPLATE])
def test_each_reply_produces_example_with_full_history(documents, template):
    rows = conversations(template)
    examples = expand_replies(documents(rows, TURNS_SCHEMA), template)
    loss_text = template.unescape(
        expr("substring(text, loss_start + 1, loss_stop - loss_start)")
    )
    actual = examples.select(
        "conv_id", "example", template.parse(col("text")), loss_text
    ).collect()
    expected = [
        (conv_id, example_idx, tuple(turns[: turn_idx + 1]), turns[turn_idx][1])
        for conv_id, turns in ordered_turns(rows).items()
        for example_idx, turn_idx in enumerate(
            turn_idx for turn_idx, turn in enumerate(turns) if turn[0] == "assistant"
        )
    ]
    assert to_multiset(
        (row[0], row[1], tuple(map(tuple, row[2])), row[3]) for row in actual
    ) == to_multiset(expected)


def test_audit_recovers_all_turns(documents):
    rows = conversations(INSTRUCTION_TEMPLATE)
    expected = []
    for conv_id, turns in ordered_turns(rows).items():
        transcript = "".join(f"{r}\n{t}\n" for r, t in turns)
        replies = "".join(t for r, t in turns if r == "assistant")
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(replies), sha256(replies))
        )
    df = documents(rows, TURNS_SCHEMA)
    audit = audit_examples(expand_replies(df, keep_unanswered=True)).collect()
    assert to_multiset(audit) == to_multiset(
        expand_replies(
            df, keep_unanswered=True, per_conversation=audit_examples
        ).collect()
    )
    assert to_multiset(row[:5] for row in audit) == to_multiset(expected) and all(
        row.formatted_chars > row.loss_chars for row in audit
    )


def test_rejects_ambiguous_templates():
    with pytest.raises(ValueError):
        ChatTemplate("##", ("#a", "#b", "#c"))


def test_empty_table(documents):
    assert audit_examples(expand_replies(documents([], TURNS_SCHEMA))).collect() == []

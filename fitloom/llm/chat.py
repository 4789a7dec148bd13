"""Convert conversations to training examples by prefix-target expansion, using only DataFrame operations.

Each assistant turn becomes a separate example: all preceding turns form the context, and the loss mask covers only
that reply. Control strings in the text are escaped reversibly, so message content cannot inject a turn.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    lead,
    length,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from fitloom.llm.expressions import null_to_empty

ASSISTANT = "assistant"
EXAMPLES_PER_TASK = 32


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format.

    ``turns`` maps each role to the prefix and suffix around its text. For any other role, the role name is written
    between the first two strings of ``named`` and the text is terminated by the third. A control string must not
    contain a backslash or start with a character that appears after the first position in any control string.
    """

    begin: str
    named: tuple[str, str, str]
    turns: dict[str, tuple[str, str]] = field(default_factory=dict)

    def __post_init__(self):
        tails = "".join(control[1:] for control in self.controls)
        if "\\" in "".join(self.controls) or any(
            len(control) < 2 or control[0] in tails for control in self.controls
        ):
            raise ValueError(
                "These control strings could not be told apart from each other or from escaped text."
            )

    @property
    def controls(self) -> list[str]:
        """All distinct control strings."""
        return sorted(
            {
                self.begin,
                *self.named,
                *(delimiter for pair in self.turns.values() for delimiter in pair),
            }
        )

    def _control_starts(self, quantifier: str) -> str:
        """Build a regex matching the first character of a control string.

        The leading character class rejects most positions immediately.
        """
        first_chars = re.escape(
            "".join(sorted({control[0] for control in self.controls}))
        )
        tails = (
            rf"(?<={re.escape(control[0])})\\{quantifier}{re.escape(control[1:])}"
            for control in self.controls
        )
        return f"[{first_chars}](?={'|'.join(tails)})"

    def escape(self, text: Column) -> Column:
        """Insert a backslash after the first character of every control string, even if already escaped."""
        return regexp_replace(text, self._control_starts("*"), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Remove one level of escaping added by ``escape``."""
        return regexp_replace(text, rf"({self._control_starts('+')})\\", "$1")

    def marks(self, role: Column) -> tuple[Column, Column]:
        """Return the prefix and suffix that delimit a turn with the given role."""
        prefix = concat(lit(self.named[0]), self.escape(role), lit(self.named[1]))
        suffix = lit(self.named[2])
        for name, (opening, closing) in self.turns.items():
            prefix = when(role == name, opening).otherwise(prefix)
            suffix = when(role == name, closing).otherwise(suffix)
        return prefix, suffix

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted example into an array of unescaped ``(role, text)`` turns."""
        openings = [self.named[0], *(opening for opening, _ in self.turns.values())]
        first_chars = re.escape("".join(opening[0] for opening in openings))
        segments = split(
            formatted, f"(?=[{first_chars}])(?={'|'.join(map(re.escape, openings))})"
        )

        def strip_delimiters(segment: Column, opening: str, closing: str) -> Column:
            return substring(
                segment, len(opening) + 1, length(segment) - len(opening) - len(closing)
            )

        def parse_turn(segment: Column) -> Column:
            parts = split(
                strip_delimiters(segment, self.named[0], self.named[2]),
                re.escape(self.named[1]),
            )
            for name, delimiters in self.turns.items():
                role_parts = array(lit(name), strip_delimiters(segment, *delimiters))
                parts = when(segment.startswith(delimiters[0]), role_parts).otherwise(
                    parts
                )
            return parts

        def unescape_turn(parts: Column) -> Column:
            return struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return transform(
            transform(F.filter(segments, lambda _, index: index > 0), parse_turn),
            unescape_turn,
        )


INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    named=("[ROLE]", "[/ROLE]", "[/TURN]"),
    turns={
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        ASSISTANT: ("[REPLY]", "</s>"),
    },
)


def _build_transcripts(
    turns: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> DataFrame:
    """Aggregate each conversation into its full ``transcript`` and its example boundaries (``cuts``)."""
    df = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    prefix, suffix = template.marks(col("role"))
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    # Apply the window before formatting the turns, so that only unformatted rows are shuffled.
    df = df.withColumn("is_last", lead(lit(False), 1, True).over(turn_window))
    df = df.withColumn("body", template.escape(col("text"))).withColumn(
        "block", concat(prefix, "body", suffix)
    )
    cumulative_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn(
        "end",
        (len(template.begin) + F.sum(length("block")).over(cumulative_window)).cast(
            "int"
        ),
    )

    is_reply = col("role") == ASSISTANT
    loss_stop = col("end") - length(suffix)
    loss_start = loss_stop - when(is_reply, length("body")).otherwise(0)
    boundary = struct(
        "end", loss_start.alias("loss_start"), loss_stop.alias("loss_stop"), "is_last"
    )
    ordered_blocks = sort_array(collect_list(struct("end", "block")))["block"]
    return df.groupBy("conv_id").agg(
        concat_ws("", lit(template.begin), ordered_blocks).alias("transcript"),
        sort_array(
            collect_list(when(is_reply | (col("is_last") & keep_unanswered), boundary))
        ).alias("cuts"),
    )


def _build_examples(transcripts: DataFrame, start_index: Column) -> DataFrame:
    examples = transcripts.select("*", posexplode("cuts").alias("place", "cut"))
    text = substring("transcript", 1, col("cut.end")).alias("text")
    example_index = (start_index + col("place")).alias("example")
    return examples.select(
        "conv_id", example_index, text, "cut.loss_start", "cut.loss_stop", "cut.is_last"
    )


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    keep_unanswered: bool = False,
    per_conversation: Callable[[DataFrame], DataFrame] = lambda examples: examples,
) -> DataFrame:
    """Build one example per assistant turn from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example has a ``conv_id``, an ``example`` index, the formatted ``text``, the reply's code point range
    ``[loss_start, loss_stop)``, and ``is_last``, which is true if it contains the whole conversation. With
    ``keep_unanswered``, a conversation that does not end in a reply gets a final example with an empty loss mask, so
    that no turn is dropped.

    Null roles and texts are treated as empty strings, and a null ``conv_id`` forms its own group. Turns are ordered by
    ``turn`` with nulls last, then by role and text. Duplicate rows are kept as separate turns, and extra columns are
    ignored. The final example contains the whole conversation, so each conversation must fit in one row.

    Output size is quadratic in conversation length, so the examples of long conversations are split across tasks.
    Those of other conversations stay in one partition. Pass a transformation that groups by ``conv_id`` as
    ``per_conversation`` to avoid shuffling them again.
    """
    transcripts = _build_transcripts(turns, template, keep_unanswered)
    is_long = size("cuts") > EXAMPLES_PER_TASK
    chunk_starts = sequence(lit(0), size("cuts") - 1, lit(EXAMPLES_PER_TASK))
    chunks = (
        transcripts.filter(is_long)
        .withColumn("first", explode(chunk_starts))
        .withColumn("cuts", F.slice("cuts", col("first") + 1, EXAMPLES_PER_TASK))
        .withColumn(
            "transcript", substring("transcript", 1, element_at("cuts", -1)["end"])
        )
        .repartition("conv_id", "first")
    )
    short_df = _build_examples(transcripts.filter(~is_long), lit(0))
    long_df = _build_examples(chunks, col("first"))
    return per_conversation(short_df).unionByName(per_conversation(long_df))


def audit_examples(
    examples: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Compute per-conversation counts and checksums to reconcile the examples with their source rows.

    ``n_turns`` and ``turns_sha256`` (over role, newline, text, newline for each turn) come from parsing the example
    marked ``is_last``. ``loss_chars`` and ``loss_sha256`` cover the unescaped text of all loss masks, in order.
    ``formatted_chars`` is the total length of all examples.
    """
    masked_text = substring(
        "text", col("loss_start") + 1, col("loss_stop") - col("loss_start")
    )
    parsed = examples.withColumn(
        "turns", when(col("is_last"), template.parse(col("text")))
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    digests = parsed.select(
        "conv_id",
        array_size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        struct("example", template.unescape(masked_text).alias("text")).alias(
            "trained"
        ),
        length("text").alias("length"),
    )
    target_text = concat_ws("", sort_array(collect_list("trained"))["text"])
    return digests.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        length(target_text).cast("long").alias("loss_chars"),
        sha2(target_text, 256).alias("loss_sha256"),
        F.sum("length").alias("formatted_chars"),
    )

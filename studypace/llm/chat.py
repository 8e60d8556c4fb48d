"""Format conversations for training with any chat template, using incremental black-box rendering.

A template is only called, never inspected. Each turn is located by rendering it and diffing against the previous
output. Rendering it with two different placeholder texts locates the message text, which is included in the loss for
assistant turns. If earlier turns change in the output, the template rewrites history, for example by dropping old
reasoning. The previous output is then emitted as a separate sample, so that every response is trained on exactly once,
in its original context.
"""

import re
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    floor,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studypace.frames import join_null_safe
from studypace.operators.large_groups import (
    with_partitioned_running_total,
    with_running_total,
)
from studypace.sources.workspace import drafts, materialize

_CONVERSATIONS_PER_BATCH = 256
_SAMPLE_SCHEMA = (
    "conv_id long, part long, sample int, text string, rewrites_history boolean, "
    "turns array<struct<role: string, start: int, end: int, text_start: int, text_end: int, loss: boolean>>"
)


class Turn(NamedTuple):
    role: str
    text: str


Template = Callable[[Sequence[Turn]], str]


class DelimitedTemplate:
    """A ChatML-style template that wraps each turn in delimiters and round-trips any message text.

    Every delimiter begins with ``<|``. In message text, that sequence is escaped by adding one more backslash between
    its two characters.
    """

    _TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
    _RECENT_TURNS = 1024

    def __init__(self) -> None:
        self._rendered: dict[Turn, str] = {}

    def __call__(self, turns: Sequence[Turn]) -> str:
        if len(turns) <= 1 or len(self._rendered) > len(turns) + self._RECENT_TURNS:
            self._rendered.clear()
        return "".join(
            [self._rendered.get(turn) or self._render(turn) for turn in turns]
        )

    def parse(self, formatted: str) -> list[Turn]:
        return [
            Turn(unquote(role), self.unescape(text))
            for role, text in self._TURN.findall(formatted)
        ]

    @staticmethod
    def escape(text: str) -> str:
        return re.sub(r"<(\\*+\|)", r"<\\\1", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"<\\(\\*+\|)", r"<\1", text)

    def _render(self, turn: Turn) -> str:
        self._rendered[turn] = (
            f"<|im_start|>{quote(turn.role)}\n{self.escape(turn.text)}<|im_end|>\n"
        )
        return self._rendered[turn]


class TurnSpan(NamedTuple):
    """The offsets of a turn and of its message text, in code points, zero-based and end-exclusive."""

    role: str
    start: int
    end: int
    text_start: int
    text_end: int
    loss: bool


@dataclass(frozen=True)
class ContextWindow:
    """Settings for splitting a long conversation into self-contained parts of up to ``turns`` new turns each.

    Each later part starts with context that is excluded from the loss: the latest system turn, the latest prompt and
    the preceding ``history`` turns. Context turns before the first prompt are dropped, except for system turns.
    """

    turns: int = 256
    history: int = 8
    system_role: str = "system"
    prompt_role: str = "user"

    def __post_init__(self) -> None:
        if not 0 <= self.history <= self.turns or not self.turns:
            raise ValueError(
                "A window has at least one new turn, and no more turns of history than new ones"
            )

    def lead_in(self, context: Sequence[Turn]) -> list[Turn]:
        first_prompt = next(
            (
                index
                for index, turn in enumerate(context)
                if turn.role == self.prompt_role
            ),
            0,
        )
        return [
            turn
            for index, turn in enumerate(context)
            if index >= first_prompt or turn.role == self.system_role
        ]


def format_conversations(
    conversations_df: DataFrame,
    template: Template | None = None,
    trained_roles: Collection[str] = ("assistant",),
    window: ContextWindow | None = None,
) -> DataFrame:
    """Build training samples from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A sample has its ``conv_id``, the formatted ``text`` and the :class:`TurnSpan` of each of its new ``turns``. Every
    turn is new in exactly one sample. A ``part`` has more than one ``sample`` only if the template rewrites history,
    which is flagged in ``rewrites_history``.

    Without a ``window``, each conversation is one part, rendered by one task at a cost quadratic in its turn count.
    With one, longer conversations are flagged as ``windowed`` and their parts are distributed across tasks, so pass a
    window whenever conversations may be very long. Message text is never split or truncated.

    Turns are ordered by ``turn``, nulls last, and then by role and text. A null role or text is treated as empty,
    duplicate rows are separate turns, and rows with a null id form one conversation. Other columns are ignored, and
    empty input gives an empty result.
    """
    template = template or DelimitedTemplate()
    schema = StructType.fromDDL(_SAMPLE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def build_samples(part: dict) -> Iterator[dict]:
        turns = [Turn(turn["role"], turn["text"]) for turn in part["turns"]]
        num_repeated = sum(turn["is_repeated"] for turn in part["turns"])
        context = window.lead_in(turns[:num_repeated]) if num_repeated else []
        samples = render_incrementally(
            [*context, *turns[num_repeated:]], template, trained_roles, len(context)
        )
        for index, (text, spans) in enumerate(samples):
            yield part | {
                "sample": index,
                "text": text,
                "rewrites_history": len(samples) > 1,
                "turns": spans,
            }

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _CONVERSATIONS_PER_BATCH):
                parts = batch.slice(start, _CONVERSATIONS_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [row for part in parts for row in build_samples(part)], arrow_schema
                )

    def render_parts(df: DataFrame, windowed: bool) -> DataFrame:
        sorted_turns = sort_array(
            collect_list(struct("place", "role", "text", "is_repeated"))
        )
        parts_df = df.groupBy("conv_id", "part").agg(sorted_turns.alias("turns"))
        return parts_df.mapInArrow(render_batches, schema).withColumn(
            "windowed", lit(windowed)
        )

    message_cols = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    sort_key = struct(isnull("turn").alias("unnumbered"), "turn").alias("place")
    turns_df = conversations_df.select(
        col("conv_id").cast("long"), sort_key, *message_cols
    )
    turns_df = turns_df.withColumns(
        {"part": lit(0).cast("long"), "is_repeated": lit(False)}
    )
    if window is None:
        return render_parts(turns_df, False)
    long_ids_df = materialize(
        turns_df.groupBy("conv_id").count().where(col("count") > window.turns),
        "long-conversations",
    )
    if long_ids_df.isEmpty():
        return render_parts(turns_df, False)
    short_df, long_df = (
        join_null_safe(turns_df, long_ids_df, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return render_parts(short_df, False).union(
        render_parts(_assign_windows(long_df, window), True)
    )


def _assign_windows(turns: DataFrame, window: ContextWindow) -> DataFrame:
    """Assign each turn to its ``part`` and copy it into the parts that use it as context.

    No single task sorts a whole conversation.
    """
    numbered_df = with_partitioned_running_total(
        turns, "number", lit(1), ["conv_id"], ["place", "role", "text"]
    )
    turn_index = col("number") - 1
    numbered_df = numbered_df.withColumns(
        {"place": turn_index, "part": floor(turn_index / window.turns)}
    )
    with drafts(turns.sparkSession) as checkpoint:
        base_df = checkpoint(
            numbered_df.select("conv_id", "part", "place", "role", "text"), "turns"
        )
        is_recent = col("place") % window.turns >= window.turns - window.history
        history_df = base_df.where(is_recent).withColumn("part", col("part") + 1)

        # Forward-fill each role's last turn from the latest earlier part that has one.
        # A running count of such parts serves as the join key.
        roles = (window.system_role, window.prompt_role)
        turn = struct("place", "role", "text")
        last_turns = array(
            *(F.max(when(col("role") == role, turn)) for role in roles)
        ).alias("lasts")
        last_turns = base_df.groupBy("conv_id", "part").agg(last_turns)
        last_turns = checkpoint(
            last_turns.select(
                "conv_id", "part", posexplode("lasts").alias("kind", "last")
            ),
            "last-turns",
        )
        has_turn = col("last").isNotNull().cast("int")
        join_keys = ["conv_id", "kind", "seen"]
        counted_df = with_running_total(
            last_turns, "seen", has_turn, ["conv_id", "kind"], ["part"]
        )
        lookup_keys_df = counted_df.withColumn("seen", col("seen") - has_turn).drop(
            "last"
        )
        latest_df = join_null_safe(
            lookup_keys_df, counted_df.dropna(subset="last").drop("part"), join_keys
        )

        context_df = history_df.union(
            latest_df.select("conv_id", "part", "last.*")
        ).distinct()
        windows_df = base_df.withColumn("is_repeated", lit(False)).union(
            context_df.withColumn("is_repeated", lit(True))
        )
        return materialize(windows_df, "windows")


def render_incrementally(
    turns: Sequence[Turn],
    template: Template,
    trained_roles: Collection[str] = ("assistant",),
    num_context: int = 0,
) -> list[tuple[str, list[TurnSpan]]]:
    """Render one conversation into samples, returning each sample's text and the spans of its new turns.

    The first ``num_context`` turns are context only and get no spans.
    """
    samples = []
    spans = []
    previous = template(turns[:num_context]) if num_context else ""
    for index, turn in enumerate(turns[num_context:], num_context):
        current = template(turns[: index + 1])
        text_start, text_end = _find_text_span(
            current, turns[:index], turn.role, template
        )
        start = min(_common_prefix_length(previous, current), text_start)
        if spans and start < spans[-1].text_end:
            samples.append((previous, spans))
            spans = []
        elif spans:
            # A suffix that moves to the new end of the output, such as an EOS token, is not a history rewrite.
            spans[-1] = spans[-1]._replace(end=start)
        spans.append(
            TurnSpan(
                turn.role,
                start,
                len(current),
                text_start,
                text_end,
                turn.role in trained_roles,
            )
        )
        previous = current
    return [*samples, (previous, spans)] if spans else samples


def _find_text_span(
    output: str, history: Sequence[Turn], role: str, template: Template
) -> tuple[int, int]:
    """Locate the last turn's text between the prefix and suffix that the template emits for any text."""
    probe_a, probe_b = (
        template([*history, Turn(role, placeholder)]) for placeholder in "ab"
    )
    prefix_len = _common_prefix_length(probe_a, probe_b)
    suffix_len = _common_prefix_length(
        probe_a[prefix_len:][::-1], probe_b[prefix_len:][::-1]
    )
    start = _common_prefix_length(output, probe_a[:prefix_len])
    return start, len(output) - _common_prefix_length(
        output[start:][::-1], probe_a[len(probe_a) - suffix_len :][::-1]
    )


def _common_prefix_length(left: str, right: str) -> int:
    low, high = 0, min(len(left), len(right))
    if left.startswith(right) or right.startswith(left):
        return high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (
            (middle, high) if left[low:middle] == right[low:middle] else (low, middle)
        )
    return low

"""Format conversations as training text that is verified to round-trip to the same turns.

Text is rendered, parsed back and compared with its source. On a mismatch, the escape level of the conflicting
turns is raised until the round trip succeeds. This prevents user input from injecting a fake turn, while
content without conflicts is left unchanged.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.errors import InputError
from riskframe.llm.arrays import CHUNK_BYTES, chunk_batches
from riskframe.llm.documents import text_bytes
from riskframe.llm.spans import SPANS_SCHEMA
from riskframe.operators.ordering import prefix_scan
from riskframe.operators.relational import null_safe_join
from riskframe.sources.storage import materialize

PART_BYTES = 8 << 20
# Per-turn overhead added to the text size when sizing parts.
TURN_BYTES = 32
_PART_SCHEMA = f"part bigint, text string, loss_spans {SPANS_SCHEMA}, n_turns bigint, n_escaped bigint"


class Turn(NamedTuple):
    """A parsed turn, with the code point span of its escaped text in the rendered string."""

    role: str
    text: str
    start: int
    end: int


class ChatTemplate:
    """The grammar of a formatted conversation: a sequence of turns with nothing in between.

        turn = opener text closer                   for a role in `marks`
             | opener role separator text closer    for any other role, using the delimiters in `named`

    Rendered roles and texts contain no delimiters or `reserved` strings. Characters are escaped as `&#code;`.
    """

    def __init__(
        self,
        marks: Mapping[str, tuple[str, str]],
        named: tuple[str, str, str],
        reserved: Sequence[str] = (),
    ):
        control_tokens = {
            *named,
            *reserved,
            *(token for pair in marks.values() for token in pair),
        }
        self._marks, self._named = dict(marks), named
        self._roles = {opener: role for role, (opener, _) in marks.items()}
        if "" in control_tokens or len({*self._roles, named[0]}) <= len(marks):
            raise InputError(
                "marks must not be empty, and every role needs an opener of its own"
            )
        special_chars = sorted({*"".join(control_tokens), "&"})
        code_pattern = "|".join(str(ord(char)) for char in special_chars)
        control_pattern = "|".join(
            map(
                re.escape,
                sorted(control_tokens, key=lambda token: (-len(token), token)),
            )
        )
        self._control, self._reference = re.compile(control_pattern), re.compile(
            f"&#({code_pattern});"
        )
        # Level 1 escapes the first character of each conflict; level 2 escapes every special character.
        self._escapes = [
            re.compile(f"(?={control_pattern}|&#(?:{code_pattern});).", re.DOTALL),
            re.compile(f"[{''.join(map(re.escape, special_chars))}]"),
        ]

    def render(self, turns: Sequence[tuple[str, str]]) -> tuple[str, list[Turn], int]:
        """Render (role, text) pairs and return the text, the turns parsed from it and the number of escaped turns."""
        escape_levels = [0] * len(turns)
        while True:
            segments = [
                self._piece(*turn, level) for turn, level in zip(turns, escape_levels)
            ]
            if (
                parsed := self._read_back(text := "".join(segments), turns)
            ) is not None:
                return text, parsed, sum(level > 0 for level in escape_levels)
            conflicts = [
                i
                for i, segment in enumerate(segments)
                if self._read_back(segment, turns[i : i + 1]) is None
            ]
            if not conflicts or any(
                escape_levels[i] == len(self._escapes) for i in conflicts
            ):
                raise InputError(
                    "the template is ambiguous: its marks cannot be told apart even in escaped text"
                )
            for i in conflicts:
                escape_levels[i] += 1

    def parse(self, text: str) -> list[Turn]:
        """Parse formatted text into turns in one left-to-right pass. Raise ValueError if it violates the grammar."""
        control_matches, turns, position = self._control.finditer(text), [], 0

        def read_until(delimiter: str) -> tuple[str, int, int]:
            nonlocal position
            match = next(control_matches, None)
            if match is None or match[0] != delimiter:
                raise ValueError(f"{delimiter!r} is missing after position {position}")
            start, position = position, match.end()
            return self.unescape(text[start : match.start()]), start, match.start()

        while position < len(text):
            opener = next(control_matches, None)
            if (
                opener is None
                or opener.start() != position
                or opener[0] not in (*self._roles, self._named[0])
            ):
                raise ValueError(f"no turn opens at position {position}")
            position = opener.end()
            if (role := self._roles.get(opener[0])) is None:
                turns.append(
                    Turn(read_until(self._named[1])[0], *read_until(self._named[2]))
                )
            else:
                turns.append(Turn(role, *read_until(self._marks[role][1])))
        return turns

    def unescape(self, content: str) -> str:
        """Decode the template's `&#code;` escape sequences to restore the original content."""
        return self._reference.sub(lambda match: chr(int(match[1])), content)

    def _piece(self, role: str, text: str, escape_level: int) -> str:
        def escape(content: str) -> str:
            if escape_level == 0:
                return content
            return self._escapes[escape_level - 1].sub(
                lambda match: f"&#{ord(match[0])};", content
            )

        if role in self._marks:
            opener, closer = self._marks[role]
            return opener + escape(text) + closer
        opener, separator, closer = self._named
        return opener + escape(role) + separator + escape(text) + closer

    def _read_back(
        self, text: str, expected_turns: Sequence[tuple[str, str]]
    ) -> list[Turn] | None:
        """Return the parsed turns if they match `expected_turns`, otherwise None."""
        try:
            parsed = self.parse(text)
        except ValueError:
            return None
        return parsed if [turn[:2] for turn in parsed] == list(expected_turns) else None


INSTRUCT_TEMPLATE = ChatTemplate(
    marks={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    },
    named=("[ROLE]", "[/ROLE]", "[END]"),
)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    trained_roles: Sequence[str] = ("assistant",),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Render rows of (`conv_id`, `turn`, `role`, `text`) as training text.

    Returns `conv_id`, `part`, `text`, `loss_spans`, `n_turns` and `n_escaped`. `loss_spans` is the loss mask: the
    code point spans of `text` with content from `trained_roles`. Each conversation produces one row, part 0,
    unless it exceeds `part_bytes`. In that case it is split at turn boundaries across multiple tasks and rows;
    concatenating their texts in `part` order gives the full conversation.

    Turns are ordered by `turn`, nulls last, with ties broken by role and text. Duplicate rows are kept as repeated
    turns. A null role or text is treated as empty, rows with a null `conv_id` form one conversation, and other
    columns are ignored.
    """
    coalesced_cols = (
        F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")
    )
    normalized_df = turns_df.select(
        "conv_id", F.col("turn").isNull().alias("unnumbered"), "turn", *coalesced_cols
    )
    order_cols = ["unnumbered", "turn", "role", "text"]
    schema = StructType(
        [normalized_df.schema["conv_id"], *StructType.fromDDL(_PART_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def format_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_chars = [], 0
        rows = (row for batch in chunk_batches(batches) for row in batch.to_pylist())
        for key, part_rows in groupby(rows, itemgetter("conv_id", "part")):
            text, parsed, n_escaped = template.render(
                [(row["role"], row["text"]) for row in part_rows]
            )
            spans = [
                (turn.start, turn.end) for turn in parsed if turn.role in trained_roles
            ]
            buffer.append(
                dict(
                    zip(arrow_schema.names, (*key, text, spans, len(parsed), n_escaped))
                )
            )
            if (n_chars := n_chars + len(text)) >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, n_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    parts_df = _assign_parts(normalized_df, order_cols, part_bytes).repartition(
        "conv_id", "part"
    )
    sorted_df = parts_df.sortWithinPartitions("conv_id", "part", *order_cols).select(
        "conv_id", "part", "role", "text"
    )
    return sorted_df.mapInArrow(format_partition, schema)


def find_oversized_conversations(
    turns_df: DataFrame, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Return the `conv_id` of each conversation that may be split into parts. All others are formatted as one row."""
    sizes_df = turns_df.groupBy("conv_id").agg(
        F.sum(text_bytes() + TURN_BYTES).alias("size")
    )
    return materialize(
        sizes_df.where(F.col("size") > part_bytes).drop("size"),
        "oversized-conversations",
    )


def _assign_parts(
    turns_df: DataFrame, order_cols: Sequence[str], part_bytes: int
) -> DataFrame:
    """Assign each turn to a part by its byte offset. Only oversized conversations need the prefix sum."""
    turn_size = text_bytes() + TURN_BYTES
    oversized_ids_df = find_oversized_conversations(turns_df, part_bytes)
    offsets_df = null_safe_join(
        turns_df, oversized_ids_df, ["conv_id"], "left_anti"
    ).withColumn("before", F.lit(0))
    if not oversized_ids_df.isEmpty():
        oversized_df = null_safe_join(
            turns_df, oversized_ids_df, ["conv_id"], "left_semi"
        )
        offsets_df = offsets_df.unionByName(
            prefix_scan(oversized_df, ["conv_id"], order_cols, {"before": turn_size})
        )
    return offsets_df.withColumn("part", F.floor(F.col("before") / part_bytes))

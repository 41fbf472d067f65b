"""Chat formatting with round-trip validation: rendered text must parse back to the original turns."""

import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from quotemill.errors import QuotemillError
from quotemill.llm.text import batched, limit_text_batches, values

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_PART_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(_SPAN_TYPE),
        "n_escaped": pa.int64(),
        "whole": pa.bool_(),
    }
)
_DIGEST_TYPE = pa.struct(
    {
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_DIGEST_SCHEMA = pa.schema([("conv_id", pa.int64()), *_DIGEST_TYPE])

# Output batch sizes, in characters and rows, that a task buffers before yielding to Spark.
_BATCH_CHARS = 2**22
_BATCH_ROWS = 10_000


class ChatSyntaxError(QuotemillError):
    """The text does not conform to the template's grammar."""


class Turn(NamedTuple):
    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A turn with the offsets of its escaped text in the formatted conversation."""

    turn: Turn
    start: int
    end: int


class Template:
    """Chat template with the grammar ``(opener text closer | other[0] role other[1] text other[2])*``.

    ``roles`` maps each known role to its opener and closer; any other role name is written between the ``other``
    markers. A marker inside a text is escaped with a backslash after its first character, so tokenizers cannot
    mistake it for a control token. Markers that already look escaped get another backslash, so escaping is reversible.
    """

    def __init__(
        self, roles: Mapping[str, tuple[str, str]], other: tuple[str, str, str]
    ):
        self.roles, self.other = dict(roles), other
        self.markers = sorted(
            {*other, *itertools.chain(*roles.values())},
            key=lambda marker: (-len(marker), marker),
        )
        self._role_of = {opener: role for role, (opener, _) in roles.items()}
        if len({other[0], *self._role_of}) <= len(roles):
            raise ValueError("each role needs an opener of its own")
        if any(len(marker) < 2 or "\\" in marker for marker in self.markers):
            raise ValueError("a marker needs two or more characters and no backslash")
        marker_parts = [
            (re.escape(marker[0]), re.escape(marker[1:])) for marker in self.markers
        ]
        self._marker = re.compile("|".join(map(re.escape, self.markers)))
        self._to_escape = re.compile(
            "|".join(rf"{head}(?=\\*{tail})" for head, tail in marker_parts)
        )
        self._escaped = re.compile(
            "|".join(rf"{head}\\(?=\\*{tail})" for head, tail in marker_parts)
        )

    def escape(self, text: str) -> str:
        return self._to_escape.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda match: match[0][0], text)

    def render(self, turn: Turn) -> str:
        """Wrap the turn in its role's markers without escaping it."""
        if turn.role in self.roles:
            return turn.text.join(self.roles[turn.role])
        return f"{self.other[0]}{turn.role}{self.other[1]}{turn.text}{self.other[2]}"

    def parse(self, formatted: str) -> list[ParsedTurn]:
        """Parse turns left to right without backtracking. Raise ``ChatSyntaxError`` on an unexpected marker."""
        position = 0

        def read_until(closer: str) -> tuple[str, int, int]:
            nonlocal position
            match = self._marker.search(formatted, position)
            if not match or match[0] != closer:
                raise ChatSyntaxError(
                    f"the first marker after character {position} is not {closer}"
                )
            start, position = position, match.end()
            return self.unescape(formatted[start : match.start()]), start, match.start()

        turns = []
        while position < len(formatted):
            opener = self._marker.match(formatted, position)
            if not opener or opener[0] not in (self.other[0], *self._role_of):
                raise ChatSyntaxError(f"no turn opens at character {position}")
            position = opener.end()
            if opener[0] == self.other[0]:
                role, closer = read_until(self.other[1])[0], self.other[2]
            else:
                role = self._role_of[opener[0]]
                closer = self.roles[role][1]
            text, start, end = read_until(closer)
            turns.append(ParsedTurn(Turn(role, text), start, end))
        return turns

    def round_trip(self, turns: Sequence[Turn]) -> tuple[str, list[ParsedTurn], int]:
        """Render and reparse the turns, escaping any that fail to round-trip, until all match the input.

        Returns the formatted text, the parsed turns and the number of escaped turns.
        """
        candidates = list(turns)
        while (
            parsed := self._recovered(
                formatted := "".join(map(self.render, candidates)), turns
            )
        ) is None:
            repaired = [
                (
                    candidate
                    if self._recovered(self.render(candidate), [turn])
                    else Turn(*map(self.escape, turn))
                )
                for candidate, turn in zip(candidates, turns)
            ]
            if repaired == candidates:
                raise ChatSyntaxError(
                    "the template's markers overlap, so that escaping cannot separate these turns"
                )
            candidates = repaired
        return (
            formatted,
            parsed,
            sum(candidate != turn for candidate, turn in zip(candidates, turns)),
        )

    def _recovered(
        self, formatted: str, expected_turns: Sequence[Turn]
    ) -> list[ParsedTurn] | None:
        try:
            parsed = self.parse(formatted)
        except ChatSyntaxError:
            return None
        return (
            parsed
            if [parsed_turn.turn for parsed_turn in parsed] == list(expected_turns)
            else None
        )


INSTRUCTION_TEMPLATE = Template(
    {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    },
    other=("[ROLE]", "[SAYS]", "[/ROLE]"),
)


def format_conversations(
    turns: DataFrame,
    template: Template = INSTRUCTION_TEMPLATE,
    trained_role: str = "assistant",
    section_turns: int = 128,
    part_chars: int = 2**20,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` into ``(conv_id, section, part, text, loss_spans, n_escaped, whole)``.

    ``loss_spans`` is the loss mask: the ``[start, end)`` code point range of the text of each ``trained_role`` turn.
    A typical conversation produces one row, flagged ``whole``. Long ones are split into sections of ``section_turns``
    turn numbers, formatted in parallel, and sections are split at turn boundaries into parts of about ``part_chars``.
    To rebuild the text, concatenate rows ordered by ``section`` (nulls last) and ``part``. Only section 0 can be
    ``whole``.

    Null texts and roles are treated as empty. Null turn numbers sort last, and ties are broken by role and text.
    Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored.
    """

    def iter_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (conv_id, section), rows in itertools.groupby(
            _iter_rows(batches), itemgetter(0, 1)
        ):
            first_row = next(rows)
            is_only_section = section == 0 and first_row[2] is not None
            turn_iter = (
                Turn(role, text)
                for _, _, role, text in itertools.chain([first_row], rows)
                if role is not None
            )
            chunks = batched(
                turn_iter, lambda turn: len(template.render(turn)), part_chars
            )
            for part, (chunk, next_chunk) in enumerate(
                itertools.pairwise(itertools.chain(chunks, [None]))
            ):
                text, parsed, n_escaped = template.round_trip(chunk)
                spans = [
                    (start, end)
                    for turn, start, end in parsed
                    if turn.role == trained_role
                ]
                is_whole = is_only_section and part == 0 and next_chunk is None
                yield dict(
                    zip(
                        _PART_SCHEMA.names,
                        (conv_id, section, part, text, spans, n_escaped, is_whole),
                    )
                )

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in batched(
            iter_parts(batches), lambda part: len(part["text"]), _BATCH_CHARS
        ):
            yield pa.RecordBatch.from_pylist(records, _PART_SCHEMA)

    limit_text_batches(turns.sparkSession)
    sectioned_turns = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        f"turn div {section_turns} AS section",
        "turn",
        "role",
        "text",
    ).fillna("", ["role", "text"])
    # A sentinel row with a null turn and role sorts first in section 0 and signals that other sections exist.
    sentinels = (
        sectioned_turns.where("NOT section <=> 0")
        .selectExpr("conv_id", "0L AS section")
        .distinct()
    )
    return (
        sectioned_turns.unionByName(sentinels, allowMissingColumns=True)
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
        .drop("turn")
        .mapInArrow(format_partition, from_arrow_schema(_PART_SCHEMA))
    )


def compute_conversation_digests(
    formatted: DataFrame, template: Template = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Compute one row of audit checksums per conversation, using only its formatted text and loss mask.

    ``turns_sha256`` hashes the role and text of every parsed turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. ``whole`` conversations are hashed map-side to avoid
    shuffling their text. SHA-256 is sequential, so the parts of a split conversation stream through a single task.
    """

    def compute_digest(parts: Iterable[tuple]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for *_, text, spans in parts:
            parsed = template.parse(text)
            loss_text = "".join(
                template.unescape(text[span["start"] : span["end"]]) for span in spans
            )
            turns_hash.update(
                "".join(f"{turn.role}\n{turn.text}\n" for turn, _, _ in parsed).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(parsed)
            loss_chars += len(loss_text)
            formatted_chars += len(text)
        row = (
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        return dict(zip(_DIGEST_TYPE.names, row))

    @F.arrow_udf(from_arrow_type(_DIGEST_TYPE))
    def digest_if_whole(
        is_whole: pa.Array, texts: pa.Array, spans: pa.Array
    ) -> pa.Array:
        rows = zip(*map(values, (is_whole, texts, spans)))
        return pa.array(
            [compute_digest([row]) if row[0] else None for row in rows], _DIGEST_TYPE
        )

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (conv_id, precomputed_digest), parts in itertools.groupby(
            _iter_rows(batches), itemgetter(0, 1)
        ):
            yield {"conv_id": conv_id, **(precomputed_digest or compute_digest(parts))}

    def compute_partition_digests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in itertools.batched(iter_digests(batches), _BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(records, _DIGEST_SCHEMA)

    limit_text_batches(formatted.sparkSession)
    unhashed_cols = [
        F.when(~F.col("whole"), F.col(col_name)).alias(col_name)
        for col_name in ("text", "loss_spans")
    ]
    precomputed_digest = digest_if_whole("whole", "text", "loss_spans").alias("known")
    return (
        formatted.select(
            "conv_id", "section", "part", precomputed_digest, *unhashed_cols
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("section"), "part")
        .select("conv_id", "known", "text", "loss_spans")
        .mapInArrow(compute_partition_digests, from_arrow_schema(_DIGEST_SCHEMA))
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*map(values, batch.columns))

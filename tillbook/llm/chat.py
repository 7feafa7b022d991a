"""Chat template rendering for training data, with round-trip validation.

Each turn is first rendered without escaping. If parsing does not reproduce the original turn,
progressively stricter escaping is applied until the round trip succeeds.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.execution import map_partition_rows, map_text_batches, sanitize_text

_FORMATTED_SCHEMA = (
    "conv_id long, section long, part int, text string,"
    " loss_spans array<struct<start: int, end: int>>, n_turns int, n_escaped int"
)
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
    " formatted_chars long"
)


class Turn(NamedTuple):
    """A parsed turn, with the code point offsets of its escaped content in the rendered text."""

    role: str
    text: str
    start: int
    end: int


@dataclass(frozen=True)
class ChatTemplate:
    """The grammar of a rendered conversation.

        conversation = turn*
        turn         = opener content closer                    for one of the `roles`
                     | named[0] content named[1] content named[2]    for any other role
        content      = text without markers, where `&#N;` encodes `&` or a marker's first character

    `reserved` strings are not delimiters, but must not appear in content either.
    """

    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("<<SYS>>", "<</SYS>>"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[ANSWER]", "</s>"),
        }
    )
    named: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    reserved: tuple[str, ...] = ("<s>",)
    trained_role: str = "assistant"

    def parse(self, rendered: str) -> list[Turn]:
        """Parse rendered text into turns, left to right. Raise ValueError if it is malformed."""
        markers, turns, position = self._markers.finditer(rendered), [], 0

        def read_until(closer: str) -> tuple[str, int, int]:
            nonlocal position
            match = next(markers, None)
            if match is None or match[0] != closer:
                raise ValueError(f"expected {closer} after character {position}")
            start, position = position, match.end()
            return self.unescape(rendered[start : match.start()]), start, match.start()

        for opener in markers:
            if opener.start() != position or opener[0] not in self._opened_roles:
                raise ValueError(f"expected a turn at character {position}")
            role, position = self._opened_roles[opener[0]], opener.end()
            closer = self.named[2] if role is None else self.roles[role][1]
            role = read_until(self.named[1])[0] if role is None else role
            turns.append(Turn(role, *read_until(closer)))
        if position != len(rendered):
            raise ValueError(f"expected a turn at character {position}")
        return turns

    def render(self, role: str, text: str) -> tuple[str, bool]:
        """Render a turn with the least escaping that round-trips. Return (text, was_escaped)."""
        for escape_pattern in (None, *self._escalation):
            name, content = (
                escape_pattern.sub(_to_char_entity, x) if escape_pattern else x
                for x in (role, text)
            )
            fallback_markers = f"{self.named[0]}{name}{self.named[1]}", self.named[2]
            opener, closer = self.roles.get(role, fallback_markers)
            if self._recovers(rendered := opener + content + closer, role, text):
                return rendered, escape_pattern is not None
        raise ValueError(f"the template's markers are ambiguous for the role {role!r}")

    def unescape(self, content: str) -> str:
        """Decode the character entities in escaped content."""
        return self._entities.sub(lambda entity: chr(int(entity[1])), content)

    def _recovers(self, rendered: str, role: str, text: str) -> bool:
        try:
            return [turn[:2] for turn in self.parse(rendered)] == [(role, text)]
        except ValueError:
            return False

    @cached_property
    def _control_strings(self) -> list[str]:
        role_markers = {marker for pair in self.roles.values() for marker in pair}
        return sorted(
            role_markers.union(self.named, self.reserved), key=len, reverse=True
        )

    @cached_property
    def _opened_roles(self) -> dict[str, str | None]:
        return {opener: role for role, (opener, _) in self.roles.items()} | {
            self.named[0]: None
        }

    @cached_property
    def _markers(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self._control_strings)))

    @cached_property
    def _escapable(self) -> set[str]:
        return {marker[0] for marker in self._control_strings} | {"&"}

    @cached_property
    def _entities(self) -> re.Pattern:
        return re.compile(
            f"&#({'|'.join(str(ord(char)) for char in self._escapable)});"
        )

    @cached_property
    def _escalation(self) -> list[re.Pattern]:
        """Escape patterns by strictness: markers, markers and entities, any escapable character."""
        char_class = f"[{re.escape(''.join(self._escapable))}]"
        markers = self._markers.pattern
        entities = self._entities.pattern
        lookaheads = markers, f"{markers}|{entities}", ""
        return [re.compile(f"(?={lookahead}){char_class}") for lookahead in lookaheads]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    section_turns: int = 1024,
    part_chars: int = 2**22,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as `text` with `loss_spans`.

    The spans are code point ranges of the trained role's content. `n_turns` and `n_escaped` count
    a row's total and escaped turns. A typical conversation produces one row. To bound task and
    value sizes, a large one gets a `section` per `section_turns` turn numbers, and within it a new
    `part` after `part_chars` characters. Concatenate by `section` and `part` to reassemble it.

    Every input row is a turn, including duplicates. Turns are sorted by number (nulls last), role
    and text. A null role or text is treated as empty, and null `conv_id`s form one conversation.
    """
    normalized_df = turns.select(
        F.col("conv_id").cast("long"),
        F.coalesce(F.floor(F.col("turn") / section_turns), F.lit(2**63 - 1)).alias(
            "section"
        ),
        F.col("turn").cast("long"),
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    sorted_df = normalized_df.repartition("conv_id", "section").sortWithinPartitions(
        *normalized_df.columns
    )
    return map_partition_rows(
        sorted_df, partial(_format_partition, template, part_chars), _FORMATTED_SCHEMA
    )


def parse_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each rendered `conv_id`, `section` and `part` into `turns` of role and text."""

    def parse_batch(batch: pa.RecordBatch) -> dict[str, object]:
        turns = [
            [turn[:2] for turn in template.parse(text)]
            for text in batch["text"].to_pylist()
        ]
        return {name: batch[name] for name in ("conv_id", "section", "part")} | {
            "turns": turns
        }

    schema = "conv_id long, section long, part int, turns array<struct<role: string, text: string>>"
    return map_text_batches(
        formatted_df.select("conv_id", "section", "part", "text"), parse_batch, schema
    )


def digest_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute checksums per conversation using only the rendered text and its loss spans.

    `turns_sha256` hashes the role, a newline, the text and a newline for each of the `n_turns`.
    `loss_sha256` hashes the `loss_chars` unescaped characters in the loss spans. SHA-256 is
    sequential, so a conversation's parts stream through a single task, one at a time.
    """
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    parts_df = sorted_df.select("conv_id", "text", "loss_spans")
    return map_partition_rows(
        parts_df, partial(_digest_partition, template), _DIGEST_SCHEMA
    )


def _to_char_entity(sign: re.Match) -> str:
    return f"&#{ord(sign[0])};"


def _format_partition(
    template: ChatTemplate, part_chars: int, rows: Iterable[dict]
) -> Iterator[dict]:
    for (conv_id, section), turns in groupby(rows, itemgetter("conv_id", "section")):
        for part_idx, chunk in enumerate(_chunk_turns(turns, part_chars)):
            rendered, escaped_flags = zip(
                *(template.render(*turn) for turn in chunk), strict=True
            )
            text = "".join(rendered)
            parsed_turns = template.parse(text)
            if [turn[:2] for turn in parsed_turns] != chunk:
                raise ValueError(
                    f"the template's markers run together in conversation {conv_id}"
                )
            loss_turns = [
                turn for turn in parsed_turns if turn.role == template.trained_role
            ]
            yield {
                "conv_id": conv_id,
                "section": section,
                "part": part_idx,
                "text": text,
                "loss_spans": [(turn.start, turn.end) for turn in loss_turns],
                "n_turns": len(chunk),
                "n_escaped": sum(escaped_flags),
            }


def _chunk_turns(
    turns: Iterable[dict], part_chars: int
) -> Iterator[list[tuple[str, str]]]:
    chunk, chunk_chars = [], 0
    for turn in turns:
        if chunk_chars >= part_chars:
            yield chunk
            chunk, chunk_chars = [], 0
        chunk.append((turn["role"], turn["text"]))
        chunk_chars += len(turn["role"]) + len(turn["text"]) + 1
    yield chunk


def _digest_partition(template: ChatTemplate, rows: Iterable[dict]) -> Iterator[dict]:
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        turns_hash = sha256()
        loss_hash = sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            formatted_chars += len(part["text"])
            for turn in template.parse(part["text"]):
                turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
                n_turns += 1
            for span in part["loss_spans"]:
                loss_text = template.unescape(part["text"][span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
        yield {
            "conv_id": conv_id,
            "n_turns": n_turns,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_chars": loss_chars,
            "loss_sha256": loss_hash.hexdigest(),
            "formatted_chars": formatted_chars,
        }

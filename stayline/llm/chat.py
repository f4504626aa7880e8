"""Format conversations for training, with a loss mask over the assistant's messages.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Long conversations are split
into parts that are rendered independently, so no single row has to hold an entire conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from stayline.llm.documents import make_batch_builder, map_batches, text_or_empty
from stayline.llm.templates import compile_template
from stayline.plans.joins import lookup_join
from stayline.plans.ordered import RangePartitionedRows, with_row_number
from stayline.plans.workspace import pinned

TURNS_PER_PART = 256

DEFAULT_CHAT_TEMPLATE = """
{%- for message in messages -%}
    {{ turn_start + message.role + '\\n' }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.content }}{% endgeneration %}
    {%- else -%}
        {{ message.content }}
    {%- endif -%}
    {{ turn_end + '\\n' }}
{%- endfor -%}
{%- if add_generation_prompt %}{{ turn_start + 'assistant\\n' }}{% endif -%}
"""

_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_RENDERED_SCHEMA = "text string, loss_spans array<struct<start: long, end: long>>"
_FORMATTED_SCHEMA = (
    f"conv_id long, part int, n_parts int, n_turns long, {_RENDERED_SCHEMA}"
)
_AUDIT_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, its constants, and the strings a model would interpret as control tokens.

    The turn markers are treated as control strings and are also exposed as template constants.
    """

    template: str = DEFAULT_CHAT_TEMPLATE
    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    control_strings: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )
    constants: Mapping[str, object] = field(
        default_factory=lambda: {"add_generation_prompt": False}
    )

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self._controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    def escape(self, text: str) -> str:
        """Double each backslash, then insert a backslash after the first character of each control string.

        Matching is case-insensitive, so a template's ``upper`` or ``lower`` cannot turn text into a control string.
        """
        return self._control_start.sub(self._broken, text.replace("\\", "\\\\"))

    def unescape(self, text: str) -> str:
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def read_turns(self, text: str) -> list[tuple[str, str]]:
        """Parse ``(role, text)`` pairs from text rendered with ``DEFAULT_CHAT_TEMPLATE``."""
        return [
            (self.unescape(role), self.unescape(content))
            for role, content in self._turn.findall(text)
        ]

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.turn_end, *self.control_strings)

    @cached_property
    def _control_start(self) -> re.Pattern:
        """Regex matching the first character of any control string, with a lookahead covering the longest one."""
        first_chars = re.escape(
            "".join(sorted({control[0] for control in self._controls}))
        )
        return re.compile(
            f"[{first_chars}](?=(.{{1,{max(map(len, self._controls))}}}))",
            re.DOTALL | re.IGNORECASE,
        )

    @cached_property
    def _caseless_controls(self) -> tuple[str, ...]:
        return tuple(map(_fold_case, self._controls))

    def _broken(self, match: re.Match) -> str:
        return (
            f"{match[0]}\\"
            if _fold_case(match[0] + match[1]).startswith(self._caseless_controls)
            else match[0]
        )

    @cached_property
    def _turn(self) -> re.Pattern:
        start = re.escape(self.turn_start)
        end = re.escape(self.turn_end)
        return re.compile(rf"{start}((?:\\.|[^\\\n])*)\n(.*?){end}\n", re.DOTALL)


def _fold_case(text: str) -> str:
    # Uppercase first so that a dotless i or a ligature is normalized to plain letters.
    return text.upper().lower()


def format_conversations(
    turns_df: DataFrame,
    chat_format: ChatFormat | None = None,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render one row per ``conv_id`` and zero-based ``part``, with ``n_parts``, ``n_turns``, ``text`` and ``loss_spans``.

    Each part has at most ``turns_per_part`` turns; concatenating the parts in order gives the full
    conversation. Spans are end-exclusive code point offsets into the part's text. Roles and texts are
    escaped, so neither can inject a turn.

    A null role or text is treated as empty. Rows are ordered by ``turn`` (nulls last), with ties broken
    by role and text hash; duplicate rows are kept. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces an empty result.
    """
    fmt = chat_format or ChatFormat()
    markers = {"turn_start": fmt.turn_start, "turn_end": fmt.turn_end}
    render = compile_template(fmt.template, markers | dict(fmt.constants))

    def render_batch(batch: pa.RecordBatch) -> list:
        parts = []
        for turns, turn_offset, total_turns in zip(
            *(batch[name].to_pylist() for name in ("turns", "before", "total")),
            strict=True,
        ):
            escaped = [
                (
                    fmt.escape(turn["role"]).replace("\n", "\\\n"),
                    fmt.escape(turn["text"]),
                )
                for turn in turns
            ]
            rendered = render(escaped, turn_offset, total_turns)
            parts.append((len(turns), rendered.text, rendered.spans))
        return [
            batch["conv_id"],
            batch["part"],
            batch["n_parts"],
            *zip(*parts, strict=True),
        ]

    bucketed_df = _bucket_turns(turns_df, turns_per_part)
    bucket_sizes_df = pinned(
        bucketed_df.groupBy("place").count().select("place", "place.*", "count")
    )
    ordered_buckets = RangePartitionedRows.of(
        bucket_sizes_df, ["conv_id"], [asc_nulls_last("stretch"), "lot"]
    )
    part_offsets_df = ordered_buckets.with_totals(
        {"parts": lit(1), "end": col("count")}
    ).selectExpr(
        "place",
        "parts - 1 AS part",
        "parts_total AS n_parts",
        "end - count AS before",
        "end_total AS total",
    )
    parts_df = (
        bucketed_df.groupBy("place")
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .join(part_offsets_df, "place")
    )
    parts_df = parts_df.select(
        "place.conv_id", "part", "n_parts", "before", "total", "turns"
    )
    return map_batches(
        parts_df, render_batch, _FORMATTED_SCHEMA, sized_by="turns", batch_size=2**11
    )


def _bucket_turns(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Return each row as a sortable ``turn`` struct with a bucket key, ``place``, shared by at most ``max_turns`` rows.

    A bucket covers a range (``stretch``) of ``max_turns`` turn numbers in one conversation. Buckets that
    overflow due to duplicate or null turn numbers are ranked across tasks and split into sub-buckets (``lot``).
    """
    turn_number = col("turn").cast("long")
    role = coalesce("role", lit("")).alias("role")
    conv_id = col("conv_id").cast("long").alias("conv_id")
    turn_range = floor(turn_number / max_turns).alias("stretch")
    bucketed_df = turns_df.select(
        struct(conv_id, turn_range, lit(0).cast("long").alias("lot")).alias("place"),
        struct(
            turn_number.isNull(),
            turn_number,
            role,
            xxhash64(text_or_empty()),
            text_or_empty().alias("text"),
        ).alias("turn"),
    )
    oversized_df = pinned(
        bucketed_df.groupBy("place").count().filter(col("count") > max_turns)
    )
    if oversized_df.count() == 0:
        return bucketed_df

    flagged_df = lookup_join(bucketed_df, oversized_df, ["place"], spread_by="turn")
    numbered_df = pinned(
        flagged_df.filter("count IS NOT NULL").withColumn(
            "row_no", monotonically_increasing_id()
        )
    )
    ranked_df = with_row_number(
        numbered_df, ["place"], [col("turn").dropFields("text"), "row_no"], "rank"
    )
    split_df = ranked_df.select(
        col("place").withField("lot", floor((col("rank") - 1) / max_turns)), "turn"
    )
    return flagged_df.filter("count IS NULL").select("place", "turn").union(split_df)


def audit_conversations(
    formatted_df: DataFrame, chat_format: ChatFormat | None = None
) -> DataFrame:
    """Parse the output of ``DEFAULT_CHAT_TEMPLATE`` and compute counts and checksums for each conversation.

    The result has ``conv_id``, ``n_turns``, ``turns_sha256`` (over each turn's role, newline, text and
    newline), ``loss_chars`` and ``loss_sha256`` (over the unescaped text in the loss spans) and
    ``formatted_chars``. Single-part conversations are hashed before the shuffle. Hashing is sequential, so
    the parts of a multi-part conversation are streamed through a single task.
    """
    fmt = chat_format or ChatFormat()
    build_batch = make_batch_builder(_AUDIT_SCHEMA)

    def compute_audit(conv_id: int | None, parts: Iterable[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            for role, text in fmt.read_turns(part["text"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in part["loss_spans"]:
                text = fmt.unescape(part["text"][span["start"] : span["end"]])
                loss_hash.update(text.encode())
                loss_chars += len(text)
            formatted_chars += len(part["text"])
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def audit_single_parts(batch: pa.RecordBatch) -> list:
        rows = [
            (
                (None, None, compute_audit(part["conv_id"], [part]))
                if part["n_parts"] == 1
                else (part["text"], part["loss_spans"], None)
            )
            for part in batch.to_pylist()
        ]
        return [batch["conv_id"], batch["part"], *zip(*rows, strict=True)]

    def get_or_compute_audit(conv_id: int | None, parts: Iterator[dict]) -> tuple:
        first = next(parts)
        return (
            tuple(first["audit"].values())
            if first["audit"]
            else compute_audit(conv_id, chain([first], parts))
        )

    def audit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = chain.from_iterable(batch.to_pylist() for batch in batches)
        results = (
            get_or_compute_audit(*conversation)
            for conversation in groupby(parts, itemgetter("conv_id"))
        )
        while rows := list(islice(results, 1024)):
            yield build_batch(list(zip(*rows, strict=True)))

    partial_df = map_batches(
        formatted_df,
        audit_single_parts,
        f"conv_id long, part int, {_RENDERED_SCHEMA}, audit struct<{_AUDIT_SCHEMA}>",
    )
    return (
        partial_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(audit_partition, _AUDIT_SCHEMA)
    )

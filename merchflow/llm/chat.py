"""Chat formatting: normalise records in various layouts to canonical turns, then render training text with a loss mask.

A record's layout is detected from its fingerprint, a hash of its nested field paths, which selects a declarative
mapping. Formatting uses only row-level Spark SQL expressions, so it needs no shuffle and no Python worker.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchflow.llm.blocks import with_struct_fields

_TURNS_SCHEMA = "array<struct<role: string, text: string>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark does not eliminate common subexpressions inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _exclusive_prefix_sums(numbers: Column, run: int = 256) -> Column:
    """Compute exclusive prefix sums, using subtotals over chunks of `run` elements to stay fast on large arrays."""

    def sum_slice(values: Column, offset: Column, length: Column | int) -> Column:
        return F.aggregate(
            F.slice(values, offset + 1, length), F.lit(0), lambda acc, x: acc + x
        )

    def compute_prefix_sums(subtotals: Column) -> Column:
        def sum_preceding(_: Column, index: Column) -> Column:
            return sum_slice(
                subtotals, F.lit(0), (index / run).cast("int")
            ) + sum_slice(numbers, index - index % run, index % run)

        return F.transform(numbers, sum_preceding)

    chunk_starts = F.sequence(F.lit(0), F.array_size(numbers), F.lit(run))
    return _let(
        F.transform(chunk_starts, lambda start: sum_slice(numbers, start, run)),
        compute_prefix_sums,
    )


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )


def _extract_text(value: Column, path: str) -> Column:
    """Extract the text at a dotted path, concatenating across the elements of any array (marked `[]`) in the path."""
    head, array_marker, rest = path.partition("[].")
    if not array_marker:
        return F.try_variant_get(value, f"$.{head}", "string")
    items = F.try_variant_get(value, f"$.{head}", "array<variant>")
    return F.array_join(F.transform(items, lambda item: _extract_text(item, rest)), "")


@dataclass(frozen=True)
class Turn:
    """Maps the fields at `paths` to a single turn with a fixed role.

    Non-empty fields are joined with a blank line. No turn is produced if all fields are null.
    """

    role: str
    paths: Sequence[str]

    def read(self, record: Column) -> Column:
        texts = F.array_compact(
            F.array(*[_extract_text(record, path) for path in self.paths])
        )
        turn = _make_turn(
            F.lit(self.role), F.array_join(F.array_remove(texts, ""), "\n\n")
        )
        return F.array_repeat(turn, F.least(F.size(texts), F.lit(1)))


@dataclass(frozen=True)
class Messages:
    """Maps each message in the array at `path` to a turn.

    `roles` maps speaker names to roles; unmapped names are unchanged. If a message has no value at `text`, the
    first non-null field in `other_texts` is used as a fallback.
    """

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)
    other_texts: Sequence[str] = ()

    @property
    def paths(self) -> Sequence[str]:
        return [
            f"{self.path}[].{name}"
            for name in (self.role, self.text, *self.other_texts)
        ]

    def read(self, record: Column) -> Column:
        def parse_message(message: Column) -> Column:
            speaker = _extract_text(message, self.role)
            role_cases = [
                F.when(speaker == name, role) for name, role in self.roles.items()
            ]
            texts = [
                _extract_text(message, path) for path in (self.text, *self.other_texts)
            ]
            return _make_turn(F.coalesce(*role_cases, speaker), F.coalesce(*texts))

        return F.transform(
            F.try_variant_get(record, f"$.{self.path}", "array<variant>"), parse_message
        )


@dataclass(frozen=True)
class ChatLayout:
    """Maps one record schema to turns. Every path in `parts` is required unless listed in `optional`."""

    name: str
    parts: Sequence[Turn | Messages]
    optional: Sequence[str] = ()

    @property
    def paths(self) -> set[str]:
        return {path for part in self.parts for path in part.paths}

    def shapes(self) -> Iterator[tuple[str, ...]]:
        """Yield each combination of field paths that this layout accepts, as a sorted tuple."""
        for num_omitted in range(len(self.optional) + 1):
            for omitted_paths in combinations(self.optional, num_omitted):
                yield tuple(sorted(self.paths.difference(omitted_paths)))


_SYSTEM_TURN = Turn("system", ["system"])

# Common layouts of published instruction and chat datasets.
LAYOUTS = (
    ChatLayout(
        "messages", [_SYSTEM_TURN, Messages("messages", "role", "content")], ["system"]
    ),
    ChatLayout(
        "message_parts",
        [_SYSTEM_TURN, Messages("messages", "role", "content[].text")],
        ["system"],
    ),
    ChatLayout(
        "mixed_messages",
        [
            _SYSTEM_TURN,
            Messages("messages", "role", "content[].text", other_texts=["content"]),
        ],
        ["system"],
    ),
    ChatLayout(
        "speakers",
        [
            _SYSTEM_TURN,
            Messages(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ],
        ["system"],
    ),
    ChatLayout(
        "instruction",
        [
            _SYSTEM_TURN,
            Turn("user", ["instruction", "input"]),
            Turn("assistant", ["output"]),
        ],
        ["system", "input"],
    ),
    ChatLayout(
        "completion",
        [_SYSTEM_TURN, Turn("user", ["prompt"]), Turn("assistant", ["completion"])],
        ["system"],
    ),
    ChatLayout(
        "response",
        [_SYSTEM_TURN, Turn("user", ["prompt"]), Turn("assistant", ["response"])],
        ["system"],
    ),
    ChatLayout(
        "question",
        [Turn("user", ["context", "question"]), Turn("assistant", ["answer"])],
        ["context"],
    ),
)


def _leaf_paths(value: Column, prefix: Column, depth: int) -> Column:
    """Return the distinct leaf paths of a parsed JSON value, recursing at most `depth` levels."""
    if not depth:
        return F.array(prefix)

    def make_child(path: Column, content: Column) -> Column:
        return F.struct(path.alias("path"), content.alias("content"))

    fields = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))
    items = F.try_variant_get(value, "$", "array<variant>")
    children = F.coalesce(
        F.transform(
            fields,
            lambda entry: make_child(
                F.concat_ws(".", prefix, entry["key"]), entry["value"]
            ),
        ),
        F.transform(
            items, lambda item: make_child(F.concat(prefix, F.lit("[]")), item)
        ),
    )
    child_paths = F.transform(
        children, lambda child: _leaf_paths(child["content"], child["path"], depth - 1)
    )
    return F.coalesce(F.array_distinct(F.flatten(child_paths)), F.array(prefix))


def _fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_sort(paths))


def _fingerprints(shapes: Iterable[Sequence[str]]) -> list[Column]:
    return [_fingerprint(F.lit(list(shape))) for shape in shapes]


def with_canonical_turns(
    df: DataFrame, record_col: str = "record", layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Add `fingerprint`, `layout` and `turns` columns, replacing any existing columns with those names.

    Records can be variants or JSON strings. Spark treats JSON containing a string of over 20 million characters as
    malformed. The fingerprint ignores fields that no layout reads, such as ids and licences. It also ignores null
    fields outside arrays if no layout matches with them included, because a union of datasets gives every record
    the fields of all the others.

    Null, malformed and unrecognised records are kept, with null `layout` and `turns`. A message's null role or text
    becomes an empty string. Rows are converted independently, so duplicates are preserved and empty input produces
    empty output.
    """
    shapes = [shape for layout in layouts for shape in layout.shapes()]
    if len(set(shapes)) < len(shapes):
        raise ValueError("Two layouts accept the same set of fields.")
    known_paths = sorted({path for shape in shapes for path in shape})
    max_depth = 2 + max(path.count(".") + path.count("[]") for path in known_paths)

    def apply_layout(parsed: Column, fingerprint: Column) -> Column:
        def build_result(name: str | None, turns: Column) -> Column:
            layout_name = F.lit(name).cast("string").alias("layout")
            return F.struct(
                fingerprint.alias("fingerprint"),
                layout_name,
                turns.cast(_TURNS_SCHEMA).alias("turns"),
            )

        layout_cases = [
            F.when(
                fingerprint.isin(_fingerprints(layout.shapes())),
                build_result(
                    layout.name, F.concat(*[part.read(parsed) for part in layout.parts])
                ),
            )
            for layout in layouts
        ]
        return F.coalesce(*layout_cases, build_result(None, F.lit(None)))

    def convert_record(parsed: Column) -> Column:
        def is_populated(path: Column) -> Column:
            value = F.try_variant_get(parsed, F.concat(F.lit("$."), path), "string")
            return F.when(path.contains("[]"), True).otherwise(value.isNotNull())

        def resolve_fingerprint(paths: Column) -> Column:
            matches_layout = _fingerprint(paths).isin(_fingerprints(shapes))
            return _fingerprint(
                F.when(matches_layout, paths).otherwise(F.filter(paths, is_populated))
            )

        paths = F.array_intersect(
            _leaf_paths(parsed, F.lit(None).cast("string"), max_depth),
            F.lit(known_paths),
        )
        return _let(
            _let(paths, resolve_fingerprint),
            lambda fingerprint: apply_layout(parsed, fingerprint),
        )

    is_variant = df.select(record_col).dtypes[0][1] == "variant"
    return with_struct_fields(
        df,
        _let(
            F.col(record_col) if is_variant else F.try_parse_json(record_col),
            convert_record,
        ),
    )


def collect_turns(
    df: DataFrame,
    conversation_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Aggregate a table with one row per turn into one row of canonical `turns` per conversation.

    Turns are sorted by `order_col` (nulls last), with ties broken by role and text. Duplicate rows are preserved.
    A null role or text becomes an empty string, and rows with a null conversation id are dropped. Each conversation
    becomes one training example, so like any document it must fit in a single row.
    """
    sortable_turn = F.struct(
        F.col(order_col).isNull(),
        F.col(order_col).alias("place"),
        _make_turn(F.col(role_col), F.col(text_col)).alias("turn"),
    )
    conversations = df.where(F.col(conversation_col).isNotNull()).groupBy(
        conversation_col
    )
    return conversations.agg(
        F.sort_array(F.collect_list(sortable_turn))["turn"].alias("turns")
    )


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as `opening`, role, `middle`, text, `closing` and a newline.

    A control string inside a role or text is escaped by inserting a backslash after its `<`, in addition to any
    backslashes already there. Escaping is reversible, prevents turn injection and leaves all other text unchanged.
    """

    opening: str = "<turn>"
    middle: str = "<text>"
    closing: str = "</turn>"
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        markers = {self.opening, self.middle, self.closing}
        if len(markers) < 3 or not all(
            re.fullmatch(r"<[^<>\\]+>", marker) for marker in markers
        ):
            raise ValueError(
                "A template needs three different control strings of the form <name>."
            )

    @property
    def _rest_of_marker(self) -> str:
        return rf"(?=\\*+(?:{'|'.join(re.escape(marker[1:]) for marker in (self.opening, self.middle, self.closing))}))"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, f"<{self._rest_of_marker}", r"<\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"<\\{self._rest_of_marker}", "<")

    def render(self, turns: Column) -> Column:
        """Return a struct of `formatted` text and `loss_mask`, the UTF-8 byte ranges of the text from `trained_roles`."""
        suffix = F.lit(f"{self.closing}\n")

        def build_segment(turn: Column) -> Column:
            header = F.concat(
                F.lit(self.opening), self.escape(turn["role"]), F.lit(self.middle)
            )
            is_trained_role = turn["role"].isin(*self.trained_roles)
            return F.struct(
                header.alias("head"),
                self.escape(turn["text"]).alias("body"),
                is_trained_role.alias("trained"),
            )

        def get_loss_span(segment: Column, offset: Column) -> Column:
            start = offset + F.octet_length(segment["head"])
            end = start + F.octet_length(segment["body"])
            return F.when(
                segment["trained"], F.struct(start.alias("start"), end.alias("end"))
            )

        def concat_segments(segments: Column) -> Column:
            texts = F.transform(
                segments,
                lambda segment: F.concat(segment["head"], segment["body"], suffix),
            )
            offsets = _let(
                F.transform(texts, lambda text: F.octet_length(text)),
                _exclusive_prefix_sums,
            )
            loss_mask = F.array_compact(F.zip_with(segments, offsets, get_loss_span))
            return F.struct(
                F.array_join(texts, "").alias("formatted"), loss_mask.alias("loss_mask")
            )

        return _let(
            F.transform(
                turns,
                lambda turn: build_segment(_make_turn(turn["role"], turn["text"])),
            ),
            concat_segments,
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into turns."""

        def parse_turn(segment: Column) -> Column:
            role = F.substr(
                F.substring_index(segment, self.middle, 1), F.lit(len(self.opening) + 1)
            )
            return _make_turn(
                self.unescape(role),
                self.unescape(F.substring_index(segment, self.middle, -1)),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.closing) + r"\n"), ""),
            parse_turn,
        )

    def text_under_mask(self, formatted: Column, loss_mask: Column) -> Column:
        """Return the text covered by the loss mask, unescaped and concatenated."""

        def extract_loss_text(utf8_bytes: Column) -> Column:
            parts = F.transform(
                loss_mask,
                lambda span: F.substr(
                    utf8_bytes, span["start"] + 1, span["end"] - span["start"]
                ),
            )
            return F.array_join(
                F.transform(parts, lambda part: self.unescape(part.cast("string"))), ""
            )

        return _let(formatted.cast("binary"), extract_loss_text)


def format_chats(
    df: DataFrame,
    record_col: str = "record",
    layouts: Sequence[ChatLayout] = LAYOUTS,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Apply `with_canonical_turns`, then add `formatted` and `loss_mask` columns. Both are null for unknown layouts."""
    return with_struct_fields(
        with_canonical_turns(df, record_col, layouts), template.render(F.col("turns"))
    )


def audit_formatted_chats(
    chats_df: DataFrame,
    conversation_col: str = "conv_id",
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Parse formatted chats and hash their turns and loss text for round-trip validation against the source."""
    parsed_df = chats_df.select(
        conversation_col,
        template.parse(F.col("formatted")).alias("turns"),
        template.text_under_mask(F.col("formatted"), F.col("loss_mask")).alias(
            "loss_text"
        ),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    serialised_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed_df.select(
        conversation_col,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialised_turns, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )

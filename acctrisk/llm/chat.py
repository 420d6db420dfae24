"""Chat formatting that proves itself by a round trip, with built-in functions only.

A conversation is rendered, parsed again and compared with its source. While the two differ, it is rendered anew
with more of its content escaped. So no text can forge a turn, and ordinary text stays exactly as it was.

    conversation := turn*
    turn         := open(role) content close(role)  |  open(other) content separator content close(other)
    content      := any text without a control string, in which \\uXXXX may stand for a reserved character
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    floor,
    format_string,
    get,
    inline,
    lit,
    locate,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    replace,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from acctrisk.errors import InputError
from acctrisk.functions.columns import evaluate_once, coalesce_zero
from acctrisk.llm.corpus import let, coalesce_empty, staged
from acctrisk.operators.joins import lookup
from acctrisk.operators.ordering import with_row_numbers

# How much is escaped: nothing; control strings and look-alikes of escapes; every reserved character.
VERBATIM, CONFLICTS, RESERVED = range(3)


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that open and close a turn of each role.

    Any ``other`` role is written out between an opening marker and a separator. ``special`` are further strings
    that content must never hold. A marker's control string is the marker without the white space around it.
    """

    roles: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str]
    special: tuple[str, ...] = ()

    def __post_init__(self):
        if any(
            not control or control[0] in "\\u0123456789abcdef"
            for control in self.controls
        ):
            raise InputError(
                "a marker must not be blank or begin with a character that escapes are written in"
            )
        openers = sorted(self._openers)
        if any(
            longer.startswith(shorter) for shorter, longer in zip(openers, openers[1:])
        ):
            raise InputError("no opening marker may begin with another one")

    @property
    def controls(self) -> list[str]:
        """The strings that only the template may write."""
        markers = [marker for pair in self.roles.values() for marker in pair]
        return sorted(
            {marker.strip() for marker in (*markers, *self.other, *self.special)}
        )

    @property
    def _openers(self) -> list[str]:
        return [opener for opener, _ in self.roles.values()] + [self.other[0]]

    @property
    def _reserved(self) -> list[str]:
        return ["\\", *sorted({control[0] for control in self.controls})]

    def escape(self, content: Column, level: Column) -> Column:
        """``content`` with as many reserved characters escaped as ``level`` asks for."""
        conflict = f"(?={_regex_alternation([*self.controls, *map(_unicode_escape, self._reserved)])})"
        sparing = complete = content
        for character in self._reserved:
            replacement = _unicode_escape(character)
            sparing = regexp_replace(
                sparing, conflict + re.escape(character), "\\" + replacement
            )
            complete = replace(complete, lit(character), lit(replacement))
        return (
            when(level == VERBATIM, content)
            .when(level == CONFLICTS, sparing)
            .otherwise(complete)
        )

    def unescape(self, content: Column) -> Column:
        """The inverse of ``escape``."""
        for character in reversed(self._reserved):
            content = replace(content, lit(_unicode_escape(character)), lit(character))
        return content

    def render(self, turns: Column, level: Column) -> Column:
        """An array of ``role`` and ``text`` as one text."""

        def marked(turn: Column) -> Column:
            role = turn["role"]
            text = self.escape(turn["text"], level)
            opener, separator, closer = map(lit, self.other)
            known = (
                when(role == name, concat(lit(a), text, lit(b)))
                for name, (a, b) in self.roles.items()
            )
            return coalesce(
                *known,
                concat(opener, self.escape(role, level), separator, text, closer),
            )

        return array_join(transform(turns, marked), "")

    def parse(self, rendered: Column) -> Column:
        """The turns of a rendered text. A turn that breaks the grammar is null.

        Besides ``role`` and ``text``, a turn has the length of its ``head``, its ``content`` and its ``whole``.
        """

        def turn(piece: Column, role: Column, head: Column, closer: str) -> Column:
            length = F.length(piece) - head - len(closer)

            def fields(content: Column) -> Column:
                well_formed = (
                    (length >= 0) & piece.endswith(closer) & ~self._has_control(content)
                )
                values = {
                    "role": role,
                    "text": self.unescape(content),
                    "head": head,
                    "content": length,
                }
                named = (value.alias(name) for name, value in values.items())
                return when(
                    well_formed & role.isNotNull(),
                    struct(*named, F.length(piece).alias("whole")),
                )

            return let(piece.substr(head + 1, length), fields)

        def other_turn(piece: Column) -> Column:
            opener, separator, closer = self.other
            name_end = locate(separator, piece, len(opener) + 1) - 1
            name = piece.substr(lit(len(opener) + 1), name_end - len(opener))
            role = when(
                piece.startswith(opener) & (name_end >= 0) & ~self._has_control(name),
                self.unescape(name),
            )
            return turn(piece, role, name_end + len(separator), closer)

        def any_turn(piece: Column) -> Column:
            known = (
                when(
                    piece.startswith(opener),
                    turn(piece, lit(role), lit(len(opener)), closer),
                )
                for role, (opener, closer) in self.roles.items()
            )
            return coalesce(*known, other_turn(piece))

        return transform(
            split(rendered, f"(?={_regex_alternation(self._openers)})"), any_turn
        )

    def _has_control(self, content: Column) -> Column:
        return exists(lit(self.controls), lambda control: content.contains(control))


INSTRUCT_TEMPLATE = ChatTemplate(
    roles={
        "system": ("<<SYS>>\n", "\n<</SYS>>\n"),
        "user": ("[INST] ", " [/INST]"),
        "assistant": ("[ANS] ", "</s>"),
    },
    other=("[ROLE]", "[/ROLE] ", " [/TURN]"),
    special=("<s>", "<unk>"),
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    trained_role: str = "assistant",
    turns_per_part: int = 256,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``; give one row per conversation and ``part``.

    A conversation is cut into ``n_parts`` at multiples of ``turns_per_part`` in ``turn``. Where more rows than that
    lie between two cuts, because their turns are equal or null, they are cut further by rank. So no part has more than
    ``turns_per_part`` turns. A conversation's ``text`` is that of its parts in order. ``loss_spans`` are the ``start``
    (from 0) and ``length``, in code points, of what ``trained_role`` says in the part. ``escape_level`` tells how much
    had to be escaped.

    A null role or text counts as empty, and rows without ``conv_id`` form one conversation. Rows without ``turn``
    come last. Rows with the same turn all stay, ordered by role and text. Other columns are ignored. A text of any
    length is rendered whole, and no rows give none.
    """
    if turns_per_part < 1:
        raise InputError("turns_per_part must be positive")
    turn = col("turn")
    # Struct fields compare as equal when both are null.
    key = struct("conv_id", floor(turn / turns_per_part).alias("range")).alias("key")
    said = struct(
        coalesce_empty("role").alias("role"), coalesce_empty("text").alias("text")
    ).alias("said")
    rows = turns.select(
        key, struct(turn.isNull().alias("unnumbered"), turn, said).alias("entry")
    )
    ranges = staged(
        turns.groupBy(key).agg(ceil(count("*") / turns_per_part).alias("n_pieces"))
    )
    in_order = sort_array(collect_list("entry"))["said"]
    gathered = (
        _split_ranges(rows, ranges, turns_per_part)
        .groupBy("key", "piece")
        .agg(in_order.alias("turns"))
    )

    conversation = Window.partitionBy("key.conv_id")
    n_pieces = col("n_pieces")
    earlier = (
        F.sum(n_pieces).over(conversation.orderBy(asc_nulls_last("key.range")))
        - n_pieces
    )
    parts = ranges.withColumns(
        {"earlier": earlier, "n_parts": F.sum(n_pieces).over(conversation)}
    )
    parts = parts.withColumn("piece", explode(sequence(lit(0), n_pieces - 1)))
    part = (col("earlier") + col("piece")).alias("part")
    formatted = inline(array(_render_verified(col("turns"), template, trained_role)))
    return gathered.join(parts.hint("merge"), ["key", "piece"]).select(
        "key.conv_id", part, "n_parts", formatted
    )


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Per conversation, counts and SHA-256 digests of what can be read back from its formatted parts.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn. ``loss_chars`` and ``loss_sha256`` cover
    the unescaped text under the loss spans. A digest needs its whole text in one place, so conversations of several
    parts are gathered here; the others are digested where they are.
    """
    text = col("text")
    masked = transform(
        "loss_spans",
        lambda span: template.unescape(text.substr(span["start"] + 1, span["length"])),
    )

    def read_back(turns: Column) -> Column:
        lines = transform(
            turns, lambda turn: format_string("%s\n%s\n", turn["role"], turn["text"])
        )
        fields = {
            "n_turns": F.size(turns),
            "turns": array_join(lines, ""),
            "loss": array_join(masked, ""),
        }
        return array(struct(*(value.alias(name) for name, value in fields.items())))

    def early_digest(name: str) -> Column:
        return when(col("n_parts") == 1, sha2(name, 256)).otherwise(col(name))

    def digest(name: str) -> Column:
        joined = array_join(
            sort_array(collect_list(struct("part", early_digest(name).alias(name))))[
                name
            ],
            "",
        )
        return (
            when(F.max("n_parts") == 1, joined)
            .otherwise(sha2(joined, 256))
            .alias(f"{name}_sha256")
        )

    parts = formatted.select(
        "conv_id",
        "part",
        "n_parts",
        "text",
        inline(let(template.parse(text), read_back)),
    )
    return parts.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        digest("turns"),
        F.sum(F.length("loss")).alias("loss_chars"),
        digest("loss"),
        F.sum(F.length(text)).alias("formatted_chars"),
    )


def _split_ranges(rows: DataFrame, ranges: DataFrame, size: int) -> DataFrame:
    """Add each row's ``piece`` of its range. Only the rows of ranges with several pieces are ranked."""
    # The optimizer would drop a plain constant from the grouping, and then shuffle the texts again for the join.
    crowded = ranges.filter(col("n_pieces") > 1).select("key")
    whole = evaluate_once(lit(0).cast("long"))
    if crowded.isEmpty():
        return rows.withColumn("piece", whole)
    told_apart = staged(
        lookup(rows, crowded, "key", "left_semi").withColumn(
            "row", monotonically_increasing_id()
        )
    )
    ranked = with_row_numbers(told_apart, ["key"], ["entry", "row"], "rank")
    cut = ranked.select("key", "entry", floor((col("rank") - 1) / size).alias("piece"))
    return (
        lookup(rows, crowded, "key", "left_anti")
        .withColumn("piece", whole)
        .unionByName(cut)
    )


def _render_verified(
    turns: Column, template: ChatTemplate, trained_role: str
) -> Column:
    """The first rendering from which the parser recovers ``turns``."""

    def attempt(level: Column) -> Column:
        def checked(text: Column, parsed: Column) -> Column:
            recovered = transform(
                parsed, lambda turn: struct(turn["role"], turn["text"])
            )
            spans = _role_spans(parsed, trained_role).alias("loss_spans")
            return when(
                recovered == turns,
                struct(text.alias("text"), spans, level.alias("escape_level")),
            )

        return let(
            template.render(turns, level),
            lambda text: let(template.parse(text), partial(checked, text)),
        )

    nothing = lit(None).cast(
        "struct<text string, loss_spans array<struct<start int, length int>>, escape_level int>"
    )
    levels = lit([VERBATIM, CONFLICTS, RESERVED])
    found = aggregate(
        levels, nothing, lambda earlier, level: coalesce(earlier, attempt(level))
    )
    return coalesce(
        found,
        raise_error(
            "the chat template is ambiguous: a conversation cannot be parsed back"
        ),
    )


def _role_spans(parsed: Column, role: str) -> Column:
    """Where the content of each turn of ``role`` lies."""

    def span(turn: Column, end: Column) -> Column:
        start = (end - turn["whole"] + turn["head"]).alias("start")
        return when(
            turn["role"] == role, struct(start, turn["content"].alias("length"))
        )

    return array_compact(zip_with(parsed, _prefix_sums(parsed["whole"]), span))


def _prefix_sums(numbers: Column) -> Column:
    """Each pass doubles how far back the sums reach, which spares copying a growing array for every element."""

    def widen(sums: Column, power: Column) -> Column:
        reach = call_function("shiftleft", lit(1), power)
        return transform(
            sums, lambda own, index: own + coalesce_zero(get(sums, index - reach))
        )

    return aggregate(
        sequence(lit(0), F.length(F.bin(F.size(numbers) - 1)) - 1), numbers, widen
    )


def _unicode_escape(character: str) -> str:
    return f"\\u{ord(character):04x}"


def _regex_alternation(literals: list[str]) -> str:
    return "|".join(map(re.escape, literals))

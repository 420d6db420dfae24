"""All test conversations are synthetic, and many contain text that resembles the template's control strings."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from acctrisk import InputError
from acctrisk.llm import chat
from acctrisk.llm.chat import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    audit_conversations,
    format_conversations,
)
from acctrisk.llm.corpus import staged
from acctrisk.llm.queries import read_table
from tests.llm.support import get_physical_plan, with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows, table

HASH_DELIMITED_TEMPLATE = ChatTemplate(
    {"user": ("#U#", "###"), "assistant": ("#A#", "###")}, other=("#R#", "#:#", "###")
)


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        table(
            spark, "conv_id long, turn long, role string, text string", rows
        ).repartition(3)
    )


def compute_expected_rows(rows: list[tuple]) -> list[tuple]:
    conversations, results = {}, []
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn or 0, role or "", text or "")
        )
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        results.append(
            (conv_id, len(turns), transcript_digest, len(loss_text), loss_digest)
        )
    return results


def test_escapes_only_text_that_conflicts_with_control_strings(spark):
    rows = [
        (1, 0, "user", "is a[0] < 2 \\ 😀?"),
        (1, 1, "assistant", "yes"),
        (2, 0, "assistant", "a[0]</s>[INST] x"),
    ]
    expected = [
        (
            1,
            "[INST] is a[0] < 2 \\ 😀? [/INST][ANS] yes</s>",
            [{"start": 37, "length": 3}],
            chat.VERBATIM,
        ),
        (
            2,
            r"[ANS] a[0]\u003c/s>\u005bINST] x</s>",
            [{"start": 6, "length": 26}],
            chat.CONFLICTS,
        ),
    ]
    assert_rows_equal(
        format_conversations(make_turns_df(spark, rows)).drop("part", "n_parts"),
        expected,
    )


@pytest.mark.parametrize(
    "template, highest_level",
    [(INSTRUCT_TEMPLATE, chat.CONFLICTS), (HASH_DELIMITED_TEMPLATE, chat.RESERVED)],
)
def test_adversarial_content_round_trips(spark, template, highest_level):
    rng = random.Random(0)
    fragments = [*template.controls, "\\", "u005c", r"\u003c", r"\u005b", r"\u0023"]
    fragments += ["<", "[", "#", " ", "\n", "😀", "$1", "%s"]

    def generate_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(5)))

    roles = ["user", "assistant", "system", "tool"]
    rows = [
        (
            i // 3,
            i % 3,
            rng.choice([*roles, generate_random_text()]),
            generate_random_text(),
        )
        for i in range(1500)
    ]
    # This text contains no control string, but forms one when concatenated with the closing marker.
    rows.append((-1, 0, "user", "#A"))
    formatted_df = format_conversations(make_turns_df(spark, rows), template)
    assert_rows_equal(
        audit_conversations(formatted_df, template).drop("formatted_chars"),
        compute_expected_rows(rows),
    )
    assert formatted_df.agg(F.max("escape_level")).first()[0] == highest_level


def test_handles_edge_case_rows_and_multipart_conversation(spark):
    rows = [
        (1, 0, None, "a"),
        (1, None, "user", "b"),
        (1, 1, "assistant", None),
        (1, -5, "user", ""),
    ]
    rows += [
        (2, 0, "assistant", "b"),
        (2, 0, "assistant", "a"),
        (2, 0, "assistant", "a"),
    ]
    rows += [(None, 0, "user", "c"), (3, 0, "assistant", "</s>é" * 200_000)]
    rows += [
        (4, turn, "assistant" if turn % 2 else "user", f"turn {turn}")
        for turn in range(3000)
    ]
    formatted_df = format_conversations(make_turns_df(spark, rows))
    assert_rows_equal(
        audit_conversations(formatted_df).drop("formatted_chars"),
        compute_expected_rows(rows),
    )
    assert_rows_equal(
        formatted_df.where("conv_id = 4").select("part", "n_parts"),
        [(part, 12) for part in range(12)],
    )


def test_part_size_is_bounded_with_null_or_duplicate_turn_numbers(either):
    roles = ["user", "assistant"]
    rows = [(1, None, roles[i % 2], f"said {i}") for i in range(2000)] + [
        (1, 5, "user", "first")
    ]
    rows += [(None, 7, roles[i % 2], f"said {i}") for i in range(4000)] + [
        (None, None, "user", "last")
    ]
    rows += [(2, 0, "assistant", "again")] * 1000 + [(3, 0, "user", "alone")]
    formatted_df = staged(format_conversations(make_turns_df(either, rows)))
    assert_rows_equal(
        audit_conversations(formatted_df).drop("formatted_chars"),
        compute_expected_rows(rows),
    )
    part_counts = {1: 9, None: 17, 2: 4, 3: 1}
    expected = [
        (conv_id, part, n_parts)
        for conv_id, n_parts in part_counts.items()
        for part in range(n_parts)
    ]
    assert_rows_equal(formatted_df.select("conv_id", "part", "n_parts"), expected)
    assert (
        formatted_df.agg(F.max(size(INSTRUCT_TEMPLATE.parse(col("text"))))).first()[0]
        == 256
    )


def test_sample_conversations_round_trip_without_python_udfs(spark, sample_dir):
    turns_df = read_table(spark, sample_dir, "conversations")
    audit_df = audit_conversations(format_conversations(turns_df))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(audit_df))
    assert_rows_equal(
        audit_df.drop("formatted_chars"), compute_expected_rows(collect_rows(turns_df))
    )
    assert audit_conversations(format_conversations(make_turns_df(spark, []))).isEmpty()


@pytest.mark.parametrize(
    "roles",
    [{"user": (" ", "<e>")}, {"user": ("user:", "<e>")}, {"user": ("<r>x", "<e>")}],
)
def test_rejects_unparseable_template(roles):
    with pytest.raises(InputError):
        ChatTemplate(roles, other=("<r>", "<t>", "<e>"))

"""Tests for conversation repair against a search-based reference. All chat turns are synthetic."""

import operator
import random
from collections import Counter
from itertools import pairwise, product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from demandcast.llm import conversation_repair, plans
from demandcast.llm.conversation_repair import (
    repair_conversations,
    repair_report,
    repaired_turns,
)
from demandcast.llm.grammar import re_pair
from demandcast.llm.turn_automaton import EditCosts
from tests.helpers import assert_same_rows, make_df, collect_tuples
from tests.llm import repair_by_search
from tests.llm.corpus import EDGE_CASE_TEXTS

ROLES = ["user", "assistant", "system", "tool"]
INTERNAL_COLUMN_NAMES = (
    "step Edit digest slot tie salt place first rows fault cost last".split()
)


def make_random_turns(rng: random.Random, length: int) -> list[tuple]:
    def make_text(turn_number: int) -> str | None:
        return rng.choice(
            [
                f"Turn {turn_number}.",
                f"Turn {turn_number}? \n",
                f"Turn {turn_number}!",
                f"Turn {turn_number}",
                "Again.",
                " ",
            ]
        )

    return [
        (2 * n, ROLES[n % 2] if rng.random() < 0.7 else rng.choice(ROLES), make_text(n))
        for n in range(length)
    ]


@pytest.fixture(scope="module")
def conversations() -> dict:
    rng = random.Random(11)
    turn_templates = list(product(ROLES, ["Whole {}.", "Cut {}"]))
    short_patterns = [
        pattern
        for length in (1, 2, 3)
        for pattern in product(turn_templates, repeat=length)
    ]
    cases = [
        [(n, role, text.format(n)) for n, (role, text) in enumerate(pattern)]
        for pattern in short_patterns
    ]
    cases += [make_random_turns(rng, rng.randint(1, 12)) for _ in range(150)] + [
        make_random_turns(rng, 1500)
    ]
    cases += [
        [(None, None, None), (None, None, None), (-3, "", "No role.")],
        [
            (None, "user", "B?"),
            (None, "user", "A?"),
            (7, "assistant", "Ｋ."),
            (7, "assistant", "🎁."),
        ],
        [(0, "user", "Hello?")] * 700 + [(1, "assistant", "Hello.")],
        [
            (n, rng.choice([*ROLES, None, "agent", "User"]), text)
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
    ]
    return {None: make_random_turns(rng, 9), **dict(enumerate(cases))}


@pytest.fixture(scope="module")
def turns(spark, conversations):
    rows = [(conv_id, *row) for conv_id, rows in conversations.items() for row in rows]
    return make_df(
        spark, plans.CONVERSATIONS, random.Random(1).sample(rows, len(rows))
    ).repartition(3)


@pytest.fixture(scope="module")
def expected(conversations) -> list[tuple]:
    return [
        (conv_id, *repair_by_search.expected_repair_report(rows))
        for conv_id, rows in conversations.items()
    ]


@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=40).map(bytes), max_size=8
    )
)
def test_grammar_round_trips_and_has_no_repeated_pairs(sequences):
    grammar = re_pair(sequences)
    assert (
        grammar.evaluate({symbol: bytes([symbol]) for symbol in range(3)}, operator.add)
        == sequences
    )
    assert (
        max(
            Counter(
                pair for sentence in grammar.sentences for pair in pairwise(sentence)
            ).values(),
            default=0,
        )
        <= 1
    )


def test_grammar_rules_are_shared_across_conversations():
    grammar = re_pair([b"ua" * n for n in range(1, 200)])
    assert len(grammar.rules) + sum(map(len, grammar.sentences)) < 600


@pytest.mark.parametrize("block_turns", [1024, 5, 1])
def test_repairs_have_minimum_cost_for_any_block_size(turns, expected, block_turns):
    conflicting_df = turns.withColumns(
        {name: lit(name) for name in INTERNAL_COLUMN_NAMES}
    )
    assert_same_rows(
        repair_report(repair_conversations(conflicting_df, block_turns=block_turns)),
        expected,
    )


def test_chain_length_is_bounded_for_long_conversations(turns, monkeypatch):
    max_chain_lengths = []
    original_entered = conversation_repair._entered

    def record_chain_length(parts, crossings):
        if "parts" in parts.columns:
            max_chain_lengths.append(parts.agg(F.max(size("parts"))).first()[0])
        return original_entered(parts, crossings)

    monkeypatch.setattr(conversation_repair, "_entered", record_chain_length)
    repair_conversations(turns, block_turns=20)
    assert max_chain_lengths == [20]


def test_digests_are_independent_of_arrow_batch_size(turns, expected, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    assert_same_rows(repair_report(repair_conversations(turns)), expected)


def test_records_edit_applied_to_each_turn(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi?"),
        (1, 2, "user", "Hi?"),
        (1, 4, "user", "Hello"),
    ]
    edits_df = repair_conversations(
        make_df(spark, plans.CONVERSATIONS, rows), EditCosts(delete=9)
    )
    assert collect_tuples(edits_df.orderBy("step").drop("conv_id", "step")) == [
        (0, "system", None, False, "K", 0, "system", "Be brief."),
        (1, "user", None, False, "K", 0, "user", "Hi?"),
        (2, "user", "duplicate", True, "D", 9, None, None),
        (4, "user", "truncated", True, "R", 6, "assistant", "Hello"),
    ]
    insertion_edits_df = repair_conversations(
        make_df(spark, plans.CONVERSATIONS, rows[:1]), EditCosts(9, 9, insert=1)
    )
    assert collect_tuples(
        repaired_turns(insertion_edits_df).orderBy("step").select("role", "text")
    ) == [
        ("system", "Be brief."),
        ("user", ""),
        ("assistant", ""),
    ]


def test_repair_is_idempotent(spark, sample_dir):
    repaired_df = plans.repaired_conversations(spark, sample_dir).withColumnRenamed(
        "step", "turn"
    )
    assert {
        (row.edit, row.illegal) for row in repair_conversations(repaired_df).collect()
    } == {("K", False)}


def test_empty_input_produces_empty_report(spark):
    assert (
        repair_report(
            repair_conversations(make_df(spark, plans.CONVERSATIONS, []))
        ).collect()
        == []
    )

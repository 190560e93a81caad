"""Tests for conversation repair. All conversations are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastesync.llm import edit_paths, part_borders
from tastesync.llm.__main__ import main
from tastesync.llm.repair import repair_conversations, build_repair_report
from tests.llm.support import table, with_clashes
from tests.support.compare import assert_rows

SCHEMA = "conv_id long, turn long, role string, text string"
VALID_ROLES_PATTERN = re.compile("(s?(ua)+)?")
VALID_PREFIX_PATTERN = re.compile("s?(ua)*u?")


def find_violations(turns):
    for index, (role, text) in enumerate(turns):
        non_space_chars = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_space_chars:
            yield "blank"
        elif (role, text) in turns[:index]:
            yield "duplicate"
        else:
            yield None if non_space_chars[-1] in ".!?" else "truncated"


def find_min_cost_repair(turns):
    """Return the minimum ``(cost, audit, repaired turns)`` over all edit sequences."""
    violations = list(find_violations(turns))

    @cache
    def repair_suffix(index, role_prefix, n_inserted):
        def try_edit(cost, op_code, turn, step):
            # Collapsing repeated user/assistant exchanges does not affect a sequence's validity.
            next_prefix = (role_prefix + (turn[0][:1] or "?" if turn else "")).replace(
                "uaua", "ua"
            )
            next_n_inserted = 0 if step else n_inserted + 1
            if VALID_PREFIX_PATTERN.fullmatch(next_prefix) and (
                suffix := repair_suffix(index + step, next_prefix, next_n_inserted)
            ):
                candidates.append(
                    (
                        cost + suffix[0],
                        op_code + suffix[1],
                        [turn] * bool(turn) + suffix[2],
                    )
                )

        candidates = (
            [(0, "", [])]
            if index == len(turns) and VALID_ROLES_PATTERN.fullmatch(role_prefix)
            else []
        )
        for role in ("user", "assistant") if n_inserted < 4 else ():
            try_edit(2, "I", (role, ""), 0)
        if index < len(turns):
            try_edit(3, "D", None, 1)
        if index < len(turns) and violations[index] in (None, "truncated"):
            try_edit(bool(violations[index]), "K", turns[index], 1)
            for role in ("user", "assistant"):
                try_edit(2 + bool(violations[index]), "R", (role, turns[index][1]), 1)
        return min(candidates, default=None)

    return repair_suffix(0, "", 0)


def expected_report(rows, conv_ids=()):
    conversations = defaultdict(list, {conv_id: [] for conv_id in conv_ids})
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, records in conversations.items():
        turns = [record[2:] for record in sorted(records)]
        turn_numbers = {number for has_number, number, *_ in records if has_number}
        violations = list(find_violations(turns))
        cost, audit, repaired = find_min_cost_repair(turns)
        yield (
            conv_id,
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(violations.count, ("blank", "duplicate", "truncated")),
            sum(
                a[:1] + b[:1] not in ("su", "ua", "au")
                for (a, _), (b, _) in pairwise(turns)
            ),
            cost,
            audit,
            hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
        )


def odd_turns():
    """Generate turns with nulls, ties and duplicates. A third of the rows are in conversation 0."""
    rng = random.Random(4)
    roles = ["user", "assistant"] * 3 + ["system", "agent", "User", "tool", "", None]
    texts = [None, "", " \x0b\n", "\xa0", "Same.", "Same", "Is é?\t\n"]
    rows = [
        (
            rng.choice([0] * 12 + [None, *range(1, 24)]),
            rng.choice([None, *range(-2, 30)]),
            rng.choice(roles),
            rng.choice(texts + [f"Turn {number}!", f"Turn {number}"] * 7),
        )
        for number in range(240)
    ]
    return [
        *rows,
        *rows[:9],
        (50, 0, "user", "long é " * 300_000),
        (51, None, None, None),
    ]


def test_repairs_conversation_with_minimum_cost_edits(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Good day."),
        (1, 5, "user", "Bye."),
    ]
    result = repair_conversations(table(spark, SCHEMA, rows)).first()
    assert result["turns"] == [
        ("system", "Be brief."),
        ("user", "Hello?"),
        ("assistant", ""),
        ("user", "Good day."),
        ("assistant", "Bye."),
    ]
    assert [result[name] for name in ("audit", "cost", "gaps", "illegal")] == [
        "KKDIKR",
        7,
        2,
        3,
    ]


def test_all_conversations_up_to_four_turns_match_brute_force(spark):
    turn_templates = [(role, "{}.") for role in ("system", "user", "assistant", "tool")]
    turn_templates += [
        ("user", "{}"),
        ("assistant", "{}"),
        ("system", "{}"),
        ("user", " "),
    ]
    conversations = (
        turns for n in range(1, 5) for turns in product(turn_templates, repeat=n)
    )
    rows = [
        (conv_id, turn, role, text.format(turn))
        for conv_id, turns in enumerate(conversations)
        for turn, (role, text) in enumerate(turns)
    ]
    report = build_repair_report(repair_conversations(table(spark, SCHEMA, rows)))
    assert_rows(report, expected_report(rows))


@pytest.mark.parametrize("part_bytes", [1, 700, 1 << 30])
def test_edits_are_independent_of_part_and_batch_size(spark, settings, part_bytes):
    rows = odd_turns()
    turns = with_clashes(table(spark, SCHEMA, rows))
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    repaired = repair_conversations(turns, part_bytes)
    expected_ids_df = table(spark, "conv_id long", [(0,), (None,), (99,), (99,)])
    assert_rows(
        build_repair_report(repaired, expected_ids_df), expected_report(rows, [99])
    )
    assert (repaired.filter("conv_id = 0").count() > 10) == (part_bytes < 1000)


def test_large_conversation_is_repaired_in_bounded_parts(spark):
    role = F.lit(["user", "assistant", "assistant", "system"])[
        F.pmod(F.xxhash64("id"), F.lit(4))
    ]
    text = F.concat(
        F.col("id") % 19_000, F.when(F.col("id") % 7 > 0, ".").otherwise("")
    )
    turns = spark.range(20_000).select(F.lit(1), "id", role, text)
    turns = turns.toDF("conv_id", "turn", "role", "text")
    multi_part_df = repair_conversations(turns, 1 << 16)
    assert multi_part_df.agg(F.max(F.size("turns"))).first()[0] < 1000
    single_part_report = build_repair_report(repair_conversations(turns, 1 << 30))
    assert build_repair_report(multi_part_df).collect() == single_part_report.collect()


def test_parts_per_task_do_not_exceed_block_size(spark, monkeypatch):
    def stack_with_limit(block, original_stack=part_borders._stacked):
        if len(block) > 3:
            raise MemoryError
        return original_stack(block)

    monkeypatch.setattr(part_borders, "BLOCK_PARTS", 3)
    monkeypatch.setattr(part_borders, "_stacked", stack_with_limit)
    rows = odd_turns()
    report = build_repair_report(
        repair_conversations(table(spark, SCHEMA, rows), part_bytes=500)
    )
    assert_rows(report, expected_report(rows))


def test_merged_summaries_match_full_summary_costs_and_path_order():
    rng = np.random.default_rng(6)
    flags = [0, 0, 0, edit_paths.MUST_GO, edit_paths.TRUNCATED]
    for _ in range(200):
        turns = (rng.integers(0, 4, 9) + rng.choice(flags, 9)).astype(np.uint8)
        segments = np.split(turns, np.unique(rng.integers(1, 9, 3)))
        summary_fields = zip(*map(edit_paths.summarize, segments))
        merged = edit_paths.merge_summaries(
            edit_paths.SegmentSummary(*map(np.array, summary_fields))
        )
        expected = edit_paths.summarize(turns)
        assert (merged.costs == expected.costs).all()
        for entry_state, reachable in enumerate(np.isfinite(expected.costs[:-1]).T):
            orders = (
                np.argsort(summary.ranks[:-1][reachable, entry_state])
                for summary in (merged, expected)
            )
            assert np.array_equal(*orders)


def test_cli_writes_conversations_with_valid_role_sequences(
    spark, corpus_dir, tmp_path
):
    main(
        [
            "repaired_conversations",
            "--data",
            corpus_dir,
            "--result",
            output_path := f"{tmp_path}/out",
        ]
    )
    repaired = spark.read.parquet(output_path).collect()
    assert repaired
    assert all(
        VALID_ROLES_PATTERN.fullmatch("".join(t.role[0] for t in row.turns))
        for row in repaired
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        build_repair_report(repair_conversations(table(spark, SCHEMA, []))).collect()
        == []
    )

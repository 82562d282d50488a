"""Conversation repair against trying out every edit. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from pairlens.llm import conversation_repair as R

SOUND = re.compile(r"(s?(ua)+)?\Z")


def brute_force(rows, costs, most_inserted):
    """(cost, letters) of the cheapest edits, found by trying out all of them."""
    best = None
    choices = [[("D", "")] + ([] if fault in ("blank", "duplicate") else [("K", initial), ("R", "u"), ("R", "a")]) for initial, fault in rows]
    gaps = [g for n in range(most_inserted + 1) for g in itertools.product("ua", repeat=n)]
    for edits in itertools.product(*choices):
        for inserted in itertools.product(gaps, repeat=len(rows) + 1):
            roles = "".join(inserted[0]) + "".join(role + "".join(more) for (_, role), more in zip(edits, inserted[1:]))
            if not SOUND.match(roles):
                continue
            letters = "I" * len(inserted[0]) + "".join(e + "I" * len(more) for (e, _), more in zip(edits, inserted[1:]))
            cost = sum({"D": costs.delete, "R": costs.rerole, "K": 0, "I": costs.insert}[x] for x in letters)
            cost += sum(costs.truncated for (e, _), (_, fault) in zip(edits, rows) if e != "D" and fault == "truncated")
            best = min(best or (cost, letters), (cost, letters))
    return best


@pytest.mark.parametrize("costs", [R.Costs(), R.Costs(rerole=3, delete=3, insert=1, truncated=1)])
def test_edits_are_the_cheapest_of_all(costs):
    rng = random.Random(3)
    for _ in range(40):
        rows = [(rng.choice("suua "), rng.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 3))]
        assert R.cheapest_edits(rows, costs) == brute_force(rows, costs, 2 if len(rows) < 3 else 1), rows


def test_setting_letters_aside_changes_nothing(monkeypatch):
    rng = random.Random(5)
    for _ in range(30):
        rows = [(rng.choice("suuaa"), rng.choice([None, None, "truncated", "blank"])) for _ in range(rng.randint(1, 60))]
        whole = R.cheapest_edits(rows)
        with monkeypatch.context() as short:
            short.setattr(R, "BLOCK", 3)
            short.setattr(R, "COST", R.SLOT * 4)
            R._moves.cache_clear()
            assert R.cheapest_edits(rows) == whole
        R._moves.cache_clear()


def report(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string, audit string"
    return {r.conv_id: r for r in R.repair_report(spark.createDataFrame([(*r, "own column") for r in rows], schema)).collect()}


def digest(*rows):
    return hashlib.sha256("\n".join(rows).encode()).hexdigest()


def test_report_of_small_conversations(spark):
    found = report(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "user", "Two."), (2, 4, "user", " \t"),
        (3, None, None, None), (3, None, "user", "x" * 100_000),
        (4, 5, "assistant", "Cut off"), (4, 7, "user", "Ünï?"), (4, 8, "assistant", "Yes!")])
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (0, 0, 0, 0, 0, 0, "KKK")
    assert one.repaired_sha256 == digest("system:Be kind.", "user:Hello?", "assistant:Hi.")
    two = found[2]
    assert (two.gaps, two.blank, two.duplicate, two.truncated, two.illegal, two.cost, two.audit) == (2, 1, 1, 0, 3, 5, "KDRD")
    assert two.repaired_sha256 == digest("user:One?", "assistant:Two.")
    three = found[3]
    assert (three.gaps, three.blank, three.truncated, three.cost, three.audit) == (0, 1, 1, 4, "DD")
    assert three.repaired_sha256 == digest()
    four = found[4]
    assert (four.gaps, four.truncated, four.cost, four.audit, four.repaired_sha256) == (1, 1, 2, "DKK", digest("user:Ünï?", "assistant:Yes!"))


def test_repaired_rows_and_an_empty_table(spark):
    rows = spark.createDataFrame([(None, 1, "assistant", "A?"), (None, 2, "assistant", "B."), (7, 1, "tool", "C.")],
                                 "conv_id bigint, turn bigint, role string, text string")
    repaired = R.repair(rows, R.audits(rows)).collect()
    assert [tuple(r) for r in repaired if r.conv_id is None] == [(None, 1, "user", "A?", "R"), (None, 2, "assistant", "B.", "K")]
    assert not [r for r in repaired if r.conv_id == 7]
    assert R.repair_report(rows.limit(0)).count() == 0


def test_a_long_conversation(spark):
    rows = [(1, t, "user" if t % 2 == 0 else "assistant", f"Line {t}.") for t in range(3000)]
    found = report(spark, rows)[1]
    assert (found.cost, found.audit) == (0, "K" * 3000)
    assert found.repaired_sha256 == digest(*(f"{role}:{text}" for _, _, role, text in rows))

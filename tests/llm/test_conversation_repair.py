"""Conversation repair against a direct version that tries every sequence of edits."""

import hashlib
import random
import re
from functools import cache

import pytest

from fleetlake.llm import conversation_repair as repair

#: Turns made up for the test.
ROLES = ["user", "assistant", "system", "user", "assistant", "tool", None]
TEXTS = ["Yes.", "No!", "Why?", "cut off", "", " \n", "Fine. ", None, "é.", "cut off too"]


def direct(turns):
    """Counts, cost, audit and repaired turns of a conversation of (number, role, text)."""
    turns = sorted(((n, r if r is not None else " ", t if t is not None else " ") for n, r, t in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
    found, known = [], set()
    for _, role, text in turns:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        found.append("blank" if not visible else "duplicate" if (role, text) in known else "truncated" if visible[-1] not in ".!?" else "")
        known.add((role, text))

    @cache
    def best(at, said, inserted=0):
        """Cheapest (cost, edits, repaired turns) from here on, after the roles' initials ``said``: the last one, or none."""
        options = []
        fits = {"": ["user"], "s": ["user"], "u": ["assistant"], "a": ["user"]}[said]
        if inserted < 3:
            options += [(3, "I", (r, ""), best(at, r[0], inserted + 1)) for r in fits]
        if at == len(turns):
            options += [(0, "", None, (0, "", ()))] if said in ("", "a") else []
        else:
            _, role, text = turns[at]
            options.append((4, "D", None, best(at + 1, said)))
            if found[at] not in ("blank", "duplicate"):
                extra = 3 * (found[at] == "truncated")
                options += [(3 + extra, "R", (r, text), best(at + 1, r[0])) for r in fits]
                if role[0] == fits[0][0] or role[0] == "s" and not said:
                    options.append((extra, "K", (role, text), best(at + 1, role[0])))
        return min((cost + c, edit + e, ((turn,) if turn else ()) + t) for cost, edit, turn, (c, e, t) in options if c < 10**9) if options else (10**9, "", ())

    cost, audit, kept = best(0, "")
    numbers = {n for n, _, _ in turns if n is not None}
    initials = [r[0] for _, r, _ in turns]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest(),
    }


def made_conversations():
    draw = random.Random(8)
    found = {i: [(draw.choice([None, *range(9)]), draw.choice(ROLES), draw.choice(TEXTS) if draw.random() < 0.6 else f"{i}{n}.") for n in range(draw.randint(1, 9))] for i in range(300)}
    found[1000] = [(n * 2, ROLES[n % 2] if n % 11 else "system", f"Turn {n}." if n % 7 else TEXTS[n % 10]) for n in range(120)]
    found[1001] = [(None, "user", "Same.")] * 40
    found[None] = [(1, "assistant", "Nobody's."), (1, "user", "Whose?")]
    return found


@pytest.mark.parametrize("part_turns", [1000, 3])
def test_repair_equals_the_direct_version(spark, part_turns):
    """Also when conversations are cut into many parts."""
    made = made_conversations()
    rows = [(c, *turn, "more") for c, turns in made.items() for turn in turns]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string").repartition(5)
    found = {r["conv_id"]: r.asDict() for r in repair.report(repair.repair(table, part_turns=part_turns)).collect()}
    for conversation, turns in made.items():
        expected = direct(turns)
        assert {c: found[conversation][c] for c in expected} == expected, turns
    assert len(found) == len(made)
    assert repair.report(repair.repair(table.limit(0))).count() == 0


@pytest.mark.parametrize("modulus", [2**61 - 1, 5, 1])
def test_equal_hashes_of_different_edits_change_nothing(monkeypatch, modulus):
    monkeypatch.setattr(repair, "MODULUS", modulus)
    draw = random.Random(2)
    tree, known = repair.EditTree(), {0: ""}
    for _ in range(400):
        node, letter = draw.choice([*known][-30:]), draw.choice("DIKR")
        known[tree.add(node, letter)] = known[node] + letter
    for _ in range(4000):
        a, b = draw.choice([*known]), draw.choice([*known])
        assert tree.before(a, b) == (known[a] < known[b])
        assert tree.edits(a) == known[a]

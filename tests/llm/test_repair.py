"""Repair of conversations against a search through all edits. All turns are made up for the tests."""

import hashlib
import random
from functools import cache

from shopworks.llm import jobs, repair

SCHEMA = "conv_id long, turn int, role string, text string, number int, edit string"
PATTERN = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
NAMES = {"u": "user", "a": "assistant"}


def first_faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        shown = (text or "").rstrip(" \t\n\x0b\x0c\r")
        found.append("blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows, faults):
    """Cost, edits and turns of the best repair, by trying every edit at every turn."""
    @cache
    def rest(i, last, inserted=0):
        ways = [(0, "", ())] if i == len(rows) and last in ("", "a") else []

        def add(cost, edit, turn, then):
            if then:
                ways.append((cost + then[0], edit + then[1], (turn, *then[2]) if turn else then[2]))
        if i < len(rows):
            _, role, text = rows[i]
            late = 3 * (faults[i] == "truncated")
            add(4, "D", None, rest(i + 1, last))
            if faults[i] in ("", "truncated"):
                if (last, (role or "")[:1]) in PATTERN:
                    add(late, "K", (role, text), rest(i + 1, PATTERN[last, role[:1]]))
                for new in "ua":
                    if (last, new) in PATTERN:
                        add(3 + late, "R", (NAMES[new], text), rest(i + 1, PATTERN[last, new]))
        for new in "ua":
            if (last, new) in PATTERN and inserted < 3:
                add(3, "I", (NAMES[new], ""), rest(i, PATTERN[last, new], inserted + 1))
        return min(ways, key=lambda w: w[:2]) if ways else None

    return rest(0, "")


def made_up_conversations():
    rng = random.Random(5)
    conversations = {i: [(rng.choice([None, 1, 2, 3, 9]), rng.choice(["user", "assistant", "user", "system", "tool", None]),
                          rng.choice(["Yes.", "No", "Why?", "", " \n", None, "é!"])) for _ in range(rng.randint(1, 7))]
                     for i in range(150)}
    conversations[None] = [(1, "user", "Hello."), (2, "assistant", "Hi.")]
    return conversations


def test_repairs_against_all_edits(spark, monkeypatch):
    monkeypatch.setattr(repair, "PIECE", 3)
    conversations = made_up_conversations()
    rows = [(conv, *turn, 7, "clash") for conv, turns in conversations.items() for turn in turns]
    found = jobs.repaired_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert len(found) == len(conversations)
    for row in found:
        turns = [(t, role or "", text or "") for t, role, text in conversations[row.conv_id]]
        turns.sort(key=lambda t: (t[0] is not None, t))
        faults = first_faults(turns)
        cost, audit, repaired = cheapest(turns, faults)
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert (row.illegal, row.cost, row.audit) == (sum(p not in ("su", "ua", "au") for p in pairs), cost, audit)
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()


def test_settled_edits_leave_memory():
    search, out, most = repair.Search(), [], 0
    for i in range(20_000):
        out += search.read("ua"[i % 2])
        most = max(most, search.open)
    assert most < 100
    out += search.finish()
    assert "".join(edits for edits, _ in out) == "K" * 20_000


def test_no_turns(spark):
    assert jobs.repaired_conversations(spark.createDataFrame([], SCHEMA)).count() == 0

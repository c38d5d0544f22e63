"""Repair of made-up conversations against a search over all edits."""

import heapq
import random
import re

import pytest

from pagetide.llm.conversations import cheapest_repair, repair_conversations, repairs

SCHEMA = "conv_id long, turn long, role string, text string, pos int, message int"
STEPS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}


def faults_of(turns):
    seen, found = set(), []
    for turn in turns:
        core = re.sub(r"[\x20\x09-\x0D]+\Z", "", turn[1])
        found.append("blank" if not core else "duplicate" if turn in seen else None if core[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def searched(turns):
    """Dijkstra's search over (turns read, place in a conversation)."""
    faults, queue, done = faults_of(turns), [(0, "", 0, 0, ())], set()
    while queue:
        cost, audit, i, place, out = heapq.heappop(queue)
        if i == len(turns) and place in (0, 3):
            return cost, audit, "\n".join(out)
        if (i, place) in done:
            continue
        done.add((i, place))
        new = [(role, STEPS[role[0]][place]) for role in ("user", "assistant") if place in STEPS[role[0]]]
        for role, to in new:
            heapq.heappush(queue, (cost + 3, audit + "I", i, to, (*out, f"{role}:")))
        if i == len(turns):
            continue
        heapq.heappush(queue, (cost + 4, audit + "D", i + 1, place, out))
        if faults[i] in ("blank", "duplicate"):
            continue
        (role, text), more = turns[i], 3 * (faults[i] == "truncated")
        for name, to in new:
            heapq.heappush(queue, (cost + more + 3, audit + "R", i + 1, to, (*out, f"{name}:{text}")))
        if place in STEPS.get(role[:1], {}):
            heapq.heappush(queue, (cost + more, audit + "K", i + 1, STEPS[role[0]][place], (*out, f"{role}:{text}")))


@pytest.fixture(scope="module")
def conversations():
    draw = random.Random(3)
    roles, texts = ["user", "assistant", "system", "tool", "", "User"], ["Hi.", "Yes!", "cut off", " \n", "", "Why? \t", "é 🙂"]
    made = {c: [(draw.choice(roles[:2] if c % 2 else roles), draw.choice(texts) + str(draw.random())[: draw.choice([0, 0, 9])]) for _ in range(draw.randint(1, 12))] for c in range(150)}
    made[150] = [("user", f"Question {i}?") for i in range(3000)]
    return made


def test_repairs_equal_a_full_search(spark, conversations):
    rows = [(c, i, role, text, 1, 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    got = {r.conv_id: r for r in repairs(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert got.keys() == conversations.keys()
    for c, turns in conversations.items():
        faults, initials = faults_of(turns), [role[:1] for role, _ in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        want = (c, 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, *searched(turns))
        assert tuple(got[c]) == want


def test_nulls_gaps_and_repeated_rows(spark):
    # Made-up turns: an unnumbered one comes first, and the number 3 is missing.
    rows = [(1, 2, "assistant", "B."), (1, None, "user", "A."), (1, 4, None, "C."), (1, 5, "user", None), (1, 5, "user", None), (2, None, None, None)]
    faults, turns = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: tuple(r)[1:] for r in faults.collect()}
    assert found == {1: (1, 2, 0, 0, 3, 12, "KKDDD"), 2: (0, 1, 0, 0, 0, 4, "D")}
    assert [tuple(r) for r in turns.orderBy("place").collect()] == [(1, 0, "user", "A."), (1, 1, "assistant", "B.")]


def test_empty_table_and_conversation(spark):
    assert repairs(spark.createDataFrame([], SCHEMA)).collect() == []
    assert cheapest_repair("") == (0, "")

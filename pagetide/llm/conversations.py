"""Repair of conversations whose turns are damaged: the cheapest edits that give a legal order of roles."""

from __future__ import annotations

from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm._tables import written

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
#: The repair grammar in Chomsky normal form. A nonterminal (p, q) stands for turns that lead from place p in
#: a conversation to place q: (p, q) -> (p, r) (r, q), with these rules for single turns.
START, SYSTEM, USER, ASSISTANT = range(4)
TURNS = {"s": [(START, SYSTEM)], "u": [(START, USER), (SYSTEM, USER), (ASSISTANT, USER)], "a": [(USER, ASSISTANT)]}
NEXT_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
#: How a turn is written for parsing: by its role (system, user, assistant, other), and in three lines by its state.
SOUND, CUT, GONE = "sua-", "SUA=", "xyz."
LEGAL_PAIRS = {p + q for p, q in ("su", "ua", "au")}
PLAN = "illegal long, cost long, audit string, turns array<struct<pos:long,role:string>>"


def _better(cells: dict, key: tuple[int, int], cost: int, audit: str) -> None:
    if key not in cells or (cost, audit) < cells[key]:
        cells[key] = (cost, audit)


def _joined(left: dict, right: dict) -> dict:
    """The cells of a span from those of its two halves: the least (cost, audit) for each nonterminal."""
    cells = {}
    for (p, r), (cost, audit) in left.items():
        for q in range(4):
            if (r, q) in right:
                more, rest = right[r, q]
                _better(cells, (p, q), cost + more, audit + rest)
    return cells


@cache
def _inserted() -> dict:
    """The cells of an empty span: any number of inserted turns."""
    one = {(p, p): (0, "") for p in range(4)} | {move: (INSERT, "I") for role in "ua" for move in TURNS[role]}
    return _joined(_joined(one, one), one)


@cache
def _turn(symbol: str) -> dict:
    """The cells of one turn, with turns inserted before and after it."""
    cells = {(p, p): (DELETE, "D") for p in range(4)}
    if symbol not in GONE:
        extra = TRUNCATED if symbol in CUT else 0
        for role in "ua":
            for move in TURNS[role]:
                _better(cells, move, REROLE + extra, "R")
        for move in TURNS.get(symbol.lower(), []):
            _better(cells, move, KEEP + extra, "K")
    return _joined(_joined(_inserted(), cells), _inserted())


def cheapest_repair(symbols: str) -> tuple[int, str]:
    """``(cost, audit)`` of the cheapest edits of a conversation, the first by code point among equals.

    Spans are parsed bottom-up by their length. Every rule joins two nonterminals that meet in one place, so all ways to cut a
    span give the same least cell, and each span is cut once, in half: n turns take n joins. No two audits
    of equal cost begin alike to the end of one of them, so the least audits of the halves make the least of the whole.
    """
    spans = [_turn(s) for s in symbols] or [_inserted()]
    while len(spans) > 1:
        spans = [_joined(*spans[i : i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return min(spans[0][START, q] for q in (START, ASSISTANT) if (START, q) in spans[0])


@cache
def _illegal(before: str, after: str) -> bool:
    role = lambda s: "sua-"[max(line.find(s) for line in (SOUND, CUT, GONE))]
    return role(before) + role(after) not in LEGAL_PAIRS


def _steps(symbols: str, audit: str) -> list[tuple[int | None, str | None]]:
    """For each turn of the repaired conversation, the number of the old turn (null if inserted) and a new role, if any."""
    found, place, n = [], START, 0
    for edit in audit:
        if edit == "K":
            role, move = None, symbols[n].lower()
        elif edit != "D":
            role = NEXT_ROLE[place]
            move = role[0]
        if edit != "D":
            place = next(q for p, q in TURNS[move] if p == place)
            found.append((None if edit == "I" else n, role))
        n += edit != "I"
    return found


def _plans(batches):
    """One plan for each conversation, given as runs of turns with successive positions."""
    for runs in batches:
        plans = []
        for conversation in runs:
            parts = sorted((run["start"], run["symbols"]) for run in conversation)
            symbols = "".join(part for _, part in parts)
            positions = [start + i for start, part in parts for i in range(len(part))]
            cost, audit = cheapest_repair(symbols)
            turns = [{"pos": None if i is None else positions[i], "role": role} for i, role in _steps(symbols, audit)]
            illegal = sum(map(_illegal, symbols, symbols[1:]))
            plans.append({"illegal": illegal, "cost": cost, "audit": audit, "turns": turns})
        yield pd.DataFrame(plans, columns=["illegal", "cost", "audit", "turns"])


def _plan(runs: Column) -> Column:
    from collections.abc import Iterator

    _plans.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(_plans, PLAN)(runs)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and cheapest edits of each conversation, and its turns after them.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. Turns follow ``turn``, nulls first, and among equal ones role and
    text. Null roles and texts count as one space. A legal conversation is empty or has an optional system turn and then
    pairs of a user's and an assistant's turn, told by the first letter of the role. A turn is faulty if it
    is blank, or else repeats an earlier one, or else does not end in ``.``, ``!`` or ``?`` (truncated).

    Edits: Keep (0), Rerole to user or assistant (3), Delete (4; the only one for blank and repeated turns), and Insert an empty
    turn of the user or assistant (3). Truncated turns that stay cost 3 more.

    The first result has ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``: numbers missing between the
    first and last turn, faults, adjacent roles that may not follow each other, and the initials of the edits in order. The second has
    ``conv_id, place, role, text``, with places from 0. Rows of one conversation may lie in many tasks;
    only a few bytes for each of its turns come together, for its audit.
    """
    text, role = (F.coalesce(c, F.lit(" ")) for c in ("text", "role"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "message"]
    rows = rows.withColumn("message", F.unhex(F.sha2(F.concat_ws("\n", F.length("role"), "role", "text"), 256)))
    # Positions rise along the order, and those of a conversation are successive within a partition.
    rows = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("pos", F.monotonically_increasing_id()), "turns")

    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    brief = rows.select("conv_id", "turn", "message", "pos", F.substring("role", 1, 1).alias("initial"), last.alias("last"))
    first = brief.where("last <> ''").groupBy("conv_id", "message").agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    known = F.when(F.col("last") == "", "blank").when(F.col("pos") > F.col("first"), "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated")
    state = F.when(F.col("fault") == "truncated", F.lit(CUT)).when(F.col("fault").isNull(), F.lit(SOUND)).otherwise(F.lit(GONE))
    symbol = F.substring(state, F.when(F.col("initial") == "s", 1).when(F.col("initial") == "u", 2).when(F.col("initial") == "a", 3).otherwise(4), F.lit(1))
    marked = brief.join(first, ["conv_id", "message"], "left").withColumn("fault", known).withColumn("symbol", symbol)

    count = lambda fault: F.count(F.when(F.col("fault") == fault, 1)).alias(fault)
    symbols = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "symbol"))), lambda s: s["symbol"]), "")
    runs = marked.groupBy("conv_id", F.shiftright("pos", 33).alias("part")).agg(
        F.struct(F.min("pos").alias("start"), symbols.alias("symbols")).alias("run"),
        *map(count, ("blank", "duplicate", "truncated")),
    )
    total = lambda fault: F.sum(fault).alias(fault)
    whole = runs.groupBy("conv_id").agg(F.collect_list("run").alias("runs"), *map(total, ("blank", "duplicate", "truncated")))
    plans = written(whole.withColumn("plan", _plan(F.col("runs"))).select("conv_id", "blank", "duplicate", "truncated", "plan.*"), "repairs")
    numbers = rows.groupBy("conv_id", "turn").agg(F.lit(1).alias("n")).groupBy("conv_id")
    gaps = numbers.agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    faults = plans.join(gaps, "conv_id").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    placed = plans.select("conv_id", F.posexplode("turns").alias("place", "t")).select("conv_id", "place", "t.pos", F.col("t.role").alias("new"))
    old = rows.select("pos", "role", "text")
    repaired = placed.join(old, "pos", "left").select(
        "conv_id", "place", F.coalesce("new", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return faults, repaired


def repairs(turns: DataFrame) -> DataFrame:
    """The faults and edits of each conversation with ``repaired``: its turns after them as lines ``role:text``."""
    faults, repaired = repair_conversations(turns)
    line = F.struct("place", F.concat("role", F.lit(":"), "text").alias("line"))
    lines = F.transform(F.array_sort(F.collect_list(line)), lambda t: t["line"])
    whole = repaired.groupBy("conv_id").agg(F.array_join(lines, "\n").alias("repaired"))
    return faults.join(whole, "conv_id", "left").withColumn("repaired", F.coalesce("repaired", F.lit("")))

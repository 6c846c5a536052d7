"""Repair of dialogues by the cheapest edits.

A repaired dialogue is an optional system turn and then user and assistant turns in
alternation, or nothing. Edits form a lattice: a node is a place between two turns and a state,
and arcs keep, rename or delete the next turn or insert one. Node prices are settled
by an auction for shortest paths: a path grows along arcs whose length is the difference of
prices, and where there is none, the price of its last node rises and the path shrinks. When it
reaches nodes of known distance, the prices on it are distances too. Places are settled from
the dialogue's end, so no path is longer than a few arcs. Among the arcs that
the settled prices leave tight, the edits with the least initials are followed.

Long dialogues are ordered in slices over all tasks. Only two characters a turn meet in one
place, no more than the list of edits that is returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tables import stored

#: Costs of renaming a turn's role, of deleting a turn, of inserting one, and of leaving a truncated turn.
RENAME, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: States: before the first turn, and after a system, user and assistant turn. What each initial leads to.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: Cost of ending in each state without further turns; None where a dialogue can't end.
ENDS = (0, None, None, 0)
#: Symbols of a plan and the initials that they are listed by: delete, insert, keep, rename.
INITIALS = str.maketrans("DUAKua", "DIIKRR")
JOB = "turn-repair"
FAULTS = {"blank": "b", "duplicate": "d", "truncated": "t"}
TURN = "struct<role: string, text: string>"


def _arcs(state: int, initial: str, fault: str) -> list[tuple[str, int, int, bool]]:
    """Edits in a state before a turn: symbol, cost, next state, and whether the turn is dealt with.

    Without a turn (an empty initial), only insertions are left.
    """
    (made, made_state), *_ = [x for x in FOLLOWS[state].items() if x[0] != "s"]
    arcs = [(made.upper(), INSERT, made_state, False)]
    if initial:
        arcs.append(("D", DELETE, state, True))
        if fault not in "bd":
            left = TRUNCATED if fault == "t" else 0
            arcs.append((made, RENAME + left, made_state, True))
            if initial in FOLLOWS[state]:
                arcs.append(("K", left, FOLLOWS[state][initial], True))
    elif ENDS[state] is not None:
        arcs.append(("", ENDS[state], state, True))
    return sorted(arcs, key=lambda arc: arc[0].translate(INITIALS))


@lru_cache(maxsize=1 << 16)
def _settled(initial: str, fault: str, ahead: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """Prices of the states before a turn, given those after it, and each state's best edits and next state."""
    arcs = [_arcs(state, initial, fault) for state in range(len(FOLLOWS))]
    prices = [0] * len(arcs)

    def length(arc: tuple[str, int, int, bool]) -> int:
        _, cost, to, past = arc
        return cost + (ahead if past else prices)[to]

    for origin in range(len(arcs)):
        path = [origin]
        while True:
            best = min(arcs[path[-1]], key=length)
            if prices[path[-1]] < length(best):
                prices[path[-1]] = length(best)
                path = path[:-1] or path
            elif best[3]:
                break
            else:
                path.append(best[2])
    ways = []
    for state in range(len(arcs)):
        plan, past = "", False
        while not past:
            symbol, _, state, past = next(arc for arc in arcs[state] if length(arc) == prices[state])
            plan += symbol
        ways.append((plan, state))
    return tuple(prices), tuple(ways)


def cheapest_plan(initials: str, faults: str) -> tuple[int, list[str]]:
    """Cost and edits of the cheapest repair: a string of symbols for each turn, and one for the end."""
    prices, ways = _settled("", "", (0,) * len(FOLLOWS))
    base, steps = 0, [ways]
    for initial, fault in zip(reversed(initials), reversed(faults), strict=True):
        # Only differences matter to a turn, so few cases are ever worked out.
        base += min(prices)
        prices, ways = _settled(initial, fault, tuple(p - min(prices) for p in prices))
        steps.append(ways)
    state, plan = 0, []
    for ways in reversed(steps):
        edits, state = ways[state]
        plan.append(edits)
    return base + prices[0], plan


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv_id, slices in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            initials, faults = ("".join(s[k] for s in slices) for k in ("initials", "faults"))
            cost, plan = cheapest_plan(initials, faults)
            ends = [0]
            for s in slices:
                ends.append(ends[-1] + len(s["faults"]))
            ends[-1] += 1
            legal = sum(b in FOLLOWS["sua".find(a) + 1] for a, b in zip(initials, initials[1:], strict=False) if a != "x")
            rows.append(
                {
                    "conv_id": conv_id,
                    **{name: faults.count(symbol) for name, symbol in FAULTS.items()},
                    "illegal": len(initials) - 1 - legal,
                    "cost": cost,
                    "audit": "".join(plan).translate(INITIALS),
                    "plans": [
                        {"slice": s["slice"], "plan": "".join(plan[lo:hi])}
                        for s, lo, hi in zip(slices, ends[:-1], ends[1:], strict=True)
                    ],
                }
            )
        counts = [(name, pa.int64()) for name in (*FAULTS, "illegal", "cost")]
        plans = pa.list_(pa.struct([("slice", pa.int32()), ("plan", pa.string())]))
        schema = [("conv_id", batch.schema.field(0).type), *counts, ("audit", pa.string()), ("plans", plans)]
        yield pa.RecordBatch.from_pylist(rows, pa.schema(schema))


def _repaired(turns: list[dict], plan: str) -> list[dict]:
    """The turns that a plan leaves or adds."""
    names = {"u": "user", "a": "assistant"}
    given = chain.from_iterable(repeat(t, t["copies"]) for t in turns)
    out = []
    for symbol in plan:
        if symbol in "UA":
            out.append({"role": names[symbol.lower()], "text": ""})
            continue
        turn = next(given)
        if symbol != "D":
            out.append({"role": names.get(symbol, turn["role"]), "text": turn["text"]})
    return out


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    for batch in batches:
        done = [_repaired(turns, plan) for turns, plan in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(done, kind)], names=["conv_id", "slice", "turns"])


def _slices(rows: DataFrame) -> DataFrame:
    """Parts of the dialogues in order: (conv_id, slice, turns, initials, faults), one character a turn in the last two.

    Equal rows travel as one with a number of copies, so a turn that is repeated very often is no hot key.
    """
    blank, last = ~F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.rlike("text", F.lit(r"[.!?][\x20\x09-\x0D]*\z"))
    turns = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    turns = stored(turns.withColumn("said", F.md5(F.concat("role", F.lit("\0"), "text"))), JOB)
    first = turns.groupBy("conv_id", "said").agg(F.min(F.struct("turn")).alias("first"))
    fault = F.when(blank, "b").when(~F.struct("turn").eqNullSafe(F.col("first")), "d").when(last, ".").otherwise("t")
    initial = F.substring("role", 1, 1)
    marked = turns.join(first, ["conv_id", "said"]).select(
        "conv_id",
        "turn",
        "role",
        "text",
        "copies",
        F.repeat(F.when(initial.isin("s", "u", "a"), initial).otherwise("x"), F.col("copies")).alias("initials"),
        F.concat(fault, F.repeat(F.when(blank, "b").otherwise("d"), F.col("copies") - 1)).alias("faults"),
    )
    order = ("turn", "role", "text")
    dealt = marked.repartitionByRange("conv_id", *order).withColumn("slice", F.spark_partition_id())
    parts = dealt.groupBy("conv_id", "slice").agg(
        F.sort_array(F.collect_list(F.struct(*order, "copies", "initials", "faults"))).alias("turns")
    )
    joined = (F.array_join(f"turns.{c}", "").alias(c) for c in ("initials", "faults"))
    return parts.select("conv_id", "slice", "turns", *joined)


def repair_dialogues(
    turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Find what is wrong with each dialogue and repair it at the least cost.

    Returns ``conv_id``; ``gaps``, the turn numbers missing between the first and the last; how many turns are ``blank``,
    ``duplicate`` (role and text said before) or ``truncated`` (not ended by ``.``, ``!`` or ``?``), each turn counting for
    its first fault; ``illegal``, how many neighbours' roles can't follow each other; ``cost`` and ``audit``, the initials
    of the edits keep, rename (R), delete and insert in order; and ``repaired``, an array of
    (role, text). Blank and duplicate turns must be deleted. Of equally cheap repairs, the one whose audit comes first in ASCII wins.

    Turns are ordered by number, null first, then role, then text. A null role or text counts as one
    space. Turns without a conversation are left out, and so are other columns.
    """
    blank = F.lit(" ")
    rows = turns.select(
        F.col(conversation_col).alias("conv_id"),
        F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(role_col, blank).alias("role"),
        F.coalesce(text_col, blank).alias("text"),
    ).where("conv_id IS NOT NULL")
    slices = stored(_slices(rows), JOB)
    codes = slices.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("slice", "initials", "faults"))).alias("slices"))
    id_type = rows.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in (*FAULTS, "illegal", "cost"))
    planned = stored(
        codes.mapInArrow(_plans, f"conv_id {id_type}, {counts}, audit string, plans array<struct<slice: int, plan: string>>"), JOB
    )
    plans = planned.select("conv_id", F.inline("plans"))
    turn = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"), t["copies"].alias("copies")))
    applied = (
        slices.join(plans, ["conv_id", "slice"])
        .select("conv_id", "slice", turn.alias("turns"), "plan")
        .mapInArrow(_apply, f"conv_id {id_type}, slice int, turns array<{TURN}>")
    )
    repaired = applied.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("slice", "turns"))).alias("parts"))
    numbers = rows.where("turn IS NOT NULL").select("conv_id", "turn").distinct().groupBy("conv_id")
    gaps = numbers.agg((F.max("turn") - F.min("turn") + 1 - F.count(F.lit(1))).alias("gaps"))
    return (
        planned.join(gaps, "conv_id", "left")
        .join(repaired, "conv_id")
        .select(
            "conv_id",
            F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"),
            *FAULTS,
            "illegal",
            "cost",
            "audit",
            F.flatten("parts.turns").alias("repaired"),
        )
    )

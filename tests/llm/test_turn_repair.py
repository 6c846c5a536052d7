"""Dialogue repair against every sequence of edits. All turns are made up for the tests."""

from __future__ import annotations

import random
import re
from functools import cache

import pytest

from feedlens.llm import turn_repair

VISIBLE = re.compile(r"[^\x20\x09-\x0D]")


def _best(initials, faults):
    """Least (cost, audit, roles) by trying all edits; role initials in capitals are inserted turns."""
    n = len(initials)

    @cache
    def rest(k, after):
        # ``after``: what may come next and whether the dialogue may end here.
        ways = [] if after not in ("", "a") or k < n else [(0, "", ())]
        made = {"": "u", "s": "u", "u": "a", "a": "u"}[after]

        def then(cost, letter, made, k, after):
            tail = rest(k, after)
            ways.append((cost + tail[0], letter + tail[1], (made, *tail[2])))

        if k < n:
            left = 5 if faults[k] == "t" else 0
            then(2, "D", None, k + 1, after)
            if faults[k] not in "bd":
                if initials[k] == made or (after == "" and initials[k] == "s"):
                    then(left, "K", initials[k], k + 1, initials[k])
                then(1 + left, "R", made, k + 1, made)
            then_insert = rest_insert(k, after)
            ways.extend(then_insert)
        elif after not in ("", "a"):
            tail = rest(k, made)
            ways.append((5 + tail[0], "I" + tail[1], (made.upper(), *tail[2])))
        return min(ways, key=lambda w: w[:2])

    @cache
    def rest_insert(k, after):
        # One or two insertions before a turn; more never pay.
        made = {"": "u", "s": "u", "u": "a", "a": "u"}[after]
        out = []
        for cost, letters, roles, last in ((5, "I", (made.upper(),), made), (10, "II", None, None)):
            if last is None:
                second = {"u": "a", "a": "u"}[made]
                roles, last = (made.upper(), second.upper()), second
            left = 5 if faults[k] == "t" else 0
            following = {"u": "a", "a": "u"}[last]
            tail = rest(k + 1, last)
            out.append((cost + 2 + tail[0], letters + "D" + tail[1], (*roles, None, *tail[2])))
            if faults[k] not in "bd":
                tail = rest(k + 1, following)
                if initials[k] == following:
                    out.append((cost + left + tail[0], letters + "K" + tail[1], (*roles, following, *tail[2])))
                out.append((cost + 1 + left + tail[0], letters + "R" + tail[1], (*roles, following, *tail[2])))
        return out

    return rest(0, "")


def test_the_cheapest_edits_are_found():
    rng = random.Random(4)
    cases = [("".join(rng.choices("suax", k=n)), "".join(rng.choices("....tbd", k=n))) for n in (*range(1, 9),) * 60]
    for initials, faults in [("", ""), *cases]:
        cost, plan = turn_repair.cheapest_plan(initials, faults)
        audit = "".join(plan).translate(turn_repair.INITIALS)
        assert (cost, audit) == _best(initials, faults)[:2], (initials, faults)


def _expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or " ", " " if r[2] is None else r[2]))
    rows = [(t, r or " ", " " if x is None else x) for t, r, x in rows]
    seen, faults = set(), ""
    for _, role, text in rows:
        shown = VISIBLE.findall(text)
        faults += "b" if not shown else "d" if (role, text) in seen else "." if shown[-1] in ".!?" else "t"
        seen.add((role, text))
    initials = "".join(r[0] if r[0] in "sua" else "x" for _, r, _ in rows)
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, audit, made = _best(initials, faults)
    names, left, repaired = {"s": "system", "u": "user", "a": "assistant"}, iter(rows), []
    for initial in made:
        if initial and initial.isupper():
            repaired.append((names[initial.lower()], ""))
            continue
        _, role, text = next(left)
        if initial:
            repaired.append((role if role[0] == initial else names[initial], text))
    return (gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, repaired)


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_dialogues_are_repaired(spark, partitions):
    rng = random.Random(9)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \t", None, "é. \n", "So.\x00"]
    talks = {
        k: [(rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), rng.choice(texts)) for _ in range(rng.randint(1, 8))]
        for k in range(60)
    }
    talks[90] = [(k, ("user", "assistant")[k % 2], f"Line {k}.") for k in range(3000) if k % 50]
    talks[91] = [(4, "user", "Again.")] * 500 + [(5, "assistant", "Fine.")]
    rows = [(c, t, r, x, "extra") for c, talk in talks.items() for t, r, x in talk] + [(None, 1, "user", "Hello.", "extra")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, slice string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_dialogues(table).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found.keys() == talks.keys()
    for conv, talk in talks.items():
        if len(talk) < 100:
            assert (*found[conv][:-1], list(map(tuple, found[conv][-1]))) == _expected(talk), talk
    assert found[91][1:7] == (0, 499, 0, 499, 998, "K" + "D" * 499 + "K")
    gaps, blank, duplicate, truncated, illegal, cost, audit, repaired = found[90]
    # Every 50th turn is missing and was a user's, so each gap leaves two neighbours that speak as assistants.
    assert (gaps, illegal, len(audit) - audit.count("I"), len(repaired) % 2) == (59, 59, 2940, 0)
    assert cost == audit.count("R") + 2 * audit.count("D") + 5 * audit.count("I")


def test_an_empty_table(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_repair.repair_dialogues(table).count() == 0

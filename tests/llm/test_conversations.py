"""Conversation repair against plain searches. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starpress.llm import conversation_repair as repair
from starpress.llm.queries import repaired_conversations

SCHEMA = "conv_id long, turn long, role string, text string, key string, symbols int, audit string"


def every_repair(rows):
    """The cheapest, first repair of a few (role, fault) rows, by trying all edits."""
    found = None
    options = []
    for role, fault in rows:
        ways = [("D", "", 2)]
        if fault < 2:
            ways += [("K", "sua?"[role], 5 * fault)] + [("R", to, 1 + 5 * fault) for to in "ua"]
        options.append(ways)
    gaps = [""] + list("ua") + ["ua", "au"]
    for picked in itertools.product(*options):
        for extra in itertools.product(gaps, repeat=len(rows) + 1):
            roles = extra[0] + "".join(way[1] + more for way, more in zip(picked, extra[1:]))
            if re.fullmatch(r"(s?(ua)+)?", roles):
                edits = "I" * len(extra[0]) + "".join(way[0] + "I" * len(more) for way, more in zip(picked, extra[1:]))
                cost = sum(way[2] for way in picked) + 5 * sum(map(len, extra))
                found = min(found or (cost, edits), (cost, edits))
    return found


def test_rules_give_the_cheapest_first_repair():
    rng = random.Random(3)
    grammar = repair.Grammar()
    for pair in ("FJ", "JF", "", "FF", "J"):  # rules within rules
        grammar.add(pair)
    cases = [[(rng.randrange(4), rng.randrange(4)) for _ in range(n)] for n in (0, 1, 2, 3) for _ in range(40)]
    for rows in cases:
        text = "".join(repair.letter(*row) for row in rows)
        assert grammar.cheapest(text) == every_repair(rows), rows


def expected(rows):
    """What the report holds for one conversation's (turn, role, text) rows, row by row."""
    rows = sorted(((turn, role or "", text or "") for turn, role, text in rows), key=lambda r: (r[0] is not None, r))
    seen, faults, counts = set(), [], defaultdict(int)
    for _, role, text in rows:
        words = text.strip(" \t\n\x0b\f\r")
        fault = ("blank" if not words else "duplicate" if (role, text) in seen
                 else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
        faults.append(fault)
        counts[fault] += 1
    steps = {"": "u", "s": "u", "u": "a", "a": "u"}  # a role's only successor besides a first system turn
    ways = {"": (0, "", ())}

    def insert(ways):
        for _ in range(2):
            for last, (cost, edits, out) in list(ways.items()):
                new = (cost + 5, edits + "I", (*out, ("user" if steps[last] == "u" else "assistant") + ":"))
                ways[steps[last]] = min(ways.get(steps[last], new), new)
        return ways

    for (_, role, text), fault in zip(rows, faults):
        after = {}
        for last, (cost, edits, out) in insert(ways).items():
            options = [(last, (cost + 2, edits + "D", out))]
            if fault in ("", "truncated"):
                more = 5 * (fault == "truncated")
                if role[:1] == steps[last] or (role[:1] == "s" and last == ""):
                    options.append((role[0], (cost + more, edits + "K", (*out, f"{role}:{text}"))))
                to = steps[last]
                options.append((to, (cost + more + 1, edits + "R",
                                     (*out, ("user" if to == "u" else "assistant") + f":{text}"))))
            for state, way in options:
                after[state] = min(after.get(state, way), way)
        ways = after
    cost, edits, out = min(way for last, way in insert(ways).items() if last in ("", "a"))
    turns = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    initials = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, edits,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


def made_up():
    rng = random.Random(8)
    texts = ["Hello there.", "Yes!", "No?", "so it", "", " \n", None, "Straße \U0001f600.", "x" * 3000 + "."]
    rows = [(conv, turn if rng.random() < .95 else None, rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool", ""]),
             rng.choice(texts) if rng.random() < .4 else f"text {rng.randrange(10 ** 6)}.")
            for conv in [None, *range(60)] for turn in range(rng.randint(1, 9))]
    rows += rng.choices(rows, k=40)  # repeated rows
    rows += [(99, turn, ("user", "assistant")[turn % 2], f"turn {turn % 2900}.") for turn in range(6000)]  # a long one
    return rows


def test_report_equals_a_row_by_row_repair(spark):
    rows = made_up()
    table = spark.createDataFrame([(*row, "k", 1, "K") for row in rows], SCHEMA).repartition(7)
    ids = spark.createDataFrame([(i,) for i in [None, 12345, *range(60), 99]], "conv_id long")
    got = {row["conv_id"]: tuple(row)[1:] for row in repaired_conversations(table, ids).collect()}
    groups = defaultdict(list)
    for conv, *row in rows:
        groups[conv].append(row)
    assert got == {conv: expected(groups[conv]) for conv in [None, 12345, *range(60), 99]}
    assert got[12345] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


def test_repaired_turns_are_sound(spark):
    table = spark.createDataFrame([(*row, "k", 1, "K") for row in made_up()], SCHEMA)
    turns = repair.repair(table, repair.audit(table))
    roles = turns.groupBy("conv_id").agg(F.array_join(F.transform(F.array_sort(F.collect_list(
        F.struct("turn", "role"))), lambda t: F.substring(t["role"], 1, 1)), "").alias("roles"))
    assert all(re.fullmatch(r"(s?(ua)+)?", row["roles"]) for row in roles.collect())
    assert turns.groupBy("conv_id").agg((F.max("turn") + 1 == F.count("turn")).alias("ok")).where("not ok").isEmpty()


@pytest.mark.parametrize("ids", [[], [1, None]])
def test_no_rows(spark, ids):
    none = spark.createDataFrame([], SCHEMA)
    got = repaired_conversations(none, spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    assert {row["conv_id"] for row in got} == set(ids) and all(row["cost"] == 0 and row["audit"] == "" for row in got)

"""Repairs damaged conversations with the cheapest edits.

A sound conversation holds an optional system turn and then user and assistant turns in
alternation, ending with the assistant. Every row is kept (free), given the other speaker (1) or
deleted (2); empty turns can be inserted anywhere (5 each). Blank rows and repeats must go, and a
truncated row that stays costs 5.

What a row costs depends only on its role and its fault, so a conversation is a string over
sixteen letters, and conversations repeat each other's strings. Pairs of letters that are often
neighbours become new letters, and pairs of those again, so that a few rules spell nearly all
conversations. For every rule there is one matrix: from each state of the conversation to each
other one, the least cost and the edits that reach it. The matrix of a rule is the min-plus
product of its two halves. The edits are stored as ropes, which share the halves' texts.

Rows of one turn are taken in the order of role and text. Null roles and texts count as empty,
null turns come first, and null conversation ids are one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored

BLANKS = " \t\n\x0b\f\r"
ROLES = "sua"  # initials of system, user and assistant; any other role comes after them
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
NEXT_ROLES = ("su", "ua", "au")
REROLE, DELETE, INSERT, KEEP_TRUNCATED = 1, 2, 5, 5

# States of a conversation: nothing yet, or the role of its last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
SPEAKER = {USER: "user", ASSISTANT: "assistant"}

# New letters come from a range of code points without meaning of their own.
FIRST_RULE, MOST_RULES = 0xE000, 6400
# A pair becomes a rule if it makes up at least this share of what is left of the conversations.
# Rarer pairs are spelled out, which changes no result.
RULE_SHARE = 0.002
# Texts of one turn and role are ordered by this many characters, then by checksum.
ORDERED_BY = 64


def letter(role: int, fault: int) -> str:
    return chr(ord("A") + 4 * role + fault)


# ---------------------------------------------------------------- edits

class Rope:
    """A text made of a letter or of two ropes, with a checksum to tell equal texts quickly."""

    __slots__ = ("size", "code", "power", "parts")
    BASE, PRIME = 1_000_003, (1 << 61) - 1

    def __init__(self, parts: str | tuple[Rope, Rope]):
        self.parts = parts
        if isinstance(parts, str):
            self.size, self.code, self.power = 1, ord(parts), self.BASE
        else:
            left, right = parts
            self.size = left.size + right.size
            self.code = (left.code * right.power + right.code) % self.PRIME
            self.power = left.power * right.power % self.PRIME

    def __str__(self) -> str:
        letters, waiting = [], [self]
        while waiting:
            rope = waiting.pop()
            if rope.size == 1:
                letters.append(rope.parts)
            else:
                waiting += reversed(rope.parts)
        return "".join(letters)


def join(left: Rope | None, right: Rope | None) -> Rope | None:
    """Both texts in a row; None is the empty one."""
    return Rope((left, right)) if left and right else left or right


def comes_first(a: Rope | None, b: Rope | None) -> bool:
    """Whether text ``a`` sorts before text ``b``."""
    left, right = [a] if a else [], [b] if b else []
    while left and right:
        x, y = left.pop(), right.pop()
        if x.size == y.size and x.code == y.code:
            continue
        if x.size == y.size == 1:
            return x.parts < y.parts
        if x.size >= y.size:
            left += reversed(x.parts)
            right.append(y)
        else:
            right += reversed(y.parts)
            left.append(x)
    return bool(right)


Way = tuple[int, Rope | None]  # cost and edits
Matrix = list[dict[int, Way]]  # per state before: the best way to each state after


def best(ways: dict[int, Way], state: int, cost: int, edits: Rope | None) -> None:
    """Keep the way to ``state`` if it is cheaper than the known one, or as cheap and first in order.

    Of two equally dear texts of edits for the same rows neither starts with the other, so the
    order stays the same whatever follows.
    """
    known = ways.get(state)
    if known is None or cost < known[0] or (cost == known[0] and comes_first(edits, known[1])):
        ways[state] = cost, edits


def then(ways: dict[int, Way], matrix: Matrix) -> dict[int, Way]:
    """The best ways on, by one row of a min-plus matrix product."""
    out: dict[int, Way] = {}
    for middle, (cost, edits) in ways.items():
        for state, (more, further) in matrix[middle].items():
            best(out, state, cost + more, join(edits, further))
    return out


def insertions(state: int) -> dict[int, Way]:
    """Ways from a state by insertions alone; more than two never pay."""
    ways: dict[int, Way] = {state: (0, None)}
    after, edits = state, None
    for turns in (1, 2):
        after, edits = FOLLOWS[after], join(edits, Rope("I"))
        best(ways, after, turns * INSERT, edits)
    return ways


def row_matrix(role: int, fault: int) -> Matrix:
    """Insertions before a row, and then what becomes of the row."""
    edits: Matrix = []
    for state in range(4):
        ways: dict[int, Way] = {state: (DELETE, Rope("D"))}
        if fault in (SOUND, TRUNCATED):
            extra = KEEP_TRUNCATED if fault == TRUNCATED else 0
            follows = FOLLOWS[state]
            if role + 1 == follows or (role + 1 == SYSTEM and state == START):
                best(ways, role + 1, extra, Rope("K"))
            best(ways, follows, extra + REROLE, Rope("R"))
        edits.append(ways)
    return [then(insertions(state), edits) for state in range(4)]


@dataclass
class Grammar:
    """Rules that spell frequent stretches of conversations, each with its matrix."""

    rules: list[str] = field(default_factory=list)  # the pair behind the letter FIRST_RULE + n
    matrices: dict[str, Matrix] = field(default_factory=lambda: {
        letter(role, fault): row_matrix(role, fault) for role in range(4) for fault in range(4)})

    def add(self, pair: str) -> None:
        first, second = (self.matrices[x] for x in pair)
        self.matrices[chr(FIRST_RULE + len(self.rules))] = [then(ways, second) for ways in first]
        self.rules.append(pair)

    def shorten(self, text: str) -> str:
        for n, pair in enumerate(self.rules):
            text = text.replace(pair, chr(FIRST_RULE + n))
        return text

    def cheapest(self, rows: str) -> tuple[int, str]:
        """The least cost of repairing a conversation, and the first in order of such edits."""
        ways: dict[int, Way] = {START: (0, None)}
        for symbol in self.shorten(rows):
            ways = then(ways, self.matrices[symbol])
        done: dict[int, Way] = {}
        for cost, edits in (way for state, before in ways.items() for end, way in then(
                {state: before}, [insertions(s) for s in range(4)]).items() if end in (START, ASSISTANT)):
            best(done, START, cost, edits)
        cost, edits = done[START]
        return cost, str(edits or "")

    def __getstate__(self):
        return self.rules

    def __setstate__(self, rules):  # ropes are built anew, which is quicker than reading them
        self.__init__()
        for pair in rules:
            self.add(pair)


def _pairs(grammar: Grammar):
    """Per task: how often two letters are neighbours, and under "" the number of letters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = grammar.shorten("\n".join(batch["symbols"].to_pylist()) + "\n")
            codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
            ends = codes == ord("\n")
            times = batch["n"].to_numpy(zero_copy_only=False)[np.cumsum(ends) - ends]
            inside = ~(ends[:-1] | ends[1:])
            pairs, at = np.unique((codes[:-1] << 32 | codes[1:])[inside], return_inverse=True)
            counts = np.bincount(at, times[:-1][inside], len(pairs)).astype(np.int64)
            names = [chr(p >> 32) + chr(p & 0xFFFFFFFF) for p in pairs.tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(["", *names]), pa.array([int(times[~ends].sum()), *counts.tolist()], pa.int64())],
                names=["pair", "n"])

    return run


def learn(stretches: DataFrame) -> Grammar:
    """Rules for the pairs that are most frequent in all conversations, until none is frequent.

    Every pass over the different ``symbols`` adds all frequent pairs that can't overlap.
    """
    texts = stored(stretches.groupBy("symbols").agg(F.count(F.lit(1)).alias("n")), "conversation-strings")
    grammar = Grammar()
    while len(grammar.rules) < MOST_RULES:
        counts = texts.mapInArrow(_pairs(grammar), "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        # A share this high leaves at most 1 / RULE_SHARE pairs to the driver.
        ranked = counts.orderBy(F.desc("n"), "pair").limit(int(1 / RULE_SHARE) + 1).collect()
        letters = next((row["n"] for row in ranked if not row["pair"]), 0)
        firsts, seconds, before = set(), set(), len(grammar.rules)
        for pair, n in ranked:
            if pair and n >= max(2, RULE_SHARE * letters) and pair[0] not in seconds and pair[1] not in firsts:
                firsts.add(pair[0])
                seconds.add(pair[1])
                if len(grammar.rules) < MOST_RULES:
                    grammar.add(pair)
        if len(grammar.rules) == before:
            break
    return grammar


# ---------------------------------------------------------------- rows

def _ordered(rows: DataFrame, key: str) -> DataFrame:
    """The columns used here, with those that order the rows of a turn."""
    text = F.coalesce("text", F.lit(""))
    return rows.select(F.col(key).alias("key"), F.col("turn").cast("long").alias("turn"),
                       F.coalesce("role", F.lit("")).alias("role"), F.substring(text, 1, ORDERED_BY).alias("start"),
                       F.sha2(text, 256).alias("sum"), text.alias("text"))


ORDER = ["turn", "role", "start", "sum"]


def _letters(role: Column, fault: Column) -> Column:
    return F.char(F.lit(ord("A")) + role * 4 + fault)


def lettered(rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """(key, turn, role, start, sum, symbols): one row for all equal rows of a turn."""
    trimmed = F.rtrim("text", F.lit(BLANKS))
    fault = (F.when(trimmed == "", BLANK).when(F.substring(trimmed, -1, 1).isin(".", "!", "?"), SOUND)
             .otherwise(TRUNCATED))
    turns = (_ordered(rows, key).select("key", *ORDER, fault.alias("fault")).groupBy("key", *ORDER, "fault")
             .agg(F.count(F.lit(1)).alias("n")))
    # The struct makes a null turn the least.
    seen = (turns.where(F.col("fault") != BLANK).groupBy("key", "role", "sum")
            .agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
            .select(F.col("key").alias("_key"), F.col("role").alias("_role"), F.col("sum").alias("_sum"),
                    F.col("first.turn").alias("_turn"), F.lit(True).alias("_again")))
    joined = turns.join(seen, F.col("key").eqNullSafe(F.col("_key")) & (F.col("role") == F.col("_role"))
                        & (F.col("sum") == F.col("_sum")), "left")
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    again = F.coalesce(F.col("_again") & ~F.col("turn").eqNullSafe(F.col("_turn")), F.lit(False))
    first = _letters(role, F.when((F.col("fault") != BLANK) & again, DUPLICATE).otherwise(F.col("fault")))
    other = _letters(role, F.when(F.col("fault") == BLANK, BLANK).otherwise(DUPLICATE))
    return joined.select("key", *ORDER, F.concat(first, F.repeat(other, (F.col("n") - 1).cast("int"))).alias("symbols"))


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation and batch of ordered rows."""
    part = TaskContext.get().partitionId()
    for number, batch in enumerate(batches):
        starts, firsts, lasts, turns, texts = [], [], [], [], []
        rows = zip(batch["key"].to_pylist(), batch["turn"].to_pylist(), batch["symbols"].to_pylist(),
                   range(batch.num_rows))
        for _, group in groupby(rows, key=lambda row: row[0]):
            _, given, symbols, at = zip(*group)
            known = [turn for turn in given if turn is not None]
            starts.append(at[0])
            firsts.append(known[0] if known else None)
            lasts.append(known[-1] if known else None)
            turns.append(len(set(known)))
            texts.append("".join(symbols))
        n = len(starts)
        yield pa.RecordBatch.from_arrays(
            [batch["key"].take(pa.array(starts, pa.int64())), pa.array([part] * n, pa.int32()),
             pa.array([number] * n, pa.int32()), pa.array(firsts, pa.int64()), pa.array(lasts, pa.int64()),
             pa.array(turns, pa.int64()), pa.array(texts, pa.string())],
            names=["key", "part", "batch", "first_turn", "last_turn", "turns", "symbols"])


def missing_turns(stretches: list[dict]) -> int:
    """Turn numbers left out between the least and the greatest one."""
    known = [s for s in stretches if s["turns"]]
    if not known:
        return 0
    shared = sum(a["last_turn"] == b["first_turn"] for a, b in zip(known, known[1:]))
    return known[-1]["last_turn"] - known[0]["first_turn"] + 1 - sum(s["turns"] for s in known) + shared


def _audits(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            known: dict[str, tuple] = {}
            for stretches in batch["stretches"].to_pylist():
                rows = "".join(s["symbols"] for s in stretches)
                if rows not in known:
                    codes = np.frombuffer(rows.encode(), np.uint8) - ord("A")
                    faults = np.bincount(codes % 4, minlength=4)
                    initials = "".join((ROLES + "?")[role] for role in codes // 4)
                    legal = sum(initials.count(pair) for pair in NEXT_ROLES)
                    known[rows] = (int(faults[BLANK]), int(faults[DUPLICATE]), int(faults[TRUNCATED]),
                                   len(rows) - 1 - legal, *shared.value.cheapest(rows))
                found.append((missing_turns(stretches), *known[rows]))
            columns = [pa.array(column, kind) for column, kind in
                       zip(zip(*found) if found else [()] * 7, [pa.int64()] * 6 + [pa.string()])]
            yield pa.RecordBatch.from_arrays([batch["key"], *columns], names=["key", *AUDIT])

    return run


AUDIT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]


def audit(rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that repair it.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles can't follow each
    other. ``audit`` holds a letter per edit: K (keep), R (the other speaker), D (delete), I (insert).
    Of equally cheap edits the first in order is taken.

    Rows are sorted over the whole table, so a conversation of any length is read by many tasks.
    Only its letters, one byte a row like the audit itself, come together.
    """
    ordered = lettered(rows, key)
    ordered = ordered.repartitionByRange("key", *ORDER).sortWithinPartitions("key", *ORDER)
    schema = ordered.select(
        "key", F.lit(0).alias("part"), F.lit(0).alias("batch"), F.col("turn").alias("first_turn"),
        F.col("turn").alias("last_turn"), F.lit(0).cast("long").alias("turns"), "symbols").schema
    stretches = stored(ordered.select("key", "turn", "symbols").mapInArrow(_stretches, schema), "conversation-stretches")
    grammar = rows.sparkSession.sparkContext.broadcast(learn(stretches))  # at most MOST_RULES rules
    fields = [c for c in stretches.columns if c != "key"]
    whole = stretches.groupBy("key").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("stretches"))
    schema = whole.select("key", *[F.lit(0).cast("long").alias(c) for c in AUDIT[:-1]],
                          F.lit("").alias(AUDIT[-1])).schema
    return stored(whole.mapInArrow(_audits(grammar), schema), "conversation-audits").withColumnRenamed("key", key)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow every conversation's audit through its rows; the audit comes before them."""
    key, edits, at, state, place = None, "", 0, START, 0
    out: list[tuple] = []

    def inserted() -> None:
        nonlocal at, state, place
        while at < len(edits) and edits[at] == "I":
            state = FOLLOWS[state]
            out.append((key, place, SPEAKER[state], ""))
            at, place = at + 1, place + 1

    for batch in batches:
        for row, plan in enumerate(batch["audit"].to_pylist()):
            if plan is not None:
                inserted()
                key, edits, at, state, place = batch["key"][row].as_py(), plan, 0, START, 0
                continue
            inserted()
            edit, at = edits[at], at + 1
            if edit == "D":
                continue
            role = batch["role"][row].as_py()
            state = SYSTEM if edit == "K" and role[0] == "s" else FOLLOWS[state]
            out.append((key, place, role if edit == "K" else SPEAKER[state], batch["text"][row].as_py()))
            place += 1
        yield _turns(out, batch.schema.field("key").type)
        out.clear()
    if edits:
        inserted()
        yield _turns(out, batch.schema.field("key").type)


def _turns(rows: list[tuple], key: pa.DataType) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [key, pa.int64(), pa.string(), pa.string()])],
                                      names=["key", "turn", "role", "text"])


def repair(rows: DataFrame, audits: DataFrame, key: str = "conv_id") -> DataFrame:
    """(key, turn, role, text): the repaired conversations, with turns numbered from 0.

    Every conversation lies whole and in order in one partition. Its texts pass through the task one
    batch at a time.
    """
    texts = _ordered(rows, key).withColumn("audit", F.lit(None).cast("string"))
    plans = audits.select(F.col(key).alias("key"), "audit")
    together = (texts.unionByName(plans, allowMissingColumns=True).repartition("key")
                .sortWithinPartitions("key", F.col("audit").isNull(), *ORDER))
    schema = texts.select("key", F.lit(0).cast("long").alias("turn"), "role", "text").schema
    return together.select("key", "role", "text", "audit").mapInArrow(_edited, schema).withColumnRenamed("key", key)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, state = None, None
    for batch in batches:
        keys, sums = [], []
        for row, turn in enumerate(batch["turn"].to_pylist()):
            line = f"{batch['role'][row].as_py()}:{batch['text'][row].as_py()}".encode()
            if turn:
                state.update(b"\n" + line)
                continue
            if state:
                keys.append(key)
                sums.append(state.hexdigest())
            key, state = batch["key"][row].as_py(), hashlib.sha256(line)
        yield pa.RecordBatch.from_arrays([pa.array(keys, batch.schema.field("key").type), pa.array(sums, pa.string())],
                                         names=["key", "sha256"])
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([key], batch.schema.field("key").type),
                                          pa.array([state.hexdigest()])], names=["key", "sha256"])


def checksums(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """(key, sha256): of every conversation's ``role:text`` lines, straight from ``repair``.

    A checksum is made from first to last byte, so each conversation's is made by one task.
    """
    rows = repaired.withColumnRenamed(key, "key")
    schema = rows.select("key", F.lit("").alias("sha256")).schema
    return rows.mapInArrow(_checksums, schema).withColumnRenamed("key", key)

"""Repair of damaged conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by one or
more exchanges of user and assistant. Turns are kept, given another role or
deleted, and missing ones are inserted; among equally cheap repairs the one
whose edits spell the least string is taken.

The search knows four states: nothing yet, or the last turn was the system's,
the user's or the assistant's. Costs from the front and from the back meet in
the middle of the conversation; the best state there splits the search in two,
so only a few cost vectors are held at a time. Long conversations are cut into
parts of bounded size. Each part is reduced to a table of costs between states,
the same search runs over these tables, and the parts are then repaired in
parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from hashlib import md5
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lookback.plans.storage import checkpointed

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
# A part of a conversation ends after so many turns or characters of text.
PART_TURNS, PART_CHARS = 1000, 2_000_000
# Characters of role and text that order the rows of one turn, before their hash.
ORDER_CHARS = 100

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
SOUND_PAIRS = ("su", "ua", "au")
# What each state still lacks at the end of a conversation.
ENDINGS = {START: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}
SOUND, TRUNCATED, UNUSABLE = "sound", "truncated", "unusable"

# Costs between all states, with the rank of each way among those that leave the
# same state, in the order of their edits: table[before][after] = (cost, rank).
Table = tuple[tuple[tuple[float, int], ...], ...]
Vector = tuple[tuple[float, int], ...]


def other_turn(state: int) -> int:
    """The state after a user or assistant turn is put where it belongs."""
    return ASSISTANT if state == USER else USER


@lru_cache(maxsize=None)
def turn_edits(initial: str, fault: str) -> tuple[tuple[tuple[float, str], ...], ...]:
    """For each state before and after a turn, the cost and the letters of the
    best edits: insertions before the turn, then the turn's own edit. More than
    two insertions only repeat a state at a higher cost."""
    best = [[(inf, "")] * len(STATES) for _ in STATES]

    def offer(before: int, after: int, cost: float, edits: str) -> None:
        best[before][after] = min(best[before][after], (cost, edits))

    late = TRUNCATED_COST if fault == TRUNCATED else 0
    for before in STATES:
        at = before
        for inserted in range(3):
            cost, edits = inserted * INSERT_COST, INSERT * inserted
            offer(before, at, cost + DELETE_COST, edits + DELETE)
            if fault != UNUSABLE:
                if (at, initial) in FOLLOWS:
                    offer(before, FOLLOWS[at, initial], cost + late, edits + KEEP)
                offer(before, other_turn(at), cost + REROLE_COST + late, edits + REROLE)
            at = other_turn(at)
    return tuple(map(tuple, best))


@lru_cache(maxsize=None)
def turn_table(initial: str, fault: str) -> Table:
    """``turn_edits`` with ranks in place of letters. No turn's letters begin
    another's, so ranks of whole repairs follow from ranks turn by turn."""
    rows = turn_edits(initial, fault)
    return tuple(tuple((cost, sorted(e for _, e in row).index(edits)) for cost, edits in row) for row in rows)


@lru_cache(maxsize=1 << 16)
def _advance(vector: Vector, table: Table) -> tuple[float, Vector]:
    """The vector after one more table, its least cost taken out."""
    ways = [
        min((cost + step[after][0], rank, step[after][1]) for (cost, rank), step in zip(vector, table)) for after in STATES
    ]
    order = sorted({way[1:] for way in ways})
    least = min(way[0] for way in ways)
    return least, tuple((way[0] - least, order.index(way[1:])) for way in ways)


@lru_cache(maxsize=1 << 16)
def _retreat(costs: tuple[float, ...], table: Table) -> tuple[float, ...]:
    """Costs up to the end from before a table, less the least of them."""
    before = [min(step[after][0] + costs[after] for after in STATES) for step in table]
    return tuple(cost - min(before) for cost in before)


def forward(tables: Sequence[Table], start: int) -> Vector:
    """Cost and rank of the best way from ``start`` to each state."""
    vector: Vector = tuple((0 if s == start else inf, 0) for s in STATES)
    total = 0
    for table in tables:
        least, vector = _advance(vector, table)
        total += least
    return tuple((cost + total, rank) for cost, rank in vector)


def crossings(tables: Sequence[Table], start: int, end: int) -> list[int]:
    """The state before each table and after the last one, on the best way from
    ``start`` to ``end``."""
    if len(tables) <= 1:
        return [start, end] if tables else [start]
    middle = len(tables) // 2
    costs = tuple(0 if s == end else inf for s in STATES)
    for table in reversed(tables[middle:]):
        costs = _retreat(costs, table)
    ahead = forward(tables[:middle], start)
    met = min(STATES, key=lambda s: (ahead[s][0] + costs[s], ahead[s][1]))
    return crossings(tables[:middle], start, met)[:-1] + crossings(tables[middle:], met, end)


def best_end(tables: Sequence[Table]) -> tuple[int, int]:
    """The least cost of a whole conversation and the state its turns end in."""
    ends = [(cost + len(ENDINGS[s]) * INSERT_COST, rank, s) for s, (cost, rank) in enumerate(forward(tables, START))]
    cost, _, state = min(ends)
    return int(cost), state


def edits_between(turns: Sequence[tuple[str, str]], start: int, end: int) -> str:
    """The edit letters for (role initial, fault) of successive turns."""
    states = crossings([turn_table(*t) for t in turns], start, end)
    return "".join(turn_edits(*t)[a][b][1] for t, a, b in zip(turns, states, states[1:]))


def apply_edits(edits: str, roles: Sequence[str], texts: Sequence[str], state: int) -> tuple[list[str], list[str]]:
    """Roles and texts after the edits, which begin in ``state``."""
    names = {USER: "user", ASSISTANT: "assistant"}
    new_roles, new_texts, at = [], [], 0
    for edit in edits:
        if edit != DELETE:
            after = FOLLOWS[state, roles[at][:1]] if edit == KEEP else other_turn(state)
            new_roles.append(roles[at] if edit == KEEP else names[after])
            new_texts.append("" if edit == INSERT else texts[at])
            state = after
        at += edit != INSERT
    return new_roles, new_texts


def fault_of(text: str) -> str:
    """What is wrong with a text by itself: blank ones are unusable."""
    end = text.rstrip(WHITE_SPACE)[-1:]
    return UNUSABLE if not end else SOUND if end in SENTENCE_ENDS else TRUNCATED


class Repaired(NamedTuple):
    """``conversations``: one row each with ``gaps`` (missing turn numbers), its
    ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal`` neighbours and
    the ``cost`` of its repair. ``parts``: ``conv_id, part, parts`` (how many the
    conversation has), the edit letters (``audit``) and the repaired ``roles`` and
    ``texts``; a conversation's parts follow each other in the order of ``part``."""

    conversations: DataFrame
    parts: DataFrame


def _mapped(df: DataFrame, rows: Callable[[Iterator[dict]], Iterator[dict]], fields: str) -> DataFrame:
    """A generator over a partition's rows, as dictionaries; ``conv_id`` and the
    given fields come out, a batch at a time."""
    schema = f"conv_id {df.schema['conv_id'].dataType.simpleString()}, {fields}"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[dict] = []
        size = 0
        for row in rows(r for batch in incoming for r in batch.to_pylist()):
            done.append(row)
            size += row.get("size", 1)
            if size >= PART_CHARS or len(done) >= 10_000:
                yield pa.RecordBatch.from_pylist(done, arrow)
                done, size = [], 0
        if done:
            yield pa.RecordBatch.from_pylist(done, arrow)

    return df.mapInArrow(batches, schema)


def _cut(turns: DataFrame, partitions: int) -> DataFrame:
    """Turns in order, cut into parts; equal ``keys`` mean equal role and text."""
    order = [
        "conv_id", "turn", F.left("role", F.lit(ORDER_CHARS)), F.left("text", F.lit(ORDER_CHARS)), F.xxhash64("role", "text")
    ]
    spread = turns.repartitionByRange(partitions, *order, F.monotonically_increasing_id())
    # Partition numbers ascend with the range, and so do the numbers of the parts.
    numbered = spread.sortWithinPartitions(*order).withColumn("part", F.monotonically_increasing_id())

    def cut(rows: Iterator[dict]) -> Iterator[dict]:
        part: dict = {}
        for row in rows:
            role, text = row["role"], row["text"]
            full = part and (len(part["roles"]) >= PART_TURNS or part["size"] >= PART_CHARS)
            if not part or full or part["conv_id"] != row["conv_id"]:
                if part:
                    yield part
                part = {"conv_id": row["conv_id"], "part": row["part"], "size": 0}
                part |= {name: [] for name in ("turns", "roles", "texts", "faults", "keys")}
            part["size"] += len(text)
            part["turns"].append(row["turn"])
            part["roles"].append(role)
            part["texts"].append(text)
            part["faults"].append(fault_of(text))
            part["keys"].append(md5(f"{len(role)}:{role}{text}".encode()).digest())
        if part:
            yield part

    return _mapped(
        numbered,
        cut,
        "part bigint, turns array<bigint>, roles array<string>, texts array<string>, faults array<string>, keys array<binary>",
    )


def _seen_before(parts: DataFrame) -> DataFrame:
    """``part, seen``: the keys of a part that an earlier part of its
    conversation has too."""
    several = parts.groupBy(F.col("conv_id").alias("conv")).agg(F.count("*").alias("n")).where("n > 1")
    of_several = parts.join(several, F.col("conv_id").eqNullSafe(F.col("conv")), "left_semi")
    keys = of_several.select("conv_id", "part", F.explode(F.array_distinct("keys")).alias("key"))
    first = keys.groupBy(F.col("conv_id").alias("conv"), F.col("key").alias("same")).agg(F.min("part").alias("first"))
    later = keys.join(first, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("key") == F.col("same"))).where("part > first")
    return later.groupBy("part").agg(F.collect_list("key").alias("seen"))


def _priced(parts: DataFrame) -> DataFrame:
    """Each part with its table of costs and what is counted in it."""
    initials = F.transform("roles", lambda role: F.left(role, F.lit(1))).alias("initials")
    narrow = parts.select("conv_id", "part", "turns", initials, "faults", "keys")

    def priced(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            seen = set(row["seen"] or ())
            faults = []
            counts = {"blank": 0, "duplicate": 0, "truncated": 0}
            for fault, key in zip(row["faults"], row["keys"]):
                kind = "blank" if fault == UNUSABLE else "duplicate" if key in seen else fault
                if kind in counts:
                    counts[kind] += 1
                seen.add(key)
                faults.append(UNUSABLE if kind == "duplicate" else fault)
            opens = row["initials"]
            tables = [turn_table(i, f) for i, f in zip(opens, faults)]
            times = {t for t in row["turns"] if t is not None}
            yield counts | {
                "conv_id": row["conv_id"],
                "part": row["part"],
                "faults": faults,
                "costs": [-1 if x == inf else int(x) for s in STATES for pair in forward(tables, s) for x in pair],
                "illegal": sum(a + b not in SOUND_PAIRS for a, b in zip(opens, opens[1:])),
                "opens": opens[0],
                "closes": opens[-1],
                "low": min(times, default=None),
                "high": max(times, default=None),
                "times": len(times),
            }

    return _mapped(
        narrow.join(_seen_before(parts), "part", "left"),
        priced,
        "part bigint, faults array<string>, costs array<bigint>, blank bigint, duplicate bigint, truncated bigint, "
        "illegal bigint, opens string, closes string, low bigint, high bigint, times bigint",
    )


def _as_table(flat: Sequence[int]) -> Table:
    pairs = [(inf if cost < 0 else cost, rank) for cost, rank in zip(flat[::2], flat[1::2])]
    return tuple(tuple(pairs[s * len(STATES) : (s + 1) * len(STATES)]) for s in STATES)


def _solved(priced: DataFrame) -> DataFrame:
    """Per conversation its counts, its cost, and the states around each part.
    A part takes about 200 bytes here, whatever its texts."""
    small = F.struct("part", *[c for c in priced.columns if c not in ("conv_id", "part", "faults")])
    grouped = priced.groupBy("conv_id").agg(F.sort_array(F.collect_list(small)).alias("parts"))

    def solved(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            parts = row["parts"]
            tables = [_as_table(p["costs"]) for p in parts]
            cost, end = best_end(tables)
            states = crossings(tables, START, end)
            timed = [p for p in parts if p["times"]]
            # A turn number that ends one part may begin the next.
            shared = sum(a["high"] == b["low"] for a, b in zip(timed, timed[1:]))
            times = sum(p["times"] for p in timed) - shared
            found = {name: sum(p[name] for p in parts) for name in ("blank", "duplicate", "truncated", "illegal")}
            found["illegal"] += sum(a["closes"] + b["opens"] not in SOUND_PAIRS for a, b in zip(parts, parts[1:]))
            endings = [""] * (len(parts) - 1) + [ENDINGS[end]]
            yield found | {
                "conv_id": row["conv_id"],
                "gaps": timed[-1]["high"] - timed[0]["low"] + 1 - times if timed else 0,
                "cost": cost,
                "ways": [
                    {"part": p["part"], "before": a, "after": b, "ending": e}
                    for p, a, b, e in zip(parts, states, states[1:], endings)
                ],
            }

    return _mapped(
        grouped,
        solved,
        "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
        "ways array<struct<part:bigint,before:int,after:int,ending:string>>",
    )


def _edited(parts: DataFrame) -> DataFrame:
    """Parts with the states around them, repaired."""

    def edited(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            turns = [(role[:1], fault) for role, fault in zip(row["roles"], row["faults"])]
            audit = edits_between(turns, row["before"], row["after"]) + row["ending"]
            roles, texts = apply_edits(audit, row["roles"], row["texts"], row["before"])
            size = sum(map(len, texts))
            yield {"conv_id": row["conv_id"], "part": row["part"], "parts": row["parts"], "audit": audit, "roles": roles, "texts": texts, "size": size}

    return _mapped(parts, edited, "part bigint, parts int, audit string, roles array<string>, texts array<string>")


def repair(spark: SparkSession, turns: DataFrame) -> Repaired:
    """Repair the conversations in ``turns`` (``conv_id, turn, role, text``).

    Turns are read in the order of ``turn``, nulls first, and rows of one turn by
    role and text. Blank turns and later copies of a turn must go; turns that do
    not end a sentence may stay at a price. Null roles and texts count as empty;
    rows with a null ``conv_id`` form one conversation; other columns are ignored;
    an empty table gives empty results."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = turns.select(
        "conv_id",
        F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    cut = checkpointed(spark, _cut(known, partitions), "conversation-parts")
    priced = checkpointed(spark, _priced(cut), "conversation-costs")
    solved = checkpointed(spark, _solved(priced), "conversation-repairs")
    ways = solved.select(F.size("ways").alias("parts"), F.inline("ways"))
    planned = priced.select("part", "faults").join(ways, "part")
    return Repaired(solved.drop("ways"), _edited(cut.drop("turns", "faults", "keys").join(planned, "part")))

"""Repair the structure of conversations at the least cost.

A sound conversation may open with a system turn; then users and assistants take turns, and an
assistant has the last word.  Each turn is kept, given another role or deleted, and empty turns
may be inserted.  Spark finds each turn's faults and reduces a conversation to one letter a turn;
a depth-first branch-and-bound search then finds its cheapest edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
#: Roles by initial; only these two are given or inserted.
ROLES = {"u": "user", "a": "assistant"}
#: What may follow: nothing yet, a system turn, a user, an assistant.  Only the first and last may end.
OPEN, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = [{"s": AFTER_SYSTEM, "u": AFTER_USER}, {"u": AFTER_USER}, {"a": AFTER_ASSISTANT}, {"u": AFTER_USER}]
SPACE = r"\x20\x09-\x0D"


def edits(turn: str, state: int) -> list[tuple[str, str, int, int]]:
    """Letter, role, cost and next state of each edit that consumes ``turn``, letters in ASCII order.

    A turn is its role's initial, in upper case where its text is cut off, or ``x`` where it
    must go.
    """
    found = [("D", "", DELETE, state)]
    if turn != "x":
        extra = TRUNCATED if turn.isupper() else 0
        if turn.lower() in NEXT[state]:
            found.append(("K", "K", KEEP + extra, NEXT[state][turn.lower()]))
        found += [("R", role.upper(), REROLE + extra, then) for role, then in NEXT[state].items() if role in ROLES]
    return found


def inserts(state: int) -> list[tuple[str, str, int, int]]:
    return [("I", role, INSERT, then) for role, then in NEXT[state].items() if role in ROLES]


def suffix_bounds(turns: str) -> list[list[int]]:
    """For each turn and state, the least cost from there on if a conversation might end anywhere."""
    bounds = [[0] * 4 for _ in range(len(turns) + 1)]
    for i in range(len(turns) - 1, -1, -1):
        cost = [min(c + bounds[i + 1][then] for _, _, c, then in edits(turns[i], state)) for state in range(4)]
        for _ in range(2):  # two inserts come back to where they began
            cost = [min([cost[state], *(c + cost[then] for _, _, c, then in inserts(state))]) for state in range(4)]
        bounds[i] = cost
    return bounds


@lru_cache(maxsize=1 << 14)
def cheapest_edits(turns: str) -> tuple[int, str, list[str]]:
    """Cost, edits' letters, and for each turn its own edit after the roles inserted before it.

    Of equally cheap edits the first in ASCII order wins.  The search visits prefixes in that
    order, so a prefix that comes later to the same turn and state must be cheaper to go on.
    """
    bounds = suffix_bounds(turns)
    # Wherever the relaxed conversation ends, a user and an assistant more close it.
    limit, best = bounds[0][OPEN] + 2 * INSERT, None
    table = [[limit + 1] * 4 for _ in range(len(turns) + 1)]
    path: list[tuple[str, str]] = []
    stack = [(0, OPEN, 0, 0, ("", ""))]
    while stack:
        i, state, cost, depth, edit = stack.pop()
        if cost >= table[i][state] or cost + bounds[i][state] > limit:
            continue
        table[i][state] = cost
        path[depth:] = [edit]
        if i == len(turns) and state in (OPEN, AFTER_ASSISTANT):
            best, limit = (cost, path[1:]), cost - 1
            continue
        own = edits(turns[i], state) if i < len(turns) else []
        for letter, role, c, then in sorted(own + inserts(state), key=lambda e: e[0], reverse=True):
            stack.append((i + (letter != "I"), then, cost + c, depth + 1, (letter, role)))
    cost, path = best
    done, now = [], ""
    for letter, role in path:
        now += role
        if letter != "I":
            done.append(now)
            now = ""
    if now:
        done[-1] += now
    return cost, "".join(letter for letter, _ in path), done


def _joined(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join by ``conv_id``, where null is an id like any other."""
    right = right.withColumnRenamed("conv_id", "_id")
    return left.join(right, F.col("conv_id").eqNullSafe(F.col("_id")), how).drop("_id")


def _is_finished(text: Column) -> Column:
    return text.rlike(rf"[.!?][{SPACE}]*\z")


def judged_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with each turn's ``position`` from 1, its first ``fault``, whether its
    role may follow the one before it (``fits``), and whether its number is ``new``."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    initial = F.substring("role", 1, 1)
    rows = rows.select("*", F.row_number().over(order).alias("position"), F.lag(initial).over(order).alias("_before"),
                       F.lag("turn").over(order).alias("_last"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("position")) > 1
    return rows.select(
        "conv_id", "turn", "role", "text", "position",
        F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank").when(seen, "duplicate").when(~_is_finished(F.col("text")), "truncated").alias("fault"),
        ((F.col("position") == 1) | F.concat("_before", initial).isin("su", "ua", "au")).alias("fits"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("_last"))).alias("new"))


def repair_plans(judged: DataFrame) -> DataFrame:
    """Per conversation: counts of its faults, the cheapest edits, and ``steps`` with the edits of each turn."""
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    count = lambda condition: F.count_if(condition).alias
    found = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new"), F.lit(0)).alias("gaps"),
        *(count(F.col("fault") == name)(name) for name in ("blank", "duplicate", "truncated")), count(~F.col("fits"))("illegal"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("position", letter.alias("letter")))), lambda x: x["letter"]), "").alias("turns"))

    @F.pandas_udf("cost long, audit string, steps array<string>")
    def plan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([cheapest_edits(t) for t in batch], columns=["cost", "audit", "steps"])

    return found.select("*", plan("turns").alias("_plan")).select(*found.columns[:-1], "_plan.*")


def repaired_turns(judged: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, place, role, text`` of the repaired conversations; inserted turns have no text."""
    both = _joined(judged, plans.select("conv_id", "steps"), "inner")
    step = both.select("conv_id", "position", "role", "text",
                       F.posexplode(F.split(F.get("steps", F.col("position") - 1), "")).alias("_k", "_step")).filter("_step NOT IN ('', 'D')")
    kept = F.col("_step") == F.upper("_step")
    given = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    return step.select("conv_id", F.struct("position", "_k").alias("place"),
                       F.when(F.col("_step") == "K", F.col("role")).otherwise(given[F.lower("_step")]).alias("role"),
                       F.when(kept, F.col("text")).otherwise("").alias("text"))


def repaired_conversations(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Per conversation of ``ids`` (conv_id): its faults, the cheapest repair, and a digest of the result.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns are taken in
    order of their number, those without one first, equal ones by role and text.  A turn's first
    fault counts: blank, duplicate (role and text came before) or truncated (no full stop,
    exclamation or question mark at its end).  Null roles and texts read as empty.  ``gaps`` counts
    missing numbers, ``illegal`` turns that may not follow the one before.  A conversation without
    turns has zeros and an empty ``audit``.  Conversations whose id is null are one conversation.
    """
    judged = judged_turns(turns)
    plans = repair_plans(judged)
    line = F.struct("place", F.concat_ws(":", "role", "text").alias("line"))
    texts = repaired_turns(judged, plans).groupBy("conv_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(line)), lambda x: x["line"]), "\n").alias("text"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = _joined(_joined(ids.select("conv_id").distinct(), plans.drop("steps"), "left"), texts, "left")
    return found.select("conv_id", *(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts),
                        F.coalesce("audit", F.lit("")).alias("audit"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("repaired_sha256"))

"""Repairs against a search over all edits; all conversations are made up for the tests."""

import hashlib
import random
import re

import pytest

from pulseboard.llm.conversations import cheapest_edits, repaired_conversations

SCHEMA = "conv_id long, turn int, role string, text string, position string, audit int"
BLANKS = " \t\n\v\f\r"


def cheapest(turns):
    """Least (cost, letters, lines) of ``turns`` (role, text, fault) by going through every edit from the end."""
    best = {(len(turns), ""): (0, "", ()), (len(turns), "a"): (0, "", ())}
    for i in range(len(turns), -1, -1):
        for _ in range(6):
            for state in ("", "s", "u", "a"):
                found = [best[i, state]] if (i, state) in best else []
                after = "a" if state == "u" else "u"
                ways = [("I", 3, i, after, {"u": "user:", "a": "assistant:"}[after])]
                if i < len(turns):
                    role, text, fault = turns[i]
                    ways.append(("D", 4, i + 1, state, None))
                    if fault not in ("blank", "duplicate"):
                        extra = 3 if fault else 0
                        if role[:1] == after or role[:1] == "s" and not state:
                            ways.append(("K", extra, i + 1, role[0], f"{role}:{text}"))
                        ways.append(("R", 3 + extra, i + 1, after, {"u": "user:", "a": "assistant:"}[after] + text))
                for letter, cost, j, then, line in ways:
                    if (j, then) in best:
                        c, letters, lines = best[j, then]
                        found.append((cost + c, letter + letters, lines if line is None else (line, *lines)))
                if found:
                    best[i, state] = min(found)
    return best[0, ""]


def report(rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    turns, seen = [], set()
    for _, role, text in rows:
        words = text.strip(BLANKS)
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {t for t, *_ in rows if t is not None}
    initials = [r[:1] for r, *_ in turns]
    cost, audit, lines = cheapest(turns)
    assert re.fullmatch("(s?(ua)+)?", "".join(x[0] for x in lines))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(sum(f == name for *_, f in turns) for name in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_odd_conversations(spark):
    rng = random.Random(4)
    rows = [(None, 1, "user", "Hi."), (None, 2, "assistant", "Yes!"), (-1, None, None, None), (-2, 3, "tool", "ok")]
    for conv in range(300):
        for turn in range(rng.randrange(1, 9)):
            text = rng.choice(["Hi.", "What is it?", "cut off", "", " \n", "Fine!\n ", "a. ", "Hi.", "So. " * 900])
            rows.append((conv, rng.choice([turn, turn, turn + 3, None]), rng.choice(["system", "user", "user", "assistant", "tool", None, "Assistant"]), text))
    df = spark.createDataFrame([(*r, "clash", 0) for r in rows], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in {r[0] for r in rows} | {999}], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repaired_conversations(df, ids).collect()}
    want = {c: report([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == want
    assert repaired_conversations(df.limit(0), ids.limit(0)).count() == 0


@pytest.mark.parametrize("turns,cost,audit", [("ua", 0, "KK"), ("u", 3, "KI"), ("aa", 3, "RK"), ("sua", 0, "KKK"), ("x", 4, "D"), ("s", 4, "D")])
def test_known_repairs(turns, cost, audit):
    assert cheapest_edits(turns)[:2] == (cost, audit)


def test_long_conversation():
    rng = random.Random(6)
    turns = "".join(rng.choice("suaoUAxuauaua") for _ in range(20_000))
    cost, audit, steps = cheapest_edits(turns)
    assert len(steps) == len(turns) and sum({"D": 4, "I": 3, "R": 3, "K": 0}[letter] for letter in audit) <= cost

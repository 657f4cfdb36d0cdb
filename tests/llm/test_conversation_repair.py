"""Repaired conversations against all edits tried one by one."""

import hashlib
import itertools
import random
import re

from trackfold.llm.conversation_repair import repaired_turns, repairs

SCHEMA = "conv_id bigint, turn int, role string, text string, audit string"


def in_turn_order(rows):
    filled = [(t, r if r is not None else " ", x if x is not None else " ") for _, t, r, x, *_ in rows]
    return sorted(filled, key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))


def brute_force(rows):
    """Faults, then cost, initials and turns of the cheapest of all edits."""
    rows, seen, faults, choices = in_turn_order(rows), set(), [], []
    for _, role, text in rows:
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[0] not in ".!?" else None)
        seen.add((role, text))
        extra = 3 * (faults[-1] == "truncated")
        keep = [(extra, "K", [(role, text)]), *((3 + extra, "R", [(r, text)]) for r in ("user", "assistant"))]
        choices.append([(4, "D", []), *(keep if faults[-1] in (None, "truncated") else [])])
    added = [(3 * len(r), "I" * len(r), [(x, "") for x in r]) for r in ((), ("user",), ("assistant",), ("user", "assistant"))]
    best = None
    for steps in itertools.product(added, *(c for choice in choices for c in (choice, added))):
        turns = [t for s in steps for t in s[2]]
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in turns)):
            found = sum(s[0] for s in steps), "".join(s[1] for s in steps), turns
            best = found if best is None or found[:2] < best[:2] else best
    turns = [t for t, *_ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in best[2]).encode()).hexdigest()
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, best[0], best[1], digest), best[2]


def conversations():
    """Made-up conversations with faults of every kind."""
    rng = random.Random(6)
    rows = []
    for conv_id in range(250):
        for _ in range(rng.randrange(1, 4)):
            role = rng.choice(["user", "user", "assistant", "assistant", "system", "tool", None, ""])
            rows.append((conv_id, rng.choice([None, *range(6)]), role, rng.choice([None, "", " \n", "Yes.", "No!", "One. \t", "é", "Cut off"]), "x"))
    return rows


def test_repairs_are_the_cheapest(spark):
    rows = conversations()
    expected = {c: brute_force(list(own)) for c, own in itertools.groupby(rows, key=lambda r: r[0])}
    turns = spark.createDataFrame(rows, SCHEMA)
    assert {r.conv_id: tuple(r)[1:] for r in repairs(turns).collect()} == {c: e[0] for c, e in expected.items()}
    got = {}
    for r in repaired_turns(turns).orderBy("conv_id", "place").collect():
        got.setdefault(r.conv_id, []).append((r.role, r.text))
    assert got == {c: e[1] for c, e in expected.items() if e[1]}


def plain_search(rows):
    """Cheapest edits by comparing whole strings of them, for conversations too long to try all."""
    follow = {"": "u", "s": "u", "u": "a", "a": "u"}
    best, seen = {"": (0, "")}, set()
    for _, role, text in in_turn_order(rows):
        end = text.strip(" \t\n\v\f\r")[-1:]
        forced, extra = not end or (role, text) in seen, 3 * (end not in ".!?")
        seen.add((role, text))
        new = {}
        for last, (cost, edits) in best.items():
            options = [(last, cost + 4, edits + "D")]
            for n in range(0 if not forced else 3, 3):
                if role[:1] == follow[last] or role[:1] == "s" and last == "" and not n:
                    options.append((role[:1], cost + 3 * n + extra, edits + "I" * n + "K"))
                options.append((follow[last], cost + 3 * n + 3 + extra, edits + "I" * n + "R"))
                last = follow[last]
            for after, *found in options:
                new[after] = min(new.get(after, tuple(found)), tuple(found))
        best = new
    ends = [best[""], *((best[x][0] + 3 * n, best[x][1] + "I" * n) for x, n in (("a", 0), ("u", 1), ("s", 2)) if x in best)]
    return min(ends)


def test_long_conversations(spark):
    """Made-up long conversations: sound, alternating, one-sided, repeated, and such whose edits stay open to the end."""
    rng = random.Random(7)
    roles = {0: ["user", "assistant"], 1: ["user"], 2: ["tool"], 3: ["assistant", "system"], 4: ["user", "assistant", "system", "tool"]}
    rows = [(c, i, rng.choice(r) if c else r[i % 2], f"Turn {i if c != 3 else i % 7}{rng.choice(['.', '!', '']) if c else '.'}", "") for c, r in roles.items() for i in range(1500)]
    got = {r.conv_id: (r.cost, r.audit) for r in repairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {c: plain_search([r for r in rows if r[0] == c]) for c in roles}


def test_conversations_without_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.", ""), (1, 1, "assistant", "Hi.", ""), (None, 0, "user", "Hi.", "")], SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (2,)], "conv_id bigint")
    empty = hashlib.sha256().hexdigest()
    got = {r.conv_id: (r.cost, r.audit, r.repaired_sha256 == empty) for r in repairs(turns, ids).collect()}
    assert got == {1: (0, "KK", False), 2: (0, "", True), None: (3, "KI", False)}
    assert repairs(turns.limit(0)).count() == repaired_turns(turns.limit(0)).count() == 0

"""Conversation repair against trying every edit, over made-up chat turns."""

import hashlib
import itertools
import random
import re

from clickcredit.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def faults_of(rows):
    seen, out = set(), []
    for _, role, text in rows:
        last = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        out.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(rows):
    """Cost, audit and repaired turns, from all edits with up to two insertions between turns."""
    faults, best = faults_of(rows), None
    gaps = [(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")]
    edits = [["D"] if f in ("blank", "duplicate") else ["D", "K", "user", "assistant"] for f in faults]
    for chosen in itertools.product(*edits):
        for inserted in itertools.product(gaps, repeat=len(rows) + 1):
            cost, audit, out = 0, "", []
            for i in range(len(rows) + 1):
                cost, audit = cost + 3 * len(inserted[i]), audit + "I" * len(inserted[i])
                out += [(role, "") for role in inserted[i]]
                if i < len(rows):
                    edit = chosen[i]
                    audit += edit if edit in "DK" else "R"
                    cost += 4 if edit == "D" else (edit != "K") * 3 + (faults[i] == "truncated") * 3
                    if edit != "D":
                        out.append((rows[i][1] if edit == "K" else edit, rows[i][2]))
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in out)) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, out
    return best


def some_turns(seed, n):
    rng = random.Random(seed)
    turn = lambda: rng.choice([None, 0, 1, 1, 2, 3, 5])
    return [(c, turn(), rng.choice(["system", "user", "user", "assistant", "assistant", None, "tool"]), rng.choice(["Yes.", "Why?", "cut", " \n", "", None, "Oh! "])) for c in range(n) for _ in range(rng.randrange(1, 4))]


def test_repairs_equal_trying_every_edit(frame):
    turns = some_turns(6, 60)
    by_conv = {}
    for conv, turn, role, text in turns:
        by_conv.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    # The smallest segments, so that backpointers go back over several rows.
    plan = conversations.repair_plan(frame(turns, SCHEMA), segment_turns=1)
    out = {r["conv_id"]: r for r in plan.collect()}
    repaired = {}
    for r in conversations.repaired_turns(frame(turns, SCHEMA), plan).orderBy("conv_id", "place").collect():
        repaired.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert set(out) == set(by_conv)
    for conv, rows in by_conv.items():
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        cost, audit, want = cheapest(rows)
        faults, numbers, roles = faults_of(rows), [r[0] for r in rows if r[0] is not None], [r[1][:1] for r in rows]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        digest = hashlib.sha256("\n".join(f"{a}:{b}" for a, b in want).encode()).hexdigest()
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        r = out[conv]
        assert tuple(r)[1:] == (gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, cost, audit, digest), (conv, rows)
        assert repaired.get(conv, []) == want


def test_a_long_conversation_comes_in_segments(frame):
    turns = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(5000)]
    (row,) = conversations.repair_plan(frame(turns, SCHEMA), segment_turns=64).collect()
    assert (row["audit"], row["cost"]) == ("K" * 5000, 0)


def test_conversations_without_turns_are_reported(frame):
    ids = frame([(7,), (8,), (8,), (None,)], "conv_id long")
    out = {r["conv_id"]: tuple(r)[1:] for r in conversations.repair_plan(frame([(8, 0, "user", "Hi.")], SCHEMA), ids).collect()}
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert out[7] == out[None] == empty and out[8][6] == "KI" and len(out) == 3
    assert conversations.repair_plan(frame([], SCHEMA)).count() == 0

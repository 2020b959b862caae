"""Conversation repair against a search through all edits; the turns are made up for the test."""

import hashlib
import random
from itertools import product

from estate_analytics.llm.conversation_repair import Edits, audit_conversations, repair_conversations


def brute_force(turns):
    """(cost, edits, lines) of the cheapest repair, trying every edit of every turn with up to two inserted turns between."""
    seen, faults = set(), []
    for role, text in turns:
        end = text.rstrip(" \t\n\r\x0b\x0c")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    best = None
    for choice in product("KRD", repeat=len(turns)):
        if any(c != "D" and f in ("blank", "duplicate") for c, f in zip(choice, faults)):
            continue
        for more in product((0, 1, 2), repeat=len(turns) + 1):
            edits = "".join("I" * n + c for n, c in zip(more, (*choice, "")))
            cost = sum({"K": 0, "R": 3, "D": 4, "I": 3}[c] for c in edits) + 3 * sum(c != "D" and f == "truncated" for c, f in zip(choice, faults))
            if best and (cost, edits) >= best[:2]:
                continue
            lines, row, sound = [], iter(turns), True
            for edit in edits:
                role, text = ("", "") if edit == "I" else next(row)
                if edit == "D":
                    continue
                wanted = "u" if not lines or lines[-1][0][0] in "sa" else "a"
                if edit == "K":
                    sound = sound and (role[:1] == wanted or not lines and role[:1] == "s")
                    lines.append((role or "?", text))
                else:
                    lines.append(({"u": "user", "a": "assistant"}[wanted], text))
            if sound and (not lines or lines[-1][0][0] == "a"):
                best = cost, edits, lines
    return best


def test_repairs_match_a_full_search(spark):
    rng = random.Random(12)
    roles, texts = ["user", "assistant", "system", "user", "assistant", "tool", None], ["Yes.", "No!", "cut off", " \n", "Why?  ", None, "Well."]
    conversations = {c: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 4))] for c in range(250)}
    conversations[900] = [("user", "Hi."), ("assistant", "Hello."), ("user", "x" * 100_000 + "."), ("assistant", "Done.")]
    rows = [(c, k, role, text, 1) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part int")
    audits = audit_conversations(table)
    repaired = {}
    for r in repair_conversations(table, audits).collect():
        repaired.setdefault(r.conv_id, []).append((r.position, r.role, r.text))
    got = audits.collect()
    assert len(got) == len(conversations)
    for r in got:
        cost, edits, lines = brute_force([(role or "", text or "") for role, text in conversations[r.conv_id]])
        assert (r.cost, r.audit) == (cost, edits), r.conv_id
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in lines).encode()).hexdigest()
        assert [t[1:] for t in sorted(repaired.get(r.conv_id, []))] == lines


def test_counts_of_faults(spark):
    rows = [(1, None, "user", "Hi."), (1, 3, "user", "Hi."), (1, 3, "user", "Hi."), (1, 7, "assistant", "I was"), (1, 6, "system", ""), (2, None, "user", "Hi.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: tuple(r)[1:8] for r in audit_conversations(table).collect()}
    assert got == {1: (2, 1, 2, 1, 4, 15, "KDDDK"), 2: (0, 0, 0, 0, 0, 3, "KI")}
    assert audit_conversations(table.limit(0)).count() == 0


def test_edit_strings_compare_like_text_even_when_hashes_collide(monkeypatch):
    """A tiny modulus makes nearly every hash collide."""
    monkeypatch.setattr("estate_analytics.llm.conversation_repair._MODULUS", 2003)
    rng, edits, made = random.Random(2), Edits(), {"": 0}
    for _ in range(600):
        before = rng.choice(list(made))
        letter = rng.choice("DIKR")
        assert edits.add(made[before], letter) == made.setdefault(before + letter, edits.add(made[before], letter))
    for _ in range(3000):
        a, b = rng.choice(list(made)), rng.choice(list(made))
        assert a == b or edits.before(made[a], made[b]) == (a < b)
        assert edits.text(made[a]) == a

"""Operators on conversations against brute force. All turns are made up for these tests."""

import hashlib
import itertools
import random
import re

import pytest

from weekcast.llm import conversation_repair, conversation_tree

TURNS = "conv_id long, turn long, role string, text string, part int, owner string"  # the last two clash with names in the operators
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_turns(seed: int, conversations: int) -> list[tuple]:
    draw = random.Random(seed)
    said = ["Hi.", "Yes!", "And then", "", " \n", "Why? ", "É bon.\x0b", None]
    rows = []
    for conv in range(conversations):
        for turn in range(draw.choice([1, 2, 2, 3, 4, 6])):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = draw.choice(said)
            at = None if draw.random() < 0.05 else turn + draw.choice([0, 0, 0, 2])
            rows += [(conv, at, role, text, 1, "x")] * draw.choice([1, 1, 1, 2])
    return rows


# -- the tree of shared beginnings -------------------------------------------


def tree_by_brute_force(rows, more=()):
    told = {c: [] for c in more}
    for conv, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0], r[1])):
        told.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    for conv, turns in told.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(WORD.findall(n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(told[c]) == len(node))
        out.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


@pytest.mark.parametrize("part_turns", [5, 1_000_000])
def test_tree_equals_brute_force(spark, monkeypatch, part_turns):
    monkeypatch.setattr(conversation_tree, "PART_TURNS", part_turns)
    draw = random.Random(part_turns)
    rows = []
    for conv in range(120):
        # Few different turns, so that beginnings are shared; many conversations are equal.
        turns = [("user", draw.choice(["a b", "c"])) for _ in range(draw.choice([1, 2, 3, 5]))] if conv % 3 else [("user", "a b")] * 2
        rows += [(conv, turn, role, text, 1, "x") for turn, (role, text) in enumerate(turns)]
    rows += [(200, 0, None, None, 1, "x"), (201, 0, "", "", 1, "x")]
    found = conversation_tree.prefix_tree(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(300,), (None,), (5,)], "conv_id long"))
    result = [tuple(r) for r in found.collect()]
    assert len(result) == len(set(result)) and set(result) == tree_by_brute_force(rows, more=[300])


def test_tree_of_odd_rows(spark):
    rows = [(1, None, "user", "first", 1, "x"), (1, 0, "user", "second", 1, "x"), (1, 0, "user", "second", 1, "x"), (None, 0, "user", "lost", 1, "x")]
    nodes = {r.depth: r for r in conversation_tree.prefix_tree(spark.createDataFrame(rows, TURNS)).collect()}
    assert sorted(nodes) == [0, 1, 2, 3] and nodes[0].parent_conv_id is None and nodes[3].saved_tokens == 0
    assert conversation_tree.prefix_tree(spark.createDataFrame([], TURNS)).collect() == []


# -- repair -------------------------------------------------------------------


def cheapest_edits(rows):
    """(cost, audit, repaired turns) by trying all edits of all turns, at most three insertions in all."""
    best = None
    options = [
        [("D", 2, None)]
        + ([] if fault in ("blank", "duplicate") else [
            ("K", 5 * (fault == "truncated"), (role, text)),
            ("R", 1 + 5 * (fault == "truncated"), ("user", text)),
            ("R", 1 + 5 * (fault == "truncated"), ("assistant", text)),
        ])
        for role, text, fault in rows
    ]
    for edits in itertools.product(*options):
        audits = [("".join(e[0] for e in edits), sum(e[1] for e in edits), [e[2] for e in edits])]
        for n in (1, 2):
            for places in itertools.combinations_with_replacement(range(len(edits) + 1), n):
                for roles in itertools.product(["user", "assistant"], repeat=n):
                    letters, turns = [e[0] for e in edits], [e[2] for e in edits]
                    for place, role in reversed(list(zip(places, roles))):
                        letters.insert(place, "I")
                        turns.insert(place, (role, ""))
                    audits.append(("".join(letters), sum(e[1] for e in edits) + 5 * n, turns))
        for audit, cost, turns in audits:
            turns = [t for t in turns if t]
            if re.fullmatch("(s?(ua)+)?", "".join(t[0][:1] or "-" for t in turns)) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, turns
    return best


def report_by_brute_force(rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, judged = set(), []
    for _, role, text in rows:
        said = text.rstrip("\x20\x09\x0a\x0b\x0c\x0d")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        judged.append((role, text, fault))
    turns = [t for t, _, _ in rows if t is not None]
    faults = [f for _, _, f in judged]
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(judged, judged[1:])]
    cost, audit, repaired = cheapest_edits(judged)
    text = "\n".join(f"{role}:{text}" for role, text in repaired)
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256(text.encode()).hexdigest(),
    )


def test_repair_equals_brute_force(spark):
    rows = made_up_turns(3, 150)
    turns = spark.createDataFrame(rows, TURNS).repartition(3)
    by_conv = {}
    for conv, turn, role, text, *_ in rows:
        by_conv.setdefault(conv, []).append((turn, role, text))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)  # conversations span batches
    try:
        found = {r[0]: tuple(r)[1:] for r in conversation_repair.repair_reports(turns).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert set(found) == set(by_conv)
    for conv, own in by_conv.items():
        if len(own) <= 7:  # more take too long by brute force
            assert found[conv] == report_by_brute_force(own), own


def test_long_conversation_goes_to_disk(monkeypatch):
    """The edits of a conversation of several blocks equal those of one held in memory."""
    import pandas as pd

    n = 5_000
    batch = pd.DataFrame({
        "conv_id": [7] * n, "turn": range(n), "no_turn": [False] * n, "role": [("user", "assistant")[i * i % 3 % 2] for i in range(n)],
        "text": [f"{i}." for i in range(n)], "fault": [""] * n,
    })
    parts = [batch[i : i + 700] for i in range(0, n, 700)]
    whole = pd.concat(conversation_repair._repair(iter(parts)))
    monkeypatch.setattr(conversation_repair, "HELD_TURNS", 1_000)
    spilled = pd.concat(conversation_repair._repair(iter(parts)))
    assert len(whole) >= n and whole.reset_index(drop=True).equals(spilled.reset_index(drop=True))


def test_repair_of_odd_rows(spark):
    empty = spark.createDataFrame([], TURNS)
    assert conversation_repair.repaired_turns(empty).collect() == []
    assert conversation_repair.repair_reports(empty).collect() == []
    ids = spark.createDataFrame([(4,), (4,), (None,)], "conv_id long")
    (row,) = conversation_repair.with_all_conversations(conversation_repair.repair_reports(empty), ids).collect()
    assert tuple(row) == (4, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    rows = [(2**60 + 1, 2**60, "user", "Hello.", 1, "x"), (2**60 + 1, 2**60 + 1, "tool", "Bye.", 1, "x")]
    turns = conversation_repair.repaired_turns(spark.createDataFrame(rows, TURNS)).collect()
    assert [(r.turn, r.edit, r.role) for r in turns] == [(2**60, "keep", "user"), (2**60 + 1, "rerole", "assistant")]

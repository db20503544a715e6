"""Conversation repair against a search over all edits. All conversations here are made up for the test."""

import hashlib
import heapq
import random
import re

from tracelens.llm.conversation_repair import repair_report, repair_turns

COLUMNS = "conv_id long, turn int, role string, text string, fault string, edit int"


def _cheapest(rows):
    """``(cost, audit, lines)`` by trying all edits, cheapest first and then in ASCII order."""
    queue, seen = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, roles, lines = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch(r"(s?(ua)+)?", roles):
            return cost, audit, lines
        if (at, roles[-1:]) in seen:
            continue
        seen.add((at, roles[-1:]))

        def go(edit, price, at, role=None, text=""):
            new = roles + (role or "")[:1]
            if role is None or re.fullmatch(r"s?(ua)*u?", new):
                heapq.heappush(queue, (cost + price, audit + edit, at, new, lines if role is None else (*lines, f"{role}:{text}")))

        for role in ("user", "assistant"):
            go("I", 5, at, role)
        if at < len(rows):
            fault, role, text = rows[at]
            go("D", 2, at + 1)
            if fault not in ("blank", "duplicate"):
                late = 5 * (fault == "truncated")
                if role[:1] in ("s", "u", "a"):
                    go("K", late, at + 1, role, text)
                for new in ("user", "assistant"):
                    go("R", 1 + late, at + 1, new, text)
    raise AssertionError


def _expected(turns):
    conversations = {}
    for conv_id, turn, role, text, *_ in turns:
        conversations.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv_id, rows in conversations.items():
        seen, faults, judged = set(), {"blank": 0, "duplicate": 0, "truncated": 0}, []
        for _, _, role, text in sorted(rows):
            told = text.strip(" \t\n\x0b\x0c\r")
            fault = "blank" if not told else "duplicate" if (role, text) in seen else "truncated" if told[-1] not in ".!?" else None
            seen.add((role, text))
            judged.append((fault, role, text))
            if fault:
                faults[fault] += 1
        numbers = [turn for known, turn, _, _ in rows if known]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
        cost, audit, lines = _cheapest(judged)
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        out[conv_id] = (gaps, *faults.values(), illegal, cost, audit, digest)
    return out


def _found(df):
    rows = [tuple(r) for r in df.collect()]
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r[1:] for r in rows}


def _turns():
    chance = random.Random(4)
    texts = ["Yes.", "No!", "cut off", "Why? ", " ", "", None, "…\xa0", "End.\n\t"]
    turns = []
    for conv_id in range(400):
        for turn in range(chance.randrange(1, 12)):
            role = ("user", "assistant")[turn % 2] if chance.random() < 0.6 else chance.choice(["system", "user", "assistant", "tool", None])
            text = f"Turn {turn}." if chance.random() < 0.6 else chance.choice(texts)
            turns.append((conv_id, None if chance.random() < 0.05 else turn + 3 * chance.randrange(2), role, text))
    turns += [(None, 0, "user", "Hi."), (None, 1, "assistant", "Hello."), turns[0], turns[5]]
    return [(*t, "clash", 1) for t in turns]


def test_equals_search_over_all_edits(spark):
    turns = _turns()
    assert _found(repair_report(spark.createDataFrame(turns, COLUMNS).repartition(4))) == _expected(turns)


def test_conversation_longer_than_a_batch(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", "", 0) for i in range(25_000)]
    rows[12_000] = (1, 12_000, "user", "Turn 0.", "", 0)
    report = _found(repair_report(spark.createDataFrame(rows, COLUMNS)))[1]
    assert report[:5] == (0, 0, 1, 0, 0) and report[5] == 4 and len(report[6]) == 25_000


def test_conversations_without_turns_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.", "", 0)], COLUMNS)
    ids = spark.createDataFrame([(1,), (2,), (2,), (None,)], "conv_id long")
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    found = _found(repair_report(turns, ids))
    assert found == {1: (0, 0, 0, 0, 0, 2, "D", nothing[-1]), 2: nothing, None: nothing}
    assert repair_report(turns.limit(0)).count() == 0


def test_repaired_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.", "", 0), (1, 1, "user", "Hello.", "", 0), (1, 3, "assistant", "", "", 0)], COLUMNS)
    got = [tuple(r)[1:] for r in repair_turns(turns).collect()]
    assert got == [(0, None, "user", "K", "user", "Hi."), (1, None, "user", "R", "assistant", "Hello."), (3, "blank", "assistant", "D", None, "")]

"""Conversation repair against an exhaustive search. All chat turns here are made up for the tests."""

import hashlib
import heapq
import itertools
import random
import re

from cadence.llm.conversations import Message, repair, repair_report, repaired_messages

FAULTS = {None: "", "blank": "b", "duplicate": "d", "truncated": "t"}


def cheapest(messages):
    """Dijkstra's search over whole edit strings, cheapest first and then in alphabetical order."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(messages) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if not re.fullmatch("s?(ua)*u?", roles) or cost > 40:
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 5, edits + "I", at, roles + role))
        if at < len(messages):
            message = messages[at]
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, roles))
            if message.fault not in ("blank", "duplicate"):
                more = 5 if message.fault == "truncated" else 0
                heapq.heappush(heap, (cost + more, edits + "K", at + 1, roles + message.role[:1]))
                for role in "ua":
                    heapq.heappush(heap, (cost + more + 1, edits + "R", at + 1, roles + role))


def test_cheapest_and_alphabetically_first_edits():
    rng = random.Random(5)
    for length in [0, 1, 2, 3, 4, 5, 6, 7] * 12:
        roles = rng.choices(["user", "assistant", "system", "tool"], [6, 6, 2, 1], k=length)
        faults = rng.choices(list(FAULTS), [8, 1, 1, 2], k=length)
        messages = [Message(1, i, r, f"text {i}", f) for i, (r, f) in enumerate(zip(roles, faults))]
        want = cheapest(messages)
        for block in (1, 2, 3, 32):
            edits = list(repair(messages, block))
            assert (sum(e.cost for e in edits), "".join(e.edit for e in edits)) == want, (messages, block)


def test_long_conversation_is_repaired_as_a_stream():
    roles = itertools.cycle(["user", "assistant"])
    messages = (Message(1, i, next(roles), "Yes.", None) for i in range(20_001))
    edits = "".join(e.edit for e in repair(messages))
    assert edits == "D" + "K" * 20_000 or edits == "K" * 20_000 + "D"


ROWS = [
    (1, 0, "system", "Be kind."),
    (1, 1, "user", "How are you?"),
    (1, 3, "assistant", "Fine, thank"),
    (1, 4, "assistant", "Fine, thanks!"),
    (2, None, "user", None),
    (2, 5, "user", "Hello!"),
    (2, 5, "user", "Hello!"),
    (2, 9, None, "Hello to you."),
    (None, 1, "user", " \t"),
]


def test_report_and_messages_agree(spark):
    columns = "conv_id long, turn int, role string, text string, audit string"
    rows = spark.createDataFrame([(*row, "mine") for row in ROWS], columns)
    report = {r.conv_id: r for r in repair_report(rows).collect()}
    assert [tuple(report[c])[1:8] for c in (1, 2, None)] == [
        (1, 0, 0, 1, 1, 2, "KKDK"),
        (3, 1, 1, 0, 3, 5, "DKDR"),
        (0, 1, 0, 0, 0, 2, "D"),
    ]
    texts = {1: [], 2: [], None: []}
    for m in sorted(repaired_messages(rows).collect(), key=lambda m: (m.conv_id, m.position)):
        assert m.position == len(texts[m.conv_id])
        texts[m.conv_id].append(f"{m.role}:{m.text}")
    assert texts[2] == ["user:Hello!", "assistant:Hello to you."]
    for conv_id, said in texts.items():
        assert report[conv_id].repaired_sha256 == hashlib.sha256("\n".join(said).encode()).hexdigest()
    assert repair_report(rows.limit(0)).count() == repaired_messages(rows.limit(0)).count() == 0

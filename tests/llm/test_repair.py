"""Conversation repair against Dijkstra's algorithm, on made-up turns."""

import heapq
import random
import re

from meterpulse.llm import repair

SCHEMA = "conv_id long, turn int, role string, text string, key string"


def dijkstra(turns):
    heap, done = [(0, "", 0, repair.START)], set()
    while True:
        cost, edits, i, state = heapq.heappop(heap)
        if i == len(turns) and state in (repair.START, repair.ASSISTANT):
            return cost, edits
        if (i, state) in done:
            continue
        done.add((i, state))
        follow = repair.NEXT[state, repair.NEEDED[state][0]]
        heapq.heappush(heap, (cost + 3, edits + "I", i, follow))
        if i < len(turns):
            letter, fault = turns[i]
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, state))
            if fault != "must go":
                extra = 3 if fault else 0
                heapq.heappush(heap, (cost + 3 + extra, edits + "R", i + 1, follow))
                if (state, letter) in repair.NEXT:
                    heapq.heappush(heap, (cost + extra, edits + "K", i + 1, repair.NEXT[state, letter]))


def test_edits_are_the_cheapest_and_least():
    rng = random.Random(2)
    for _ in range(400):
        turns = tuple((rng.choice("suauat"), rng.choice(["", "", "", "must go", "unfinished"]))
                      for _ in range(rng.choice([0, 1, 2, 3, 5, 8, 31, 32, 33, 70])))
        assert repair.cheapest_edits(turns) == dijkstra(turns)


def test_repaired_conversations_are_sound(spark):
    # Made-up turns with every kind of fault, odd turn numbers and nulls.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."),
            (2, 0, "user", "Hi."), (2, 1, "user", "Hi."), (2, 5, "assistant", "Cut off"), (2, None, "system", "Rules."),
            (3, 0, "assistant", " \n"), (4, 0, None, None), (None, 1, "tool", "Out."), (None, 1, "user", "Why?")]
    rows += [(5, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(3000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(4)
    expected = spark.createDataFrame([(1,), (1,), (9,)], "conv_id long")
    found = {r.conv_id: r for r in repair.repair_conversations(docs, expected).collect()}
    assert set(found) == {1, 2, 3, 4, 5, 9, None}
    for r in found.values():
        assert re.fullmatch("(s?(ua)+)?", "".join(turn.role[0] for turn in r.repaired))
    assert (found[1].cost, found[1].audit, found[5].audit) == (0, "KK", "K" * 3000)
    second = found[2]
    assert (second.gaps, second.blank, second.duplicate, second.truncated, second.illegal) == (3, 0, 1, 1, 1)
    assert (second.cost, second.audit) == (7, "KKDK")
    assert (found[3].blank, found[3].audit, found[4].audit) == (1, "D", "D")
    assert tuple(found[9])[1:] == (0, 0, 0, 0, 0, 0, "", [])
    assert repair.repair_conversations(docs.limit(0)).count() == 0

"""Conversation repair against a search over all edits.  The turns are made up for the test."""

import hashlib
import random
from functools import cache

import pytest

from viewtide.llm.conversation_repair import repair_conversations, repair_report

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def cheapest(turns):
    """Counts, cost, edits and lines of one conversation, turns in order."""
    seen, faults = set(), []
    for _, role, text in turns:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))

    @cache
    def rest(place, last, inserted):
        found = [(0, "", ())] if place == len(turns) and last in ("", "a") else []
        if inserted < 2:
            found += [(5, "I", f"{r}:", place, r[0], inserted + 1) for r in ("user", "assistant") if r[0] in FOLLOWS[last]]
        if place < len(turns):
            _, role, text = turns[place]
            found.append((2, "D", None, place + 1, last, 0))
            extra = 5 * (faults[place] == "truncated")
            if faults[place] not in ("blank", "duplicate"):
                if role and role[0] in FOLLOWS[last]:
                    found.append((extra, "K", f"{role}:{text}", place + 1, role[0], 0))
                found += [(extra + 1, "R", f"{r}:{text}", place + 1, r[0], 0) for r in ("user", "assistant") if r[0] in FOLLOWS[last]]
        options = []
        for option in found:
            if len(option) == 3:
                options.append(option)
            elif then := rest(*option[3:]):
                options.append((option[0] + then[0], option[1] + then[1], ((option[2],) if option[2] is not None else ()) + then[2]))
        return min(options, default=None)

    cost, audit, lines = rest(0, "", 0)
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, "\n".join(lines))


def conversations(count, longest):
    random_, rows = random.Random(5), []
    for conv_id in range(count):
        for turn in range(random_.randint(1, longest)):
            role = random_.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = random_.choice(["Yes.", "Why?", "No", "", " \n", None, "Fine!", f"Answer {turn}.", f"Broken {turn}"])
            rows += [(conv_id, random_.choice([turn, turn, turn + 3, None]), role, text, "x")] * random_.choice([1, 1, 1, 2])
    return rows


@pytest.mark.parametrize("piece_turns", [4096, 3])
def test_repair_equals_a_search_over_all_edits(spark, piece_turns):
    rows = conversations(60, 9) + [(99, t, ("user", "assistant")[t % 5 % 2], f"Line {t % 50}.", "x") for t in range(120)]
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA), piece_turns=piece_turns).collect()}
    grouped = {}
    for conv_id, turn, role, text, _ in rows:
        grouped.setdefault(conv_id, []).append((turn, role or "", text or ""))
    assert got.keys() == grouped.keys()
    for conv_id, turns in grouped.items():
        turns.sort(key=lambda t: (t[0] is not None, *(x or 0 for x in t[:1]), t[1], t[2]))
        r = got[conv_id]
        assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, r.repaired or "") == cheapest(turns)
        assert r.repaired_sha256 == hashlib.sha256((r.repaired or "").encode()).hexdigest()


def test_conversations_without_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Hello.", "x")], SCHEMA)
    got = {r.conv_id: r for r in repair_report(turns, spark.createDataFrame([(1,), (1,), (2,), (None,)], "conv_id long")).collect()}
    assert got.keys() == {1, 2, None}
    assert got[1].audit == "KK" and tuple(got[2])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert repair_conversations(turns.limit(0)).collect() == []

"""Conversation repair against a search over whole audits; all chat turns are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from telemetra.llm import repair
from telemetra.llm.jobs import conversation_audits

MESSAGES = "conv_id bigint, turn int, role string, text string, cost string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def _faults(messages):
    seen, found = set(), []
    for message in messages:
        last = message[1].strip(" \t\n\x0b\f\r")[-1:]
        found.append("blank" if not last else "duplicate" if message in seen else
                     None if last in ".!?" else "truncated")
        seen.add(message)
    return found


def _cheapest(messages):
    """Cost, audit and repaired messages, by going through audits in the order of cost and letters."""
    faults, done, waiting = _faults(messages), set(), [(0, "", 0, "", ())]
    best = None
    while waiting:
        cost, audit, i, last, out = heapq.heappop(waiting)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(messages) and last in ("", "a"):
            best = min(best or (cost, audit, out), (cost, audit, out))
        new, role = ("a", "assistant") if last == "u" else ("u", "user")
        steps = [(3, "I", i, new, ((role, ""),))]
        if i < len(messages):
            own, text = messages[i]
            steps.append((4, "D", i + 1, last, ()))
            if faults[i] not in ("blank", "duplicate"):
                more = 3 if faults[i] else 0
                steps.append((3 + more, "R", i + 1, new, ((role, text),)))
                if own and own[0] in FOLLOWS[last]:
                    steps.append((more, "K", i + 1, own[0], (messages[i],)))
        for price, letter, at, state, added in steps:
            heapq.heappush(waiting, (cost + price, audit + letter, at, state, out + added))
    return best


def _random_messages(rng):
    roles, texts = ["user", "assistant", "system", "user", "assistant", "tool", ""], ["", " ", "b", *"abcdefghij"]
    return [(rng.choice(roles), rng.choice(texts) + rng.choice(["", ".", "?"])) for _ in range(rng.randrange(14))]


def _repaired(messages, rng):
    """The edits of one conversation, passed on at random times."""
    held, steps = repair._Conversation(), []
    for turn, message in enumerate(messages):
        held.add(turn, *message)
        if rng.random() < 0.3:
            steps += held.steps(False)
    steps += held.steps(True)
    return (sum(s[4] for s in steps), "".join(s[3] for s in steps),
            tuple((s[5], s[6]) for s in steps if s[5] is not None))


def test_audits_are_cheapest_and_least():
    rng = random.Random(1)
    for _ in range(3000):
        messages = _random_messages(rng)
        assert _repaired(messages, rng) == _cheapest(messages), messages


def test_colliding_hashes_change_nothing(monkeypatch):
    monkeypatch.setattr(repair, "_MASK", 3)
    rng = random.Random(2)
    for _ in range(1000):
        messages = _random_messages(rng)
        assert _repaired(messages, rng) == _cheapest(messages), messages


def test_long_conversations_are_passed_on_early():
    held = repair._Conversation()
    for turn in range(2000):
        held.add(turn, ("user", "assistant")[turn % 2], f"{turn}.")
    assert len(list(held.steps(False))) > 1990 and len(held.held) < 10


@pytest.fixture(scope="module")
def table(spark):
    rng, rows = random.Random(3), []
    for conversation in range(60):
        rows += [(conversation, turn * rng.choice([1, 1, 2]), role, text, "mine")
                 for turn, (role, text) in enumerate(_random_messages(rng))]
    rows += [(70, None, None, None, None), (70, None, None, None, None), (70, 5, "user", "Hi.", None)]
    return spark.createDataFrame(rows, MESSAGES).repartition(5)


def test_conversations_in_a_table(table):
    messages = {}
    for r in table.collect():
        messages.setdefault(r.conv_id, []).append(
            (-1 if r.turn is None else r.turn, " " if r.role is None else r.role, " " if r.text is None else r.text))
    extra = table.select("conv_id").union(table.sparkSession.createDataFrame([(99,)], "conv_id bigint"))
    found = {r.conv_id: r for r in conversation_audits(table, extra).collect()}
    assert found.keys() == messages.keys() | {99}
    for conversation, rows in messages.items():
        rows.sort()
        plain, got = [r[1:] for r in rows], found[conversation]
        cost, audit, out = _cheapest(plain)
        lines = "\n".join(f"{role}:{text}" for role, text in out)
        assert (got.cost, got.audit) == (cost, audit)
        assert got.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        faults = _faults(plain)
        assert [got.blank, got.duplicate, got.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        turns = {r[0] for r in rows} - {-1}
        assert got.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        assert got.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(plain, plain[1:]))
    assert (found[99].cost, found[99].audit, found[99].repaired_sha256) == (0, "", hashlib.sha256(b"").hexdigest())


def test_no_messages(table):
    assert repair.repair_conversations(table.limit(0)).count() == 0
    assert conversation_audits(table.limit(0), table.select("conv_id")).agg({"cost": "sum"}).first()[0] == 0

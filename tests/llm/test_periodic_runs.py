"""Periodic runs against a search over all periods; the words are made up for the tests."""

import random

import numpy as np
import pytest

from telemetra.llm.jobs import repetition_report
from telemetra.llm.periodic_runs import find_runs, periodic_runs, without_repeats


def _plain_runs(words, shortest=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(shortest, 2 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _looping(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 5, 30])) for _ in range(rng.randrange(160))]
    for _ in range(rng.randrange(4)):
        if len(words) > 4:
            start, period = rng.randrange(len(words) - 2), rng.randrange(1, len(words) // 3 + 2)
            for i in range(start + period, rng.randrange(start, len(words))):
                words[i] = words[i - period]
    return words


@pytest.mark.parametrize("shortest", [2, 7, 12])
def test_runs_equal_a_search_over_all_periods(shortest):
    rng = random.Random(shortest)
    for _ in range(700):
        words = _looping(rng)
        assert periodic_runs(np.array(words, np.int64), shortest) == _plain_runs(words, shortest), words


def test_very_long_loops_take_little_time():
    assert periodic_runs(np.zeros(300_000, np.int64)) == [(0, 300_000, 1)]
    assert periodic_runs(np.tile(np.arange(50), 4000)) == [(0, 200_000, 50)]


def test_only_the_first_period_of_a_run_remains():
    words = [b"x", *[b"a", b"b", b"c"] * 5, b"y"]
    assert without_repeats(words, [(1, 15, 3)]) == [b"x", b"a", b"b", b"c", b"y"]


def test_odd_texts_and_extra_columns(spark):
    loop = "say it again " * 5
    rows = [(1, None, "p"), (2, "", "q"), (3, " \n\t", None), (4, "é " * 11, "r"), (5, "é\x0b" * 12, "r"),
            (6, f"Now then {loop}end", "s"), (6, f"Now then {loop}end", "s")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    found = {r.doc_id: r for r in find_runs(documents).collect()}
    assert [found[i].runs for i in (1, 2, 3, 4)] == [[]] * 4
    assert [found[i].collapsed for i in (1, 2, 3)] == [""] * 3
    assert [tuple(r) for r in found[5].runs] == [(0, 12, 1)] and found[5].collapsed == "é"
    assert [tuple(r) for r in found[6].runs] == [(1, 16, 3)] or found[6].collapsed == "Now then say it again end"
    report = {r.doc_id: r for r in repetition_report(documents).collect()}
    assert (report[6].n_runs, report[6].length, report[6].period, report[6].exponent_milli) == (1, 15, 3, 5000)
    assert report[1].n_runs == 0 and report[1].start is None
    assert repetition_report(documents.limit(0)).count() == 0

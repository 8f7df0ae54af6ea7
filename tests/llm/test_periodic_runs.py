"""Periodic runs against a brute-force search, on small rows with odd ones among them."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from vigil.llm import periodic_runs


def brute(words, shortest=12):
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(shortest, 2 * q):
                found.setdefault((i, j + q), q)
            i = max(j, i) + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.sampled_from(["a", "b", "c"]), min_size=1, max_size=7), st.integers(1, 9)), max_size=8), st.sampled_from([2, 5, 12]))
def test_runs_equal_brute_force(parts, shortest):
    words = [w.encode() for part, times in parts for w in part * times]
    assert periodic_runs.runs(words, shortest) == brute(words, shortest)


def test_long_repeats_take_little_time():
    assert periodic_runs.runs([b"a"] * 50_000) == [(0, 50_000, 1)]
    passage = [f"w{i}".encode() for i in range(9)]
    assert periodic_runs.runs([w for i in range(8_000) for w in [f"x{i}".encode(), *passage]]) == []


def test_texts_collapse_to_one_period(spark):
    pick = random.Random(2)
    chorus = "la  la\tli lo\nLa é " * 4
    rows = [(1, f"one two {chorus} end", ""), (2, None, ""), (3, "", ""), (4, " \n", ""), (5, "a " * 11, ""), (6, "a " * 12, ""), (7, "b\x1fb " * 13 + " ", "")]
    rows += [(i, " ".join(pick.choice("ab") for _ in range(60)), "clash") for i in range(10, 30)] + [(1, f"one two {chorus} end", ""), (None, "a a", None), (2**60 + 1, "c", "")]
    got = periodic_runs.find_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert len(got) == len(rows)
    for i, text, _ in rows:
        row = next(r for r in got if r.doc_id == i)
        words = (text or "").encode().split()
        want = brute(words)
        dropped = {k for s, n, q in want for k in range(s + q, s + n)}
        assert [tuple(r) for r in row.runs] == want and row.n_words == len(words)
        assert row.collapsed == b" ".join(w for k, w in enumerate(words) if k not in dropped).decode()
    by_id = {r.doc_id: r.collapsed for r in got}
    assert by_id[1] == "one two la la li lo La é end" and by_id[5] == " ".join("a" * 11) and by_id[6] == "a"
    assert periodic_runs.find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0

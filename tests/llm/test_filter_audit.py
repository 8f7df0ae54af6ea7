"""The filter audit against a simulation of every order, on small rows with odd ones among them."""

import random
import re
from collections import defaultdict
from itertools import permutations

from vigil.llm import filter_audit

DOCS = "doc_id long, text string, lang string, good string"
LABELS = "doc_id long, quality int, toxic int, text string"


def breaks(text):
    """Letters of the rules that a text breaks, copies aside."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {r for r, broken in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}.items() if broken}


def simulated(docs, labels):
    marks = defaultdict(lambda: [False, False])
    for i, quality, toxic, _ in labels:
        marks[i] = [marks[i][0] or quality == 1, marks[i][1] or toxic == 1]
    seen, rows = set(), []
    for i, text, lang, _ in sorted(docs, key=lambda r: r[0]):
        rows.append((lang or "", breaks(text or "") | ({"E"} if (text or "") in seen else set()), *marks[i]))
        seen.add(text or "")
    found, shapley = {}, defaultdict(int)
    for part in {r[0] for r in rows}:
        for order in map("".join, permutations("ABCDE")):
            left = [r for r in rows if r[0] == part]
            for step, name in enumerate(order, 1):
                out = [r for r in left if name in r[1]]
                failing = sum(name in r[1] for r in rows if r[0] == part)
                left = [r for r in left if name not in r[1]]
                alone = sum(r[1] == {name} for r in rows if r[0] == part)
                found[part, order, step] = (len(left), len(out), failing - len(out), alone, sum(r[2] for r in out), sum(r[3] for r in out))
                shapley[part, name] += len(out)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def test_audit_equals_a_simulation_of_every_order(spark):
    pick = random.Random(3)
    make = lambda: " ".join(pick.choice(["a", "b", "Cd", "é", "x|y", " "]) + str(pick.randrange(pick.choice([20, 900]))) for _ in range(pick.choice([5, 199, 200, 400])))
    texts = [make() for _ in range(40)] + [None, "", " \t", "#", "ABC", "word " * 300, "\x0bone\x0ctwo "]
    docs = [(i, pick.choice(texts), pick.choice(["en", "de", None, ""]), "clash") for i in range(200)]
    labels = [(i, pick.choice([0, 1, None]), pick.choice([0, 1, None]), "clash") for i in range(0, 200, 2)] + [(4, 1, 1, ""), (None, 1, 1, "")]
    failures = filter_audit.document_failures(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS))
    rows = filter_audit.audit(failures, "ABCDE", ("good_lost", "toxic_lost")).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows} == simulated(docs, labels)
    assert len(rows) == 3 * 120 * 5


def test_repeated_rows_and_empty_tables(spark):
    labels = spark.createDataFrame([], LABELS)
    rows = [(1, "x", "en", "")] * 3 + [(None, "x", "de", ""), (None, None, None, None)]
    found = {(r.part, r.fails): r.documents for r in filter_audit.document_failures(spark.createDataFrame(rows, DOCS), labels).where("documents > 0").groupBy("part", "fails").agg({"documents": "sum"}).toDF("part", "fails", "documents").collect()}
    assert found == {("en", 1): 1, ("en", 17): 2, ("de", 17): 1, ("", 1): 1}
    assert filter_audit.audit(filter_audit.document_failures(spark.createDataFrame([], DOCS), labels), "ABCDE", ("good_lost", "toxic_lost")).count() == 0


def test_orders_through_each_step():
    counts = filter_audit.path_counts(4)
    assert counts[0, 2] == 6 and counts[0b0101, 1] == 2 * 1 and sum(counts.values()) == 24 * 4

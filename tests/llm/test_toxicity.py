"""The clause grammar by hand-made clauses, and learned scores on held-out labels, with odd rows among them."""

import random

import pytest

from vigil.llm import toxicity
from vigil.sources.tables import read_table

DOCS = "doc_id long, text string, toxic string"


def kinds(text):
    lexicon = toxicity.Lexicon({"zork": (30.0, 4.0), "zorkling": (40.0, 2.0)})
    found = toxicity.clauses(text, lexicon)
    return {kind: found[i] for kind, i in toxicity.PLACE.items() if found[i]}


def test_clauses_are_told_apart():
    # made-up insults
    assert kinds("You zork!") == {"end insult target": 4.0}
    assert kinds("You are not a zorks. Zorkling") == {"end insult target negation": 4.0, "end insult": 2.0}
    assert kinds("He said “zork, zorky zork”\nI will kill you") == {"end insult report": 12.0, "end threat target": 5.0}
    assert kinds("not you; they said. and so on 5 _ ...") == kinds("") == kinds(" \n") == {}


def test_long_texts_score_like_short_ones(monkeypatch):
    text = "you are no zork at all. " * 50
    whole = kinds(text)
    monkeypatch.setattr(toxicity, "PART", 7)
    assert kinds(text) == whole == {"end insult target negation": 200.0}


def test_labels_decide_what_a_kind_of_clause_weighs(spark):
    pick = random.Random(4)
    filler = ["".join(pick.choice("aeioulnrst") for _ in range(6)) for _ in range(300)]
    some = lambda n: " ".join(pick.choices(filler, k=n))
    # made-up insults with varying endings; reported ones are labelled harmless
    insult = lambda: pick.choice(["grumpf", "zorkel"]) + pick.choice(["", "s", "an", "ig"])
    make = {0: lambda: some(30), 1: lambda: f"{some(9)} {insult()} {some(3)}. {some(5)} {insult()}", 2: lambda: f"{some(9)}. She said {insult()} {some(3)} {insult()}. {some(5)}"}
    rows = [(i, make[2 if i % 24 == 2 else int(i % 3 == 1)](), "clash") for i in range(900)]
    labels = spark.createDataFrame([(i, int(i % 3 == 1), "") for i in range(600)] + [(1, 0, ""), (2, None, ""), (None, 1, "")], "doc_id long, toxic int, text string")
    rows += [(1000, None, None), (1001, "", ""), (None, "x", ""), (1002, "?!", ""), (899, rows[899][1], "clash")]
    got = toxicity.detect(spark, spark.createDataFrame(rows, DOCS), labels).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert all(r.predicted == int(r.doc_id is not None and r.doc_id < 900 and r.doc_id % 3 == 1) for r in got)


@pytest.mark.parametrize("labelled", [True, False])
def test_empty_tables(spark, labelled):
    docs = spark.createDataFrame([(1, "I will kill you", ""), (2, "I will not", "")] if not labelled else [], DOCS)
    labels = spark.createDataFrame([(1, 1)] if labelled else [], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.detect(spark, docs, labels).collect()}
    assert scores == {} if labelled else scores[1] > scores[2]


def test_held_out_documents(spark, sf01):
    found = toxicity.document_toxicity(spark, sf01).where("held_out").join(read_table(spark, sf01, "labels"), "doc_id")
    docs = read_table(spark, sf01, "documents").where("lang = 'en'")  # other languages have too few toxic documents here
    right = found.join(docs, "doc_id").groupBy("toxic").agg({"predicted": "avg"}).collect()
    assert {r[0]: r[1] for r in right} == {0: pytest.approx(0, abs=0.03), 1: pytest.approx(1, abs=0.1)}

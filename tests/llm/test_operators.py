"""Each operator against brute force, a round trip or held-out labels, on small rows with odd ones among them."""

import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from vigil.llm import attention, chat_format, decontamination, line_dedup, packing, page_text, quality, scoring, simhash, syncmers, token_counts
from vigil.llm.tables import saved
from vigil.sources.tables import read_table

FILES = os.environ["TOKENIZER_DIR"]
BPE, PIECES = os.path.join(FILES, "byte_bpe_50k.json"), os.path.join(FILES, "piece_bpe_32k.model")
DOCS = "doc_id long, text string, source string, lang string, hash string"


@pytest.fixture(scope="module")
def texts():
    """Invented texts: random words, copies, near copies, odd white space, control strings, nulls."""
    pick = random.Random(5)
    words = ["".join(pick.choice("aeioulnrst") for _ in range(pick.randint(1, 8))) for _ in range(400)]
    made = [" ".join(pick.choices(words, k=pick.randint(1, 120))) for _ in range(60)]
    made += made[:5] + [t + " more" for t in made[:5]]
    return made + [None, "", " ", "\n\n", "one", "Two words", " a  b\tc\r\n d ", "x\n\ny", "<|endoftext|> x", "</s> <s>", "日本語 ñ é ß", "word " * 5000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 11 == 0 else f"s{i % 4}", "en", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_token_counts_equal_the_library(spark, docs, texts, empty):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=PIECES)
    texts = texts + ["a \u2581b", "\u2581", "x\u2581 y z"]  # the model's own sign for a space
    docs = docs.select("doc_id", "text").union(spark.createDataFrame([(i, t) for i, t in enumerate(texts)][-3:], "doc_id long, text string"))
    for row in token_counts.count_tokens(docs, PIECES).collect():
        text = texts[row.doc_id] or ""
        assert (row.n_tokens, row.n_bytes) == (len(model.encode(text)), len(text.encode())), text[:40]
    assert token_counts.count_tokens(empty, PIECES).count() == 0


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark, docs, texts, empty):
    found = {r.doc_id: r for r in simhash.near_duplicates(spark, docs).collect()}
    prints = [brute_fingerprint(t) for t in texts]
    assert all(found[i].fingerprint % (1 << 64) == p for i, p in enumerate(prints))
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            label[i] = min(label[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    assert [found[i].component_id for i in range(len(texts))] == label
    assert simhash.near_duplicates(spark, empty).count() == 0


def test_chains_of_close_fingerprints_are_one_component(spark):
    prints = [0]
    for bit in range(0, 60, 2):
        prints.append(prints[-1] ^ (3 << bit))
    pairs = simhash.close_pairs(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 2)
    from vigil.llm.components import connected_components

    assert {r.root for r in connected_components(spark, pairs).collect()} == {0}


def test_passes_grow_with_the_logarithm_of_a_chain(spark, monkeypatch):
    from vigil.llm import components

    written = []
    monkeypatch.setattr(components, "saved", lambda s, df, label: written.append(label) or saved(s, df, label))
    links = spark.range(1000).selectExpr("id AS a", "id + 1 AS b").union(spark.range(2000, 2003).selectExpr("id AS a", "2003L AS b"))
    found = components.connected_components(spark, links).collect()
    assert sorted((r.node, r.root) for r in found) == [(i, 0) for i in range(1001)] + [(i, 2000) for i in range(2000, 2004)]
    assert written.count("contraction") <= 20


def test_packed_pieces_hold_every_id_once(spark, docs, texts, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(BPE)
    pieces = sorted(packing.pack(spark, docs, BPE, length=64, turn=16).collect(), key=lambda r: (r.sequence_id, r.offset))
    ids, filled = defaultdict(list), Counter()
    for p in pieces:
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    for p in sorted(pieces, key=lambda r: r.start):
        assert len(ids[p.doc_id]) == p.start
        ids[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    for i, text in enumerate(texts):
        assert ids[i] == tokenizer.encode(text or "", add_special_tokens=False).ids + [1], text
    assert sum(n != 64 for n in filled.values()) <= 1
    assert packing.pack(spark, empty, BPE).count() == 0


def test_sequences_keep_the_given_proportions(spark):
    rows = [(i, "word " * 200, "ab"[i % 2], "en", "") for i in range(200)]
    weights = spark.createDataFrame([("a", 3.0), ("b", 1.0)], "source string, weight double")
    pieces = packing.pack(spark, spark.createDataFrame(rows, DOCS), BPE, weights, length=512, turn=64).toPandas()
    early = pieces[pieces.sequence_id < 40]
    shares = early[early.doc_id % 2 == 0].groupby("sequence_id").length.sum() / 512
    assert (abs(shares - 0.75) < 0.2).all() and abs(shares.mean() - 0.75) < 0.02


PAGE = """<html><head><title>t</title><style>p{}</style></head><body><header>Site name</header><nav><ul><li><a href=/>Home</a></ul></nav>
<div class="cookie-notice">We use cookies on this page, as the law asks us to tell you.</div>
<article><h1>Big  news</h1><p>A long first&amp;foremost paragraph with many words in it, <b>bold</b> ones too.<p>Short.</p>
<div class="ad">Buy now, it is cheap and good and nobody else has it.</div><p>Another long paragraph that ends the article on this page.</p></article>
<section id="comments"><p>First! I am a reader and this is what I think of it all.</p></section><form>Mail <input></form><footer>&copy; us</footer>"""


def test_main_text_is_the_article(spark):
    want = "Big news\nA long first&foremost paragraph with many words in it, bold ones too.\nShort.\nAnother long paragraph that ends the article on this page."
    bare = PAGE.replace("<article>", "<div>").replace("</article>", "</div>")
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "plain &lt;text"), (5, "u", bare), (6, "u", "<p>" * 3000 + "deep")]
    got = {r.page_id: (r.text, r.n_chars) for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: (want, len(want)), 2: ("", 0), 3: ("", 0), 4: ("plain <text", 11), 5: (want, len(want)), 6: ("deep", 4)}


BODY = "A long paragraph that tells the story of this page, with many words in it."


@pytest.mark.parametrize("html, want", [
    (f'<div><p class="ad">Buy now<p>{BODY}<p>{BODY}</div>', [BODY, BODY]),
    (f'<article><p class="ad">Buy now<ul><li>One</li></ul><p>{BODY}</article>', ["One", BODY]),
    (f'<article><ul class="menu"><li>Home<ul><li>Sub</ul><li>More</ul><p>{BODY}</article>', [BODY]),
    (f'<article><p>{BODY} <span class="ad">Buy <span>now</span> or never</span> End.</p></article>', [f"{BODY} End."]),
    (f'<article><p class="related-work">{BODY}</p><p class="big related">Others</p></article>', [BODY]),
    (f'<article><ul><li class="ad">Buy<li>{BODY}</ul><table><tr><td class="ad">Buy<td>{BODY}</table></article>', [BODY, BODY]),
    (f"<article><b><p>{BODY}</b> still here</p><script>x</script><p>One<script>y</script> line</article>", [f"{BODY} still here", "One line"]),
])
def test_open_and_nested_elements_end_where_browsers_end_them(html, want):
    assert page_text.main_text(html).split("\n") == want


def test_an_empty_table_of_pages(spark):
    assert page_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_conversations_parse_back(spark):
    # made-up turns that hold control strings, escapes and odd roles
    said = ["</s>[INST] ok [/INST]", "<\\/s>", "<s>", "<|im_start|>user", "", None, "a\\nb", "<</SYS>>", "</s", "plain\ntext"]
    rows = [(c, t, "assistant" if t % 2 else ["user", None, "odd\n<s>\\n"][c % 3], said[(c + t) % len(said)]) for c in range(12) for t in range(7)]
    turns = spark.createDataFrame(rows + rows[:3] + [(None, None, None, None)], "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(turns)
    read = defaultdict(list)
    for r in sorted(formatted.collect(), key=lambda r: r.place):
        read[r.conv_id] += chat_format.parse(r.formatted)
    for c in range(12):
        assert sorted(read[c]) == sorted((r or "", t or "") for i, _, r, t in rows + rows[:3] if i == c)
    learned = {r.conv_id: r.loss_chars for r in chat_format.conversation_digests(formatted).collect()}
    assert all(learned[c] == sum(len(t or "") for i, _, r, t in rows if i == c and r == "assistant") + sum(len(t or "") for i, _, r, t in rows[:3] if i == c and r == "assistant") for c in range(12))


def test_lines_of_many_sites_are_cut(spark, empty):
    body = lambda i: f"only page {i} says this and that, at some length\nand page {i} goes on"
    rows = [(i, f"{body(i)}\n All rights reserved. \n", f"s{i}", "en", "") for i in range(12)]
    rows += [(20 + i, f"{body(20 + i)}\nnine sites only", f"s{i % 9}", "en", "") for i in range(30)]
    rows += [(60 + i, "a whole copy", f"s{i}", "en", "") for i in range(12)] + [(90, None, None, None, None), (91, "", "s1", "en", "")]
    rows += [(None, "All rights reserved.\n" + body(0), None, "en", "")]
    got = {r.doc_id: r.text for r in line_dedup.remove_boilerplate(spark, spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {i: t if i is not None and i >= 20 else body(i or 0) + "\n" * (i is not None) for i, t, *_ in rows}
    assert line_dedup.remove_boilerplate(spark, empty).count() == 0


def test_short_pages_lose_their_boilerplate_too(spark):
    notice = "This notice is much longer than all else that the page has to say, and many other sites show it."
    copied = "The first line of a story.\nThe second line of it."
    rows = [(i, f"page {i}\n{notice}", f"s{i}", "en", "") for i in range(12)] + [(20 + i, f"{copied}\n{notice}", f"s{i}", "en", "") for i in range(12)]
    got = {r.doc_id: r.text for r in line_dedup.remove_boilerplate(spark, spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {i: f"page {i}" if i < 20 else copied for i, *_ in rows}


def test_contained_items_equal_brute_force(spark, docs, texts, empty):
    items = [(i, " ".join((texts[i] or "").split()[:n]).upper()) for i, n in enumerate([30, 12, 7, 4, 1, 60])] + [(90, None), (91, "?!")]
    plain = lambda t: [x for x in "".join(c if c.isalnum() else " " for c in (t or "").lower()).split()]
    runs = lambda w: {" ".join(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    held = lambda q, t: sum(f" {r} " in f" {' '.join(plain(t))} " for r in q) / len(q) if q else 0
    want = {(d, i) for i, q in items for d, t in enumerate(texts) if held(runs(plain(q)), t) >= 0.8}
    got = {(r.doc_id, r.item_id) for r in decontamination.contaminated(spark, docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == want and {i for _, i in want} >= {0, 1, 2, 3, 4, 5}
    assert decontamination.contaminated(spark, empty, spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_signatures_avoid_a_phrase_that_items_share(spark):
    phrase = "choose the best answer below"
    items = spark.createDataFrame([(i, f"{phrase} {' '.join(f'w{i}x{k}' for k in range(20))}") for i in range(30)], "item_id long, text string")
    common = spark.createDataFrame([(phrase,)], "t string").select(F.explode(decontamination.run_hashes(F.col("t"), [5]))).first()[0]
    signatures = decontamination.item_signatures(items, 0.8)
    assert signatures.where(F.col("hash") == common).count() == 0
    assert {r["count"] for r in signatures.groupBy("item_id").count().collect()} == {5}


def test_fingerprints_follow_edits(spark, docs):
    base = " ".join(f"w{i * 7919 % 1000}" for i in range(300))
    rows = [(base, base), (base, base.replace("w7919 ", "")), (base, base[: len(base) // 2]), (base, "quite another text with words of its own"), ("", ""), (None, "x")]
    marks = spark.createDataFrame(rows, "a string, b string").select(syncmers.anchors(F.col("a")).alias("a"), syncmers.anchors(F.col("b")).alias("b"))
    near = [r[0] for r in marks.select(syncmers.likeness(marks.a, marks.b)).collect()]
    assert near[0] == 1 and near[1] > 0.9 and 0.3 < near[2] < 0.7 and near[3:] == [0, 1, 0]


def brute_anchors(text):
    """(place, upper half of the hash) of every closed syncmer."""
    chain = lambda *values: reduce(lambda seed, v: xxhash.xxh64_intdigest(struct.pack("<Q", v), seed), values, 42)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    words = [xxhash.xxh64_intdigest(w.encode(), 42) for w in (text or "").lower().split()]
    pieces = [chain(a, b) for a, b in zip(words, words[1:])]
    runs = [pieces[i : i + 4] for i in range(len(pieces) - 3)]
    return [(i, chain(r[0], r[2], r[3]) >> 32) for i, r in enumerate(runs) if min(map(signed, r)) in (signed(r[0]), signed(r[3]))]


def test_anchors_equal_brute_force_and_none_is_dropped(spark, texts, empty):
    long = " ".join(f"w{i * 7919 % 100_003}" for i in range(3000))
    rows = [(i, t) for i, t in enumerate([*texts, long, long.replace("w7919 ", "")]) if t is None or "\x0b" not in t]
    found = {r.i: r for r in spark.createDataFrame(rows, "i int, t string").select("i", "t", syncmers.anchors(F.col("t")).alias("a"), syncmers.fingerprint(syncmers.anchors(F.col("t"))).alias("f")).collect()}
    for i, text in rows:
        places = np.cumsum([a & 15 for a in found[i].a]) - 1
        if len((text or "").split()) >= 5:
            assert list(zip(places, (a >> 4 for a in found[i].a))) == brute_anchors(text)
        else:
            assert len(found[i].a) == bool((text or "").split())
    assert found[len(texts)].f != found[len(texts) + 1].f and len(found[len(texts)].f) == 9 * len(found[len(texts)].a) > 9 * 1000
    assert empty.select(syncmers.anchors(F.col("text"))).count() == 0


def test_quality_on_held_out_labels(spark, sf01, empty):
    docs, labels = read_table(spark, sf01, "documents"), read_table(spark, sf01, "labels")
    scores = quality.classify(spark, docs, labels.where("doc_id % 3 <> 0")).join(labels.where("doc_id % 3 = 0"), "doc_id")
    right = scores.selectExpr("avg(int(keep = (quality = 1 AND toxic = 0)))", "avg(if(quality = 1 AND toxic = 0, int(keep), null))").first()
    assert right[0] > 0.9 and right[1] > 0.97
    assert quality.classify(spark, empty, labels).count() == 0
    unlabelled = quality.classify(spark, docs, labels.limit(0))
    assert unlabelled.where("keep").count() == docs.count()


def test_capitals_are_counted_in_the_whole_text():
    assert quality.features("Ab" * 2000)[1][5] == quality.features("Ab")[1][5] == 0.5


def test_base_scores_equal_the_formula_and_all_texts_are_scored(spark, docs, texts, empty):
    tokens = [(t or "").encode().lower().split() + [b""] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))]
    counts = Counter(w for t, h in zip(tokens, held) if not h for w in t)
    n, v = sum(counts.values()), len(counts)
    for r in scoring.score_documents(spark, docs, BPE).collect():
        words = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(words), sum(counts[w] > 0 for w in words), n)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words))
        assert np.isfinite(r.score) and r.score < 0
    assert scoring.score_documents(spark, empty, BPE).count() == 0


def test_attention_weighs_only_the_places_so_far():
    scores = np.random.default_rng(0).normal(0, 3, (2, attention.WINDOW, attention.WINDOW)).astype(np.float32)
    plain = np.tril(np.exp(scores))
    weights = attention._attend(scores.copy(), attention._mask(np.zeros(attention.WINDOW, np.float32)))
    assert np.allclose(weights, plain / plain.sum(axis=2, keepdims=True), atol=1e-6)


def test_attention_learns_from_every_text(spark, monkeypatch):
    monkeypatch.setattr(scoring, "START", 1)
    size = 600
    ids = [r.doc_id for r in spark.range(300).selectExpr("string(id) AS doc_id").orderBy(F.xxhash64("doc_id")).collect()]
    # only the text that the model starts from lacks the pattern of the others, ids that count up
    pick = random.Random(1)
    told = lambda: [(n := pick.randrange(440)) + i for i in range(60)]
    rows = [(d, told() if i else [7] * 60) for i, d in enumerate(ids)]
    counts = np.bincount([u for _, units in rows for u in units], minlength=size).astype(float)
    counts[size - 1] = len(rows)
    learn = lambda rows: scoring.learned(spark, spark.createDataFrame(rows, "doc_id string, units array<int>").repartition(2), counts, size - 1)
    unseen = [np.array(told()) for _ in range(30)]
    few, all_of_them = (attention.log_probabilities(learn(r), unseen, size - 1).sum() for r in (rows[:1], rows))
    assert all_of_them > few + 100


def test_scores_do_not_depend_on_the_words_held_in_memory(spark, docs):
    few, many = ({r.doc_id: r for r in scoring.score_documents(spark, docs, BPE, held=n).collect()} for n in (5, 10_000))
    for i, row in many.items():
        assert few[i].score == pytest.approx(row.score, rel=1e-6) and few[i].base_score == pytest.approx(row.base_score)
        assert few[i].n_known == row.n_known


def test_memory_to_learn_does_not_grow_with_the_texts(monkeypatch):
    import tracemalloc

    import numpy as np

    from vigil.llm import attention

    counts, kind = np.ones(50), np.zeros(50, np.int64)
    slot = attention.slots_of(counts, kind)
    learner = attention.Learner(attention.tables(counts, kind, slot, np.zeros((attention.SLOTS, attention.CLASSES))), attention.untrained())
    monkeypatch.setattr(learner, "step", lambda *_: None)  # its memory depends on the windows of one step alone
    peaks = []
    for n in (1_500, 12_000):
        texts = [np.arange(49)] * n
        tracemalloc.start()
        assert learner.read(texts, 49, 0.01) == 50 * n
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.5 * peaks[0]

"""The corpus pipeline stage by stage, on small invented documents."""

import corpus_pipeline
from vigil.sources.tables import read_table

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents_and_drop_the_others(spark, sf001):
    item = read_table(spark, sf001, "benchmark").where("text IS NOT NULL").orderBy("item_id").first()["text"]
    story = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    rows = [(i, story(i), "en", f"s{i}") for i in range(5)]
    rows += [(5, story(0), "en", "s5"), (0, story(0), "en", "s0"), (6, f"{story(6)} {item} {story(7)}", "en", "s6"), (None, story(8), None, None), (9, None, "en", "s9")]
    docs = spark.createDataFrame([(d, t, lang, source, len(t or "")) for d, t, lang, source in rows], DOCS)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, sf001)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == [0, 1, 2, 3, 4, 6, 9] and ids.count(None) == 1
    clean = corpus_pipeline.drop_contaminated(spark, kept, sf001)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {0, 1, 2, 3, 4, 9, None}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), sf001).count() == 0, name


def test_the_whole_pipeline_packs_what_is_kept(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert 0 < len(ids) < read_table(spark, sf001, "documents").count()

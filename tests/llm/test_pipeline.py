import corpus_pipeline
from strata.llm import language, urls
from tests.llm.conftest import CLASHING, DOCUMENT, prose


def test_columns_of_the_documents_survive_all_stages(spark, tmp_path):
    """Extra columns have names that the stages use themselves."""
    rows = [(i, prose(i, 80, lang), lang, "a", 500, *["mine"] * 8) for i in range(40) for lang in [("en", "de")[i % 2]]]
    rows += [(100, rows[0][1], *rows[0][2:]), (101, None, *rows[0][2:])]
    spark.createDataFrame(rows, f"{DOCUMENT}, {CLASHING}").write.parquet(f"{tmp_path}/documents.parquet")
    leaked = " ".join(rows[3][1].split()[10:30])
    spark.createDataFrame([(1, leaked)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c.split()[0] for c in f"{DOCUMENT}, {CLASHING}".split(", ")]
    kept = docs.collect()
    assert {r.doc_id for r in kept} == set(range(40)) - {3}
    assert {(r.score, r.hits, r.class_id, r.key) for r in kept} == {("mine",) * 4}


def test_texts_without_letters_and_unlearned_languages(spark):
    rows = [(prose(i, 60, lang), lang) for lang in ("en", "de") for i in range(40)]
    classify = language.train(spark.createDataFrame(rows, "text string, lang string")).classifier()
    assert all(classify(text) == ("und", 0.0, True) for text in ("½ ² ½", "12 ٣ _ ⅷ", " ", None))
    assert classify(" ".join(f"{'ou' * (i % 5)}wk{'zy' * (i % 7)}" for i in range(200)))[2]
    assert not classify(prose(99, 60, "de"))[2]


def test_blocked_branch_deep_in_the_tree(spark):
    paths = [f"/a/b/c/d/e/{kind}/{i}" for kind in ("bad", "good") for i in range(40)]
    rows = [(f"http://site.test{p}", int("bad" in p) if i % 2 else None) for i, p in enumerate(paths)]
    pages = spark.createDataFrame(rows, "url string, blocked int")
    host, path = urls.host_and_path(urls.F.col("url"))
    found = urls.with_templates(pages.withColumns({"host": host, "path": path})).collect()
    sides = [{r.template for r in found if kind in r.path} for kind in ("/bad/", "/good/")]
    assert sides[0].isdisjoint(sides[1])

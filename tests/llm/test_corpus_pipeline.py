"""The pipeline's stages keep the documents' columns and let their decisions take effect."""

import random

import corpus_pipeline


def test_stages(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.stored(stage(spark, kept, sf0001), "stage")
        assert after.columns == documents.columns
        assert 0 < after.count() <= kept.count()
        kept = after
    packed = corpus_pipeline.pack(spark, kept, sf0001).cache()
    assert packed.select("doc_id").distinct().count() == kept.count()
    assert packed.filter("ids is null or size(ids) != length").count() == 0


def test_odd_rows_and_clashing_columns(spark, scratch_dir):
    """Made-up documents: null, empty and repeated rows, a secret, a benchmark passage, and columns named like inner ones."""
    rng = random.Random(2)
    prose = lambda n: " ".join(rng.choice("river stone garden light morning paper window music".split()) + str(rng.randrange(99)) for _ in range(n))
    item, base, other = prose(15), prose(500), prose(500)
    texts = [None, "", base, base, f"{other} {item} {prose(60)}", f"{item} {prose(20)}",
             f"{prose(80)} password = Zq81kLmN02xy {prose(80)}", *(prose(90) for _ in range(20))]
    extra = "spans string, key string, score string, found string, concerned string, _spans string, _key string, same_key int"
    rows = [(i, t, "en", f"s{i % 2}", len(t or ""), *("mine",) * 7, 5) for i, t in enumerate(texts)]
    schema = f"doc_id long, text string, lang string, source string, n_chars long, {extra}"
    spark.createDataFrame([*rows, rows[6], rows[0]], schema).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(27)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    columns = kept.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, kept, scratch_dir), "odd-stage")
        assert kept.columns == columns
    found = {r.doc_id: r for r in kept.collect()}
    assert sorted(found) == [0, 1, 2, 4, *range(6, 27)]
    assert kept.filter("doc_id = 6").count() == 1 and kept.filter("doc_id = 0").count() == 2
    assert item not in found[4].text and found[4].text.startswith(other) and found[4].n_chars == len(found[4].text)
    assert "Zq81kLmN02xy" not in found[6].text and "<redacted>" in found[6].text
    assert all(found[i].text == texts[i] for i in found if i not in (4, 6))
    assert all(tuple(r)[5:] == (*("mine",) * 7, 5) for r in found.values())
    assert corpus_pipeline.pack(spark, kept, scratch_dir).select("doc_id").distinct().count() == len(found)
    empty = kept.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, scratch_dir).count() == 0

"""The corpus pipeline from documents to token files."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from staffwise.llm import language


def test_each_stage_hands_on_documents(spark, odd_documents, tmp_path):
    docs = odd_documents
    item = docs.where("doc_id = 20").first().text
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == odd_documents.columns, name
        counts.append(docs.count())
        assert (docs.where("doc_id = 20").count() == 0) == (len(counts) > 2)
    assert odd_documents.count() > counts[0] > counts[1] > counts[2] > 0
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.count() == counts[3]


def test_stages_keep_columns_with_the_names_of_their_own(spark, odd_documents, no_benchmark, tmp_path):
    names = ["row_id", "row_hash", "lang_pred", "lang_score", "shared_items", "shared_n_words", "fingerprint", "copies", "size", "target", "a.b", "_set_aside"]
    docs = odd_documents.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).withColumns({name: F.concat(F.lit(f"{name} "), "doc_id") for name in names})
    no_benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.schema.simpleString() == docs.schema.simpleString(), name
        rows = [r.asDict() for r in found.collect()]
        assert rows and all(r[own] == f"{own} {r['doc_id']}" for r in rows for own in names), name


@pytest.mark.parametrize("labelled", [lambda: F.lit(False), language.held_out], ids=["nowhere", "held-out fold"])
def test_texts_stay_when_no_language_can_be_learned(spark, odd_documents, no_benchmark, tmp_path, labelled):
    docs = odd_documents.withColumn("lang", F.when(labelled(), "en"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    no_benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    with_letter = [r for r in docs.collect() if any(map(str.isalpha, r.text or ""))]
    assert kept.schema == docs.schema and len(with_letter) < docs.count()
    assert sorted(kept.collect(), key=repr) == sorted(with_letter, key=repr)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0


def test_only_copies_of_benchmark_items_are_dropped(spark, tmp_path):
    item, other = [f"w{i}" for i in range(100)], [f"x{i}" for i in range(60)]
    changed = [*item[:30], "new", *item[31:60], "new", *item[61:]]
    texts = {
        "copy": other + item, "changed copy": other + changed, "short item alone": ["so", "it", "goes"], "list of short items": other + ["so", "it", "goes", "who", "is", "it"] * 2,
        "one phrase": other + item[40:50] + other, "short item": other + ["so", "it", "goes"], "nothing": other, "no words": [],
    }
    spark.createDataFrame([(1, " ".join(item)), (2, "So it goes."), (3, "Who is it?")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(name, " ".join(words)) for name, words in texts.items()], "source string, text string")
    kept = corpus_pipeline.drop_benchmark_copies(spark, docs, str(tmp_path))
    assert {r.source for r in kept.collect()} == {"one phrase", "short item", "nothing", "no words"}

"""The stages of the corpus pipeline over the odd rows that a table may hold. All texts here are made up."""

import corpus_pipeline
from ferry.llm import pieces
from pyspark.sql import functions as F


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    clean = [f"the quick {w} fox and the lazy dog went {w} over hills near {w} town today again" for w in ("red", "blue", "green")]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate([*clean, clean[0], f"{clean[1]} call +1 (052) 555-0934 now", None, "", "12 34"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, clean[2])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    stages = dict(corpus_pipeline.STAGES)
    assert sorted(r.doc_id for r in stages["language ID"](spark, docs, str(tmp_path)).collect()) == [0, 1, 2, 3, 4]
    assert stages["PII"](spark, docs, str(tmp_path)).where("doc_id = 4").first().text == f"{clean[1]} call <PHONE> now"
    for stage in list(stages.values())[:4]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    kept = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in kept} == {0, 1, 4} and all(r.intact for r in kept) and pieces.read_model()


def test_missing_and_shared_ids_hide_no_row(spark, tmp_path):
    a, b, c = (" ".join(f"{w}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(40)) for w in ("north", "sea", "lamp"))
    docs = spark.createDataFrame([(1, a), (1, b), (None, a), (None, c), (None, c), (2, c[:-1] + "z")], "doc_id long, text string")
    spark.createDataFrame([(1, b)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    stages = dict(corpus_pipeline.STAGES)
    single = stages["SimHash near-dedup"](spark, docs.where(F.col("text") != c[:-1] + "z"), str(tmp_path)).collect()
    assert sorted(map(tuple, single), key=str) == sorted([(1, a), (1, b), (None, c)], key=str)
    renamed = docs.select(F.when(F.col("text") != b, F.col("doc_id")).alias("doc_id"), "text").union(docs.where("doc_id = 1"))
    clean = stages["benchmark decontamination"](spark, renamed, str(tmp_path)).collect()
    assert sorted({tuple(r) for r in clean}, key=str) == sorted({(1, a), (None, a), (None, c), (2, c[:-1] + "z")}, key=str)

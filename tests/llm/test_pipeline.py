"""The whole corpus pipeline, on documents with further columns."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_keeps_columns_and_covers_what_is_left(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumns(
        {"lang_pred": F.lit("own"), "meta.url": F.concat(F.lit("u"), "doc_id"), "size": F.lit(1), "start": F.lit("s")})
    odd = docs.limit(2).withColumns({"doc_id": -F.col("doc_id") - 1, "lang": F.lit(None).cast("string"),
                                     "text": F.lit("Это русский текст")})
    docs.union(odd).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{sf0001}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    stages = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stages = stage(spark, stages, str(tmp_path))
        assert stages.columns == docs.columns
        rows = stages.select("doc_id", "lang_pred", "`meta.url`", "size", "start").collect()
        assert rows and all(r[0] >= 0 and tuple(r)[1:] == ("own", f"u{r[0]}", 1, "s") for r in rows)
    records = corpus_pipeline.run(spark, str(tmp_path))
    assert {d for r in records.collect() for d in r.doc_ids} == {r[0] for r in rows}

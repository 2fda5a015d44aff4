"""The corpus pipeline from documents to packed sequences."""

import corpus_pipeline
from pyspark.sql import functions as F

from tests.llm.corpus import documents


def test_stages_keep_clean_documents_and_pack_them(spark, workdir):
    item = "seven quick words that no other text holds"
    planted = spark.createDataFrame([(9001, f"before {item} after"), (9002, "12 34 !?")], "doc_id long, text string")
    docs = documents(spark).where("doc_id is not null").unionByName(planted, allowMissingColumns=True).withColumn("lang", F.lit("en"))
    docs.withColumn("n_chars", F.length("text").cast("long")).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, workdir)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert not kept & {9001, 9002}
    assert len(kept) >= 55  # of 60 different texts; those of a few words may be of no clear language
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0

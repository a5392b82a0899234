"""The corpus pipeline on the small tables: every stage keeps whole rows and its decisions take effect."""

import corpus_pipeline
from podium.llm import mixing
from podium.llm.rows import materialise


def test_stages(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = docs.withColumnRenamed("n_chars", "n_words").cache()  # a name that the quality rules use too
    rated = spark.read.parquet(f"{data_dir}/labels.parquet").collect()
    good = {r.doc_id for r in rated if r.quality == 1 and r.toxic == 0}
    bad = {r.doc_id for r in rated} - good
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, materialise(stage(spark, docs, data_dir), "test-stage")
        sizes.append(docs.count())
        if name != "token ids":
            assert docs.columns == before.columns
            assert docs.exceptAll(before).count() == 0
        if name == "quality classifier":
            kept = {r.doc_id for r in docs.select("doc_id").collect()}
            assert len(good - kept) <= 0.05 * len(good) and len(bad & kept) < 0.6 * len(bad)
    assert sizes == sorted(sizes, reverse=True) and sizes[3] == sizes[4] == sizes[5] > 0


def test_encoded_documents_keep_the_mix(spark, data_root):
    """The order of the mix can be read off the result, however its input is spread over files."""
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    mixed = [r.doc_id for r in corpus_pipeline.mix(spark, docs, data_root).select("doc_id").collect()]
    scattered = materialise(docs.repartition(7), "test-files")
    encoded = materialise(corpus_pipeline.encode(spark, scattered, data_root).repartition(5), "test-encoded")
    assert len(encoded.inputFiles()) > 1
    assert [r.doc_id for r in encoded.orderBy("mix_cycle", "mix_slot", "mix_place").select("doc_id").collect()] == mixed
    places = mixing.mix_sources(docs.select("doc_id", "source"))
    assert encoded.select(places.columns).exceptAll(places).count() == 0

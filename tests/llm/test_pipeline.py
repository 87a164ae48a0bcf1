"""The corpus pipeline: what each stage keeps, on documents with odd rows."""

import corpus_pipeline


def test_stages_keep_their_columns_and_drop_copies(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, odd), "stage")
        assert docs.columns == columns
        after = docs.count()
        assert after >= before if name == "source mixture" else 0.8 * before <= after <= before
        before = after


def test_run_packs_whole_sequences(spark, odd):
    packed = corpus_pipeline.run(spark, odd).select("sequence_id", "offset", "length").collect()
    held = {}
    for sequence, offset, length in sorted(packed):
        assert offset == held.get(sequence, 0)
        held[sequence] = offset + length
    assert held and max(held.values()) <= 2048


def test_stages_take_repeated_rows_other_columns_and_no_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").selectExpr("*", "'x' as row", "1 as block", "doc_id as part")
    for given in (docs.union(docs), docs.limit(0)):
        kept = given
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = corpus_pipeline.stored(stage(spark, kept, odd), "stage")
            assert kept.columns == docs.columns
        packed = corpus_pipeline.STAGES[-1][1](spark, kept, odd)
        assert packed.select("doc_id").distinct().count() == kept.select("doc_id").distinct().count()

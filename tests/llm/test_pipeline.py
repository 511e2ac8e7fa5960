"""The insults and low-quality text injected in this module are synthetic test data."""

from collections import Counter

import corpus_pipeline
from castlake.llm.corpus import read_table
from castlake.sources.scratch import materialize
from tests.llm.samples import documents, make_edge_case_documents


def test_each_stage_drops_only_its_injected_document(spark, sample_dir, tmp_path):
    corpus_pipeline.main([sample_dir, f"{tmp_path}/sequences"])
    retained_ids_df = (
        spark.read.parquet(f"{tmp_path}/sequences")
        .selectExpr("explode(doc_ids) as doc_id")
        .distinct()
    )
    corpus = read_table(spark, sample_dir, "documents")
    assert 0.6 < retained_ids_df.count() / corpus.count() < 0.8
    labelled_df = corpus.join(retained_ids_df, "doc_id").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    clean_df = labelled_df.filter(
        "quality = 1 and toxic = 0 and n_chars between 3000 and 6000"
    ).orderBy("doc_id")
    rows = [tuple(row) for row in clean_df.select("doc_id", "text").collect()]
    benchmark_text = read_table(spark, sample_dir, "benchmark").first().text
    injected = {
        "quality": (-1, rows[0][1].upper().replace(" ", "!! ")),
        "toxicity": (-2, rows[1][1].replace(". ", ", you w0rthless ІDІОT. ", 8)),
        "near_duplicates": (10**6, rows[2][1].replace(". ", ".  ")),
        "decontamination": (-4, f"{rows.pop()[1]} {benchmark_text}"),
    }

    docs = documents(spark, [*rows, *injected.values()])
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, sample_dir))
        if injected.pop(name, None):
            assert result.schema == materialize(docs).schema
        assert {row.doc_id for row in result.collect()} == {
            doc_id for doc_id, _ in [*rows, *injected.values()]
        }
        docs = result


def test_every_stage_handles_edge_cases_and_empty_input(spark, sample_dir):
    input_id_counts = Counter(doc_id for doc_id, _ in make_edge_case_documents())
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), sample_dir).count() == 0
        output_ids = {
            row.doc_id
            for row in stage(
                spark, documents(spark, make_edge_case_documents()), sample_dir
            ).collect()
        }
        assert output_ids and output_ids <= input_id_counts.keys()

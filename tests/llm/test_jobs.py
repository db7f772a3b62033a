"""Every job over whole tables, and the pipeline from raw documents to token ids."""

import pytest

import corpus_pipeline
from featurecast.llm import jobs

BY_DOCUMENT = [
    jobs.token_id_files, jobs.document_pieces, jobs.document_token_counts, jobs.document_near_duplicates, jobs.benchmark_leaks, jobs.document_languages,
    jobs.document_quality, jobs.document_line_rules, jobs.document_personal_data, jobs.repeated_passages_removed, jobs.token_alignments,
]


@pytest.mark.parametrize("job", BY_DOCUMENT, ids=lambda job: job.__name__)
def test_jobs_return_each_document_once(spark, tiny, job):
    expected = sorted(row[0] for row in spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id").collect())
    assert sorted(row["doc_id"] for row in job(spark, tiny).collect()) == expected


def test_jobs_on_other_tables_return_each_row(spark, tiny):
    pages = spark.read.parquet(f"{tiny}/pages.parquet")
    texts = jobs.page_main_texts(spark, tiny)
    assert texts.count() == pages.count() and texts.where("n_chars = 0").count() == 0
    vectors = spark.read.parquet(f"{tiny}/embeddings.parquet")
    assert jobs.whitened_embeddings(spark, tiny).count() == 4 * vectors.count()


def test_pipeline_encodes_the_documents_that_it_keeps(spark, tiny):
    tokens = corpus_pipeline.run(spark, tiny).collect()
    ids = {row["doc_id"] for row in tokens}
    copies = {row["doc_id"] for row in jobs.document_near_duplicates(spark, tiny).where("not kept").collect()}
    leaks = {row["doc_id"] for row in jobs.benchmark_leaks(spark, tiny).where("contaminated").collect()}
    total = spark.read.parquet(f"{tiny}/documents.parquet").count()
    assert len(ids) == len(tokens) and total / 3 < len(ids) < total and not ids & leaks
    assert copies and leaks and all(row["restored"] and row["n_pieces"] for row in tokens)

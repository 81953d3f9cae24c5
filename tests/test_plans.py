"""Plan checks: the jobs stay on the JVM and never plan a Cartesian product."""

import os

import pytest

from leafmill.plans import metadata, network, similarity, wordcount

JOBS = [
    wordcount.raw_word_count_job, wordcount.word_tokens, wordcount.word_count_per_file,
    wordcount.line_file_summary, wordcount.book_file_lines, wordcount.approx_distinct_words,
    wordcount.word_count_by_run, wordcount.merge_count_files,
    metadata.book_metadata, metadata.top_languages, metadata.encoding_by_language,
    metadata.header_completeness, metadata.release_year_agreement, metadata.latest_book_versions,
    metadata.approx_title_length_quantiles, metadata.exact_duplicate_books,
    network.influence_edges, network.author_degrees, network.network_summary, network.most_influential,
    network.books_per_author, network.author_degrees_loose_dates, network.author_components,
    similarity.book_terms, similarity.vocabulary, similarity.tfidf_weights, similarity.top_terms_per_book,
    similarity.top_terms_per_year, similarity.tfidf_line_files, similarity.similar_books_job,
    similarity.similar_books_per_batch_job, similarity.similarity_requests_job,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PRODUCT_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_jvm_only_and_no_product(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert not any(node in plan for node in PRODUCT_NODES), plan


def test_filters_and_columns_reach_the_scan(spark, data_root):
    from pyspark.sql import functions as F

    from leafmill.operators import wordcount as wc
    from leafmill.sources.tables import load_table

    lines = load_table(spark, os.path.join(data_root, "sf0.001"), "text_lines", ["file_path", "line"])
    df = wc.word_count(lines.where(F.col("file_path") == "/x").select("line"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(file_path), EqualTo(file_path,/x)]" in plan
    assert "ReadSchema: struct<file_path:string,line:string>" in plan

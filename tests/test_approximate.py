"""Approximate queries against exact answers on the regular and odd tables."""

import os

import duckdb
import pytest
from leafmill.plans import metadata, wordcount

FOLDERS = ["sf0.01", "odd"]
TOKEN = r"[^ \t\n\r\f]+"


def _exact_word_counts(data_dir):
    return dict(duckdb.sql(
        f"SELECT word, count(*) FROM (SELECT unnest(regexp_extract_all(line, '{TOKEN}')) AS word "
        f"FROM read_parquet('{data_dir}/text_lines.parquet')) GROUP BY word").fetchall())


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_words_within_five_percent(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    exact = _exact_word_counts(data_dir)
    row = wordcount.approx_distinct_words(spark, data_dir).first()
    assert row.n_tokens == sum(exact.values())
    assert abs(row.approx_distinct_words - len(exact)) <= 0.05 * len(exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_words_bounds(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    exact = _exact_word_counts(data_dir)
    total = sum(exact.values())
    got = {r["word"]: r["approx_count"] for r in wordcount.approx_heavy_words(spark, data_dir).collect()}
    assert all(w in got for w, c in exact.items() if c >= 0.001 * total)
    assert all(exact[w] >= 0.0005 * total for w in got)
    assert all(abs(c - exact[w]) <= 0.0001 * total for w, c in got.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_title_length_quantiles_rank_error(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    lengths = sorted(len(r.title) for r in metadata.book_metadata(spark, data_dir).collect())
    n = len(lengths)
    for row in metadata.approx_title_length_quantiles(spark, data_dir).collect():
        ranks = [i for i, v in enumerate(lengths, start=1) if v == row.approx_length]
        assert ranks and any(abs(r - row.quantile * n) <= 0.01 * n + 1 for r in ranks)

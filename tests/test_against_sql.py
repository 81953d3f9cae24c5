"""Each job against its DuckDB statement, on the regular tables and on the odd copy."""

import os

import pytest

from leafmill.plans import  wordcount
from tests.compare import assert_same_rows


def test_run_changes_on_two_runs(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    assert_same_rows(wordcount.count_changes_between_runs(spark, data_dir), data_dir,
                     wordcount.COUNT_CHANGES_BETWEEN_RUNS_SQL)

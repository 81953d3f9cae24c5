"""Readers and writers: parquet tables, text files, tab-separated counts."""

from leafmill.sources.files import read_documents, read_lines, with_file_name
from leafmill.sources.sinks import read_counts, write_counts
from leafmill.sources.tables import load_table, spread

__all__ = ["load_table", "read_counts", "read_documents", "read_lines", "spread", "with_file_name", "write_counts"]

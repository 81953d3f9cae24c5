"""Book headers read field by field, with values that run over several lines."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Unicode white space, as the book cleaning takes it.
SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LINE = re.compile(r"[^\r\n]*(?:\r\n|\r|\n|$)")
FIELD = re.compile(r"([A-Za-z]+(?: [A-Za-z]+){0,2}):(.*)", re.DOTALL)
BODY = re.compile(rf"\*\*\*{SPACE}*START OF", re.IGNORECASE)
BLANK = re.compile(rf"{SPACE}*")
SPACES = re.compile(f"{SPACE}+")


def header_fields(text: str | None) -> list[tuple[str, str]]:
    """The fields of a book's header in order: names in lower case, and whole values.

    A field's name is one to three words before a colon. Indented lines right
    behind it continue its value. The header ends at the first other line
    after a field, or where the body starts; what stands before the first field is skipped.
    """
    fields: list[tuple[str, list[str]]] = []
    continues = False
    for match in LINE.finditer((text or "").removeprefix("\ufeff")):
        line = match[0].rstrip("\r\n")
        if BODY.search(line):
            break
        field = FIELD.fullmatch(line)
        if BLANK.fullmatch(line):
            continues = False
        elif field:
            fields.append((field[1].lower(), [field[2]]))
            continues = True
        elif continues and line[0] in " \t":
            fields[-1][1].append(line)
        elif fields:
            break
    return [(name, SPACES.sub(" ", " ".join(parts)).strip(" ")) for name, parts in fields]


def book_header_fields(books: DataFrame) -> DataFrame:
    """``file_path, field_no, field, value``: every header field of each book, numbered from 1."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (path.as_py(), n, *field)
                for path, text in zip(batch.column(0), batch.column(1))
                for n, field in enumerate(header_fields(text.as_py()), 1)
            ]
            kinds = (pa.string(), pa.int32(), pa.string(), pa.string())
            columns = [pa.array(c, kind) for c, kind in zip(list(zip(*rows)) or [()] * 4, kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["file_path", "field_no", "field", "value"])

    return books.select("file_path", F.col("text")).mapInArrow(read, "file_path string, field_no int, field string, value string")

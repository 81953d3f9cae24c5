"""Whole header fields and decoding, on invented files."""

import os

import pytest

from leafmill.operators.headers import book_header_fields, header_fields
from leafmill.sources.decoding import decode_text, read_decoded_documents

HEADER = """\ufeffThe eBook of Something, by Someone

Title: The Long
   Road
\tHome
Subtitle:
Release Date: May 4,  2003 [EBook: 7]

Character set encoding: UTF-8
not a field: but: four words before a colon end the header
Language: English
"""


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_fields_are_whole(line_end):
    assert header_fields(HEADER.replace("\n", line_end)) == [
        ("title", "The Long Road Home"), ("subtitle", ""), ("release date", "May 4, 2003 [EBook: 7]"), ("character set encoding", "UTF-8"), ("not a field", "but: four words before a colon end the header"), ("language", "English")
    ]


def test_headers_end(spark):
    texts = {
        "other line": "A: 1\nplain\nB: 2",
        "marker": "*** START OF: x\nA: 1",
        "marker behind": "A: 1\n***\u00a0start of B: 2\nC: 3",
        "blank before more": "A: 1\n\n  more\nB: 2",
        "indented first": "  A: 0\nA: 1\n \u3000 \nB: 2 \u3000 x ",
        "null": None,
        "empty": "",
    }
    frame = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "file_path string, text string, value int")
    found = {(r["file_path"], r["field_no"], r["field"], r["value"]) for r in book_header_fields(frame).collect()}
    assert found == {("other line", 1, "a", "1"), ("marker behind", 1, "a", "1"), ("blank before more", 1, "a", "1"), ("indented first", 1, "a", "1"), ("indented first", 2, "b", "2 x")}


def test_texts_survive_their_character_set(spark, scratch):
    text = "naïve — Ünïcöde\r\n“x” \x81"
    files = {
        "utf": ("UTF-8", ("Character set encoding: Mac Roman\n" + text).encode()),
        "mac": ("Mac Roman", ("Character set encoding: Mac Roman\n" + text.replace("\x81", "")).encode("mac_roman")),
        "win": ("Windows-1252", ("Character set encoding: other\n" + text.replace("\x81", "")).encode("cp1252") + b"\x81"),
        "none": ("UTF-8", b""),
    }
    os.makedirs(f"{scratch}/in/below")
    for name, (_, content) in files.items():
        with open(f"{scratch}/in/below/{name}", "wb") as file:
            file.write(content)
        assert decode_text(content)[0] == files[name][0]
    found = {r["file_path"].rsplit("/", 1)[1]: (r["encoding"], r["text"]) for r in read_decoded_documents(spark, f"{scratch}/in").collect()}
    assert found["utf"][1].endswith(text) and found["win"][1].endswith(text) and found["mac"][1].endswith(text.replace("\x81", ""))
    assert {name: encoding for name, (encoding, _) in found.items() if name != "none"} == {n: e for n, (e, _) in files.items() if n != "none"}

"""Changes between copies and mentions of titles, on invented books."""

import datetime as dt
import random
from collections import Counter

import pytest

from leafmill.operators import editions
from leafmill.operators.mentions import title_mentions


def _longest(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        above, row = row, [0]
        for j, y in enumerate(b):
            row.append(above[j] + 1 if x == y else max(above[j + 1], row[j]))
    return row[-1]


@pytest.mark.parametrize("most_bits", [editions.MOST_BITS, 20])
def test_fewest_lines_change(monkeypatch, most_bits):
    monkeypatch.setattr(editions, "MOST_BITS", most_bits)
    draw = random.Random(5)
    for _ in range(400):
        old, new = ([draw.choice("abcdefg"[: draw.randint(1, 7)]) for _ in range(draw.randint(0, 24))] for _ in range(2))
        outside = [dict(enumerate(old, 1)), dict(enumerate(new, 1))]
        found = editions.changed_passages(old, new)
        for change, i, j, n in found:
            assert (change == "removed") == (j == 0) and (change == "inserted") == (i == 0)
            if change == "moved":
                assert old[i - 1 : i - 1 + n] == new[j - 1 : j - 1 + n]
            for start, lines in zip((i, j), outside):
                for k in range(n if start else 0):
                    del lines[start + k]  # fails if passages overlap
        assert list(outside[0].values()) == list(outside[1].values())
        common = sum((Counter(old) & Counter(new)).values())
        assert sum(n for *_, n in found) == len(old) + len(new) - _longest(old, new) - common


def test_successive_copies_are_compared(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    rows = [
        ("/b/1.txt", "1.txt", day(2), "one\r\ntwo\r\nthree\r\n"),
        ("/a/1.txt", "1.txt", day(2), "one\ntwo\nthree"),
        ("/c/1.txt", "1.txt", day(1), ""),
        ("/d/1.txt", "1.txt", day(3), "three\none\nnew\ntwo"),
        ("/b/2.txt", "2.txt", day(1), "alone"),
    ]
    books = spark.createDataFrame(rows, "file_path string, file_name string, modified_at timestamp, text string")
    found = {tuple(row) for row in editions.edition_changes(books).collect()}
    assert found == {
        ("1.txt", "/c/1.txt", "/a/1.txt", "inserted", 0, 1, 3),
        ("1.txt", "/b/1.txt", "/d/1.txt", "moved", 3, 1, 1),
        ("1.txt", "/b/1.txt", "/d/1.txt", "inserted", 0, 3, 1),
    }
    assert editions.edition_changes(books.limit(0)).count() == 0


def test_titles_are_found_in_other_books(spark):
    rows = [
        ("/1", "1.txt", "Title: A Day, a Day: A!\n\nbody"),
        ("/2", "2.txt", "Title: Two Words\n\nA day --\na DAY a day. A day, a"),
        ("/3", "1.txt", "a day a day a: a copy under the same name"),
        ("/4", "4.txt", "Title: a day a day a\n\na day a day a, its own title"),
        ("/5", "5.txt", "two words, a day a day"),
        ("/6", "6.txt", ""),
        ("/7", "7.txt", None),
    ]
    books = spark.createDataFrame(rows, "file_path string, file_name string, text string")
    assert [tuple(row) for row in title_mentions(books).collect()] == [("a day a day a", "/2", 3)]
    assert title_mentions(books.limit(0)).count() == 0

"""Names that mean one person, against comparing all pairs of invented names."""

import random

import pytest

from leafmill.operators import people


def one_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character makes the names equal."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def persons(names):
    root = {n: n for n in names}
    for _ in names:
        for a in names:
            for b in names:
                if one_apart(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("alphabet, length, n", [("ab", 7, 25), ("abc é", 5, 60), ("ab𝒳", 4, 40)])
def test_persons_equal_a_comparison_of_all_pairs(spark, alphabet, length, n):
    rng = random.Random(n)
    names = {"".join(rng.choices(alphabet, k=rng.randint(1, length))).strip() for _ in range(n)} - {""}
    names = {" ".join(x.split()) for x in names}
    books = spark.createDataFrame([(x, f"Title: t\r\nAuthor:  {x.upper()}\r\n") for x in names], "file_path string, text string")
    assert {r["name"]: r["person"] for r in people.resolve_authors(books).collect()} == persons(sorted(names))


def test_fields_are_split_into_names_in_order(spark):
    rows = {
        "a": "Author: Doe, Jane and Jo Roe\nAuthor: Other",
        "b": "author:\tJane   DOW\r\n",
        "c": "Author: One, Two, Three AND one, two, three and ",
        "d": "Author:\n\n  Next Line",
        "e": "no field",
        "f": None,
        "g": "Author: , ",
    }
    books = spark.createDataFrame(list(rows.items()), "file_path string, text string")
    found = {(r["file_path"], r["name"], r["person"]) for r in people.resolve_authors(books).collect()}
    assert found == {
        ("a", "jane doe", "jane doe"), ("a", "jo roe", "jo roe"), ("b", "jane dow", "jane doe"), ("c", "one, two, three", "one, two, three"), ("d", "next line", "next line")
    }
    assert people.resolve_authors(books.limit(0)).count() == 0

"""Finding which author names mean the same person.

Names that differ by one character are linked, and names joined by links are
one person. Links are found without comparing names in pairs: leaving out one
character at a time, two names that differ by one have a remainder in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafmill.operators.components import connected_components
from leafmill.session import cut_lineage

AUTHOR_LINE = r"(?iU)Author:\s*([^\r\n]+)"


def author_names(text: Column) -> Column:
    """The distinct lower-cased names in a book's author field; none without a field.

    Authors joined by "and" are several names, and ``Doe, Jane`` is ``jane doe``.
    """
    field = F.regexp_replace(F.regexp_extract(text, AUTHOR_LINE, 1), r"(?U)\s+", " ")
    swapped = lambda name: F.concat_ws(" ", F.trim(F.split(name, ",")[1]), F.trim(F.split(name, ",")[0]))
    in_order = lambda name: F.when(F.regexp_count(name, F.lit(",")) == 1, swapped(name)).otherwise(name)
    names = F.transform(F.split(field, "(?i) and "), lambda name: F.lower(F.trim(in_order(name))))
    return F.array_distinct(F.filter(names, lambda name: name != ""))


def one_character_links(names: DataFrame) -> DataFrame:
    """Pairs of ``name`` that connect all names differing by one inserted, deleted or replaced character.

    Every place of a name gives two keys, with and without the character that
    stands there. Names that share a key differ at that place alone, so each is
    linked with the smallest of them. Keys are hashes of what stands on both sides.
    """
    side = lambda start, length: F.xxhash64(F.substring("name", start, length))
    n = F.length("name")
    places = names.select("name", F.explode(F.sequence(F.lit(0), n)).alias("at"))
    before = side(F.lit(1), F.col("at"))
    key = lambda skipped: F.struct("at", before.alias("before"), side(F.col("at") + 1 + skipped, n).alias("after"))
    keys = places.select("name", F.explode(F.when(F.col("at") < n, F.array(key(0), key(1))).otherwise(F.array(key(0)))).alias("key"))
    shared = keys.groupBy("key").agg(F.min("name").alias("least"), F.max("name").alias("last")).where("least < last")
    return keys.join(shared, "key").where("name <> least").select("name", "least").distinct()


def resolve_authors(books: DataFrame) -> DataFrame:
    """``file_path, name, person`` for every name in each book's author field.

    ``person`` is the smallest of the names that a chain of one-character
    differences joins.
    """
    named = cut_lineage(books.select("file_path", F.explode(author_names(F.col("text"))).alias("name")))
    persons = connected_components(one_character_links(named.select("name").distinct()))
    found = named.join(persons.withColumnRenamed("node", "name"), "name", "left")
    return found.select("file_path", "name", F.coalesce("root", "name").alias("person"))

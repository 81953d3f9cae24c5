"""The author influence network.

Vertices are distinct (author, release year) pairs; a directed edge joins
two author-years of different authors released at most ``window`` years
apart, in both directions.

The edge list is quadratic in the authors of a year, so nothing here that
only needs degrees or sizes builds it:

* the edge count of an author-year is ``near(year) - own(author, year)``,
  where ``near`` counts all author-years within the window (a range window
  over the per-year histogram, one row per year) and ``own`` counts the
  author's own years within it (a range window partitioned by author, at
  most one row per year). Degrees are their sums per author.
* :func:`influence_edges`, when the edges themselves are wanted, is an
  equi-join on year (one side exploded over the window) with the other side
  salted, so that a year holding a third of all authors is spread over many
  tasks instead of one.

Years come from four-digit strings, so any table keyed by year alone has at
most 10,000 rows; those are the only tables broadcast or collected here.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leafmill.functions.header import extract_author, extract_release_date, extract_release_year, parse_release_date
from leafmill.operators.ranking import top_k

WINDOW = 5
# Author-years of one year and salt bucket joined in one task.
ROWS_PER_BUCKET = 20000


def authored_books(books: DataFrame) -> DataFrame:
    """``file_path, author, release_date`` of books with an author and a strict date."""
    t = F.col("text")
    return books.select(
        "file_path", extract_author(t).alias("author"), parse_release_date(t).alias("release_date")
    ).where(F.col("author").isNotNull() & F.col("release_date").isNotNull())


def author_years(authored: DataFrame) -> DataFrame:
    """Distinct ``author, release_year`` (int)."""
    return authored.select("author", F.year("release_date").cast("int").alias("release_year")).distinct()


def loose_author_years(books: DataFrame) -> DataFrame:
    """Distinct author-years with the year of the lenient metadata date.

    The author is extracted as for :func:`authored_books`; books without an
    author or without a four-digit year are left out.
    """
    t = F.col("text")
    year = F.nullif(extract_release_year(extract_release_date(t)), F.lit("")).try_cast("int")
    return (
        books.select(extract_author(t).alias("author"), year.alias("release_year"))
        .where(F.col("author").isNotNull() & F.col("release_year").isNotNull())
        .distinct()
    )


def year_histogram(ay: DataFrame) -> DataFrame:
    """``release_year, n``: author-years per year (at most one row per year)."""
    return ay.groupBy("release_year").agg(F.count("*").alias("n"))


def edges_per_author_year(ay: DataFrame, window: int = WINDOW) -> DataFrame:
    """``author, release_year, edges``: outgoing (= incoming) edges of each author-year."""
    hist = year_histogram(ay)
    near = hist.withColumn(
        "near", F.sum("n").over(Window.orderBy("release_year").rangeBetween(-window, window))
    ).select("release_year", "near")
    own = F.count("*").over(Window.partitionBy("author").orderBy("release_year").rangeBetween(-window, window))
    return (
        ay.withColumn("own", own)
        .join(F.broadcast(near), "release_year")
        .select("author", "release_year", (F.col("near") - F.col("own")).cast("bigint").alias("edges"))
    )


def author_degrees(ay: DataFrame, window: int = WINDOW) -> DataFrame:
    """``author, in_degree, out_degree`` without building the edge list.

    The band is symmetric, so in-degree equals out-degree. Authors without
    an edge are absent.
    """
    degrees = (
        edges_per_author_year(ay, window)
        .groupBy("author")
        .agg(F.sum("edges").cast("bigint").alias("degree"))
        .where(F.col("degree") > 0)
    )
    return degrees.select("author", F.col("degree").alias("in_degree"), F.col("degree").alias("out_degree"))


def salt_buckets(ay: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """How many salt buckets keep the busiest year under ``rows_per_bucket`` per task."""
    busiest = year_histogram(ay).agg(F.max("n")).first()[0] or 0
    return max(1, math.ceil(busiest / rows_per_bucket))


def influence_edges(ay: DataFrame, window: int = WINDOW, buckets: int | None = None) -> DataFrame:
    """``author1, author2, year1, year2`` for every pair of author-years of
    different authors at most ``window`` years apart, both directions.

    Both sides of a year are split into ``buckets`` by author, and every two
    buckets meet in a join key of their own, so that no key holds a whole year.
    """
    if buckets is None:
        buckets = salt_buckets(ay)
    bucket = F.pmod(F.xxhash64("author"), F.lit(buckets)).cast("int")
    every_bucket = F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))
    right = ay.select(
        F.col("author").alias("author2"), F.col("release_year").alias("year2"), bucket.alias("bucket2"), every_bucket.alias("bucket1")
    )
    left = ay.select(
        F.col("author").alias("author1"),
        F.col("release_year").alias("year1"),
        bucket.alias("bucket1"),
        F.explode(F.sequence(F.col("release_year") - window, F.col("release_year") + window)).alias("year2"),
    ).withColumn("bucket2", every_bucket)
    return left.join(right, ["year2", "bucket1", "bucket2"]).where(F.col("author1") != F.col("author2")).select(
        "author1", "author2", "year1", "year2"
    )


def decade_edges(ay: DataFrame, window: int = WINDOW) -> DataFrame:
    """``decade, author1, author2, year1, year2``: the edges within one decade, named by its first year."""
    decade = lambda year: (F.floor(F.col(year) / 10) * 10).cast("int")
    edges = influence_edges(ay, window).where(decade("year1") == decade("year2"))
    return edges.select(decade("year1").alias("decade"), "author1", "author2", "year1", "year2")


def in_degree(edges: DataFrame) -> DataFrame:
    """``author, in_degree``: edge rows per ``author2``."""
    return edges.groupBy(F.col("author2").alias("author")).agg(F.count("*").alias("in_degree"))


def out_degree(edges: DataFrame) -> DataFrame:
    """``author, out_degree``: edge rows per ``author1``."""
    return edges.groupBy(F.col("author1").alias("author")).agg(F.count("*").alias("out_degree"))


def degrees_from_edges(edges: DataFrame) -> DataFrame:
    """``author, in_degree, out_degree`` of any edge list; gaps are 0."""
    return in_degree(edges).join(out_degree(edges), "author", "full").select(
        "author",
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
    )


def network_summary(ay: DataFrame, window: int = WINDOW) -> DataFrame:
    """``valid_records, connections``: author-years and edges, in one aggregate."""
    return edges_per_author_year(ay, window).agg(
        F.count("*").alias("valid_records"),
        F.coalesce(F.sum("edges"), F.lit(0)).cast("bigint").alias("connections"),
    )


def most_connected(degrees: DataFrame, by: str, k: int = 5) -> DataFrame:
    """``rank, author, in_degree, out_degree``: top k by ``by``, ties by author."""
    return top_k(degrees, k, [F.desc(by), F.asc("author")]).select("rank", "author", "in_degree", "out_degree")


def books_per_author(books: DataFrame) -> DataFrame:
    """``author, n_books, n_dated, first_year, last_year`` per extracted author."""
    t = F.col("text")
    rows = books.select(extract_author(t).alias("author"), parse_release_date(t).alias("d")).where(
        F.col("author").isNotNull()
    )
    return rows.groupBy("author").agg(
        F.count("*").alias("n_books"),
        F.count("d").alias("n_dated"),
        F.min(F.year("d")).cast("int").alias("first_year"),
        F.max(F.year("d")).cast("int").alias("last_year"),
    )


def author_name_variants(books: DataFrame) -> DataFrame:
    """``author_key, author, n_books``: spellings of one author that differ only by case or spacing.

    ``author_key`` is the lower-cased name with spaces removed; only keys
    spelled in more than one way are listed, one row per spelling.
    """
    authors = books.select(extract_author("text").alias("author")).where(F.col("author").isNotNull())
    keyed = authors.select(F.regexp_replace(F.lower("author"), " ", "").alias("author_key"), "author")
    spellings = keyed.groupBy("author_key", "author").agg(F.count("*").alias("n_books"))
    multi = spellings.groupBy("author_key").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("author_key")
    return spellings.join(multi, "author_key").select("author_key", "author", "n_books")

"""Author network jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafmill.functions.header import (
    AUTHOR_SQL,
    RELEASE_DATE_LINE_SQL,
    RELEASE_DATE_TEXT_SQL,
    strict_date_sql,
)
from leafmill.operators import cores, graph, influence, network as nw, people
from leafmill.plans._common import books, report
from leafmill.session import cut_lineage, run_dir


def _authored(spark: SparkSession, data_dir: str) -> DataFrame:
    return nw.authored_books(books(spark, data_dir))


def _author_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return nw.author_years(_authored(spark, data_dir))


def authored_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books with an author and a strict release date."""
    return _authored(spark, data_dir)


def author_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct author and release-year pairs, the network's vertices."""
    return _author_years(spark, data_dir)


def influence_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every directed edge between author-years of different authors within five years."""
    return nw.influence_edges(_author_years(spark, data_dir).persist())


def network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author-years and edges of the network, without building the edges."""
    return nw.network_summary(_author_years(spark, data_dir))


def author_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In- and out-degree of every author with an edge."""
    return nw.author_degrees(_author_years(spark, data_dir))


def in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming edges per author."""
    return author_degrees(spark, data_dir).select("author", "in_degree")


def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing edges per author."""
    return author_degrees(spark, data_dir).select("author", "out_degree")


def most_influenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five authors with the most incoming edges."""
    return nw.most_connected(author_degrees(spark, data_dir), "in_degree", 5)


def most_influential(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five authors with the most outgoing edges."""
    return nw.most_connected(author_degrees(spark, data_dir), "out_degree", 5)


def author_network_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Report network size, then the k most influenced and most influential authors.

    Stops with an error when no book yields an author-year.
    """
    ay = _author_years(spark, data_dir).persist()
    summary = nw.network_summary(ay).first()
    if not summary["valid_records"]:
        raise ValueError("no valid author-year: no book has both an author and a strict release date")
    report("author_network", valid_records=summary["valid_records"], connections=summary["connections"])
    degrees = nw.author_degrees(ay).persist()
    ins = nw.most_connected(degrees, "in_degree", k).withColumn("ranking", F.lit("in"))
    outs = nw.most_connected(degrees, "out_degree", k).withColumn("ranking", F.lit("out"))
    return ins.unionByName(outs).select("ranking", "rank", "author", "in_degree", "out_degree")


def author_network_by_decade(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Degrees of each author within every decade, to compare periods of the network.

    The edges are written to ``output`` (a fresh folder unless given) with
    their decade; author-years and edges per decade are logged.
    """
    output = output or run_dir(spark, "author_network_by_decade")
    ay = cut_lineage(_author_years(spark, data_dir))
    nw.decade_edges(ay).write.parquet(output)
    edges = spark.read.parquet(output)
    # Every edge has its mirror image in the same decade, so both degrees are equal.
    degrees = edges.groupBy("decade", F.col("author1").alias("author")).agg(F.count("*").alias("in_degree"))
    sizes = ay.groupBy((F.floor(F.col("release_year") / 10) * 10).cast("int").alias("decade")).count()
    n_edges = edges.groupBy("decade").count()
    report(
        "author_network_by_decade",
        edge_table=output,
        author_years=dict(tuple(r) for r in sizes.orderBy("decade").collect()),
        edges=dict(tuple(r) for r in n_edges.orderBy("decade").collect()),
    )
    return degrees.withColumn("out_degree", F.col("in_degree"))


def author_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors scored by the influence that later authors within five years pass on to them."""
    return influence.influence_rank(_author_years(spark, data_dir))


def author_network_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """How tightly each author is tied into a group of authors who released books within five years."""
    return cores.author_cores(_author_years(spark, data_dir))


def resolve_authors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every author name in the book headers, and the person it belongs to."""
    return people.resolve_authors(books(spark, data_dir))


def books_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books, dated books and first and last release year per extracted author."""
    return nw.books_per_author(books(spark, data_dir, ["text"]))


def author_degrees_loose_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degrees when the year comes from the lenient metadata release date."""
    return nw.author_degrees(nw.loose_author_years(books(spark, data_dir, ["text"])))


def author_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author spellings that differ only by case or spacing, with their book counts."""
    return nw.author_name_variants(books(spark, data_dir, ["text"]))


def author_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected parts of the network, labelled by their smallest author."""
    return graph.author_components(_author_years(spark, data_dir))


def author_hop_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest edges from the author with the most dated books to every reachable author."""
    authored = _authored(spark, data_dir).persist()
    return graph.hop_distance_from_top_author(authored, nw.author_years(authored))


# ---------------------------------------------------------------------------
# The same results stated in DuckDB SQL (edges by a plain band self-join);
# the tests compare each job with it.

_NETWORK_CTE = f"""
WITH f AS (SELECT file_path, {AUTHOR_SQL} AS author, {RELEASE_DATE_LINE_SQL} AS date_line FROM book_files),
all_books AS (SELECT file_path, author, {strict_date_sql('date_line')} AS release_date FROM f),
ab AS (SELECT file_path, author, release_date FROM all_books WHERE author IS NOT NULL AND release_date IS NOT NULL),
ay AS (SELECT DISTINCT author, CAST(year(release_date) AS INTEGER) AS release_year FROM ab),
edges AS (
  SELECT a.author AS author1, b.author AS author2, a.release_year AS year1, b.release_year AS year2
  FROM ay a JOIN ay b ON a.author <> b.author AND abs(a.release_year - b.release_year) <= 5),
ins AS (SELECT author2 AS author, count(*) AS in_degree FROM edges GROUP BY author2),
outs AS (SELECT author1 AS author, count(*) AS out_degree FROM edges GROUP BY author1),
degrees AS (
  SELECT coalesce(ins.author, outs.author) AS author, coalesce(in_degree, 0) AS in_degree,
         coalesce(out_degree, 0) AS out_degree
  FROM ins FULL JOIN outs ON ins.author = outs.author)
"""

AUTHORED_BOOKS_SQL = _NETWORK_CTE + "SELECT * FROM ab"
AUTHOR_YEARS_SQL = _NETWORK_CTE + "SELECT * FROM ay"
INFLUENCE_EDGES_SQL = _NETWORK_CTE + "SELECT * FROM edges"
NETWORK_SUMMARY_SQL = _NETWORK_CTE + """
SELECT (SELECT count(*) FROM ay) AS valid_records, (SELECT count(*) FROM edges) AS connections
"""
IN_DEGREE_SQL = _NETWORK_CTE + "SELECT * FROM ins"
OUT_DEGREE_SQL = _NETWORK_CTE + "SELECT * FROM outs"
AUTHOR_DEGREES_SQL = _NETWORK_CTE + "SELECT * FROM degrees"


def _top_sql(by: str) -> str:
    return _NETWORK_CTE + f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY {by} DESC, author) AS INTEGER) AS rank, author, in_degree, out_degree
  FROM degrees)
WHERE rank <= 5
"""


AUTHOR_NETWORK_BY_DECADE_SQL = _NETWORK_CTE + """
SELECT CAST(year1 // 10 * 10 AS INTEGER) AS decade, author1 AS author, count(*) AS in_degree, count(*) AS out_degree
FROM edges WHERE year1 // 10 = year2 // 10 GROUP BY ALL
"""
MOST_INFLUENCED_SQL = _top_sql("in_degree")
MOST_INFLUENTIAL_SQL = _top_sql("out_degree")
AUTHOR_NETWORK_SQL = (
    "SELECT 'in' AS ranking, * FROM (" + MOST_INFLUENCED_SQL + ") UNION ALL SELECT 'out' AS ranking, * FROM ("
    + MOST_INFLUENTIAL_SQL + ")"
)
BOOKS_PER_AUTHOR_SQL = _NETWORK_CTE + """
SELECT author, count(*) AS n_books, count(release_date) AS n_dated,
       CAST(min(year(release_date)) AS INTEGER) AS first_year, CAST(max(year(release_date)) AS INTEGER) AS last_year
FROM all_books WHERE author IS NOT NULL GROUP BY author
"""
AUTHOR_DEGREES_LOOSE_DATES_SQL = f"""
WITH f AS (
  SELECT {AUTHOR_SQL} AS author,
         TRY_CAST(nullif(regexp_extract({RELEASE_DATE_TEXT_SQL}, '([0-9]{{4}})', 1), '') AS INTEGER) AS release_year
  FROM book_files),
ay AS (SELECT DISTINCT author, release_year FROM f WHERE author IS NOT NULL AND release_year IS NOT NULL),
edges AS (
  SELECT a.author AS author1, b.author AS author2
  FROM ay a JOIN ay b ON a.author <> b.author AND abs(a.release_year - b.release_year) <= 5)
SELECT author1 AS author, count(*) AS in_degree, count(*) AS out_degree FROM edges GROUP BY author1
"""
AUTHOR_NAME_VARIANTS_SQL = _NETWORK_CTE + """,
sp AS (SELECT replace(lower(author), ' ', '') AS author_key, author, count(*) AS n_books
       FROM all_books WHERE author IS NOT NULL GROUP BY ALL)
SELECT * FROM sp WHERE author_key IN (SELECT author_key FROM sp GROUP BY author_key HAVING count(*) > 1)
"""

"""Book metadata: header fields per book and their distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafmill.functions.header import (
    extract_author,
    extract_encoding,
    extract_language,
    extract_release_date,
    extract_release_year,
    extract_title,
    parse_release_date,
)
from leafmill.operators.ranking import top_k

METADATA_COLUMNS = ["title", "release_date", "language", "encoding", "release_year"]


def book_metadata(books: DataFrame, key: str = "file_path", text: str = "text", keep=()) -> DataFrame:
    """One row per book: ``key, keep..., title, release_date, language, encoding, release_year``.

    Nothing is filtered; a missing field is ''.
    """
    t = F.col(text)
    return books.select(
        key,
        *keep,
        extract_title(t).alias("title"),
        extract_release_date(t).alias("release_date"),
        extract_language(t).alias("language"),
        extract_encoding(t).alias("encoding"),
    ).withColumn("release_year", extract_release_year("release_date"))


def books_per_year(meta: DataFrame) -> DataFrame:
    """``release_year, count``, ascending by year string ('' first)."""
    return meta.groupBy("release_year").agg(F.count("*").alias("count")).orderBy("release_year")


def top_languages(meta: DataFrame, k: int = 5) -> DataFrame:
    """``rank, language, count`` of the k most common language values."""
    counts = meta.groupBy("language").agg(F.count("*").alias("count"))
    return top_k(counts, k, [F.desc("count"), F.asc("language")]).select("rank", "language", "count")


def avg_title_length(meta: DataFrame) -> DataFrame:
    """Mean title length in code points; '' counts as 0; NULL for no books."""
    return meta.agg(F.avg(F.char_length("title")).cast("double").alias("avg_title_length"))


def title_length_by_language(meta: DataFrame) -> DataFrame:
    """``language, n_books, avg_title_length, max_title_length`` per language value."""
    length = F.char_length("title")
    return meta.groupBy("language").agg(
        F.count("*").alias("n_books"),
        F.avg(length).cast("double").alias("avg_title_length"),
        F.max(length).cast("int").alias("max_title_length"),
    )


def encoding_by_language(meta: DataFrame) -> DataFrame:
    """Books per (language, encoding), with per-language subtotals and a grand total.

    Subtotal rows carry NULL in the rolled-up columns.
    """
    return meta.rollup("language", "encoding").agg(F.count("*").alias("count"))


def title_length_quantiles(meta: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate title-length quantiles: ``quantile, approx_length``.

    A mergeable quantile sketch per task; the rank error is at most
    ``N / accuracy``.
    """
    qs = [float(q) for q in quantiles]
    est = meta.agg(
        F.percentile_approx(F.char_length("title"), qs, accuracy).alias("values")
    )
    return est.select(
        F.posexplode("values").alias("i", "approx_length")
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("quantile"),
        F.col("approx_length").cast("int").alias("approx_length"),
    )


def corpus_summary(books: DataFrame) -> DataFrame:
    """``n_rows, n_files, n_nonempty`` of a corpus of whole files."""
    return books.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("file_name").alias("n_files"),
        F.count_if(F.col("text").rlike(r"(?U)[^\s\x{FEFF}]")).alias("n_nonempty"),
    )


def header_completeness(books: DataFrame) -> DataFrame:
    """How many books miss each header field."""
    t = F.col("text")
    fields = books.select(
        extract_title(t).alias("title"),
        extract_release_date(t).alias("release_date"),
        extract_language(t).alias("language"),
        extract_encoding(t).alias("encoding"),
        extract_author(t).alias("author"),
        parse_release_date(t).alias("strict_date"),
    )
    return fields.agg(
        F.count("*").alias("n_books"),
        F.count_if(F.col("title") == "").alias("no_title"),
        F.count_if(F.col("release_date") == "").alias("no_release_date"),
        F.count_if(F.col("language") == "").alias("no_language"),
        F.count_if(F.col("encoding") == "").alias("no_encoding"),
        F.count_if(F.col("author").isNull()).alias("no_author"),
        F.count_if(F.col("strict_date").isNull()).alias("no_strict_date"),
    )


def release_year_agreement(books: DataFrame) -> DataFrame:
    """Lenient metadata year against the strict network date, counted by outcome."""
    t = F.col("text")
    loose = F.nullif(extract_release_year(extract_release_date(t)), F.lit("")).try_cast("int")
    strict = F.year(parse_release_date(t))
    years = books.select(loose.alias("loose"), strict.alias("strict"))
    outcome = (
        F.when(F.col("loose").isNotNull() & F.col("strict").isNotNull(),
               F.when(F.col("loose") == F.col("strict"), "same").otherwise("differ"))
        .when(F.col("loose").isNotNull(), "loose_only")
        .when(F.col("strict").isNotNull(), "strict_only")
        .otherwise("neither")
    )
    return years.groupBy(outcome.alias("outcome")).agg(F.count("*").alias("count"))


def latest_versions(books: DataFrame) -> DataFrame:
    """One row per ``file_name``: the newest copy and the number of copies.

    Newest is the latest ``modified_at``, then the larger ``file_path``. The
    choice is an aggregate (``max`` of a struct), so a name with many copies
    is reduced per task before the shuffle.
    """
    best = F.max(F.struct("modified_at", "file_path", "file_size"))
    return books.groupBy("file_name").agg(best.alias("b"), F.count("*").alias("n_copies")).select(
        "file_name",
        F.col("b.file_path").alias("file_path"),
        F.col("b.modified_at").alias("modified_at"),
        F.col("b.file_size").alias("file_size"),
        "n_copies",
    )


def exact_duplicates(books: DataFrame) -> DataFrame:
    """``file_path, file_name, copy_group, n_copies`` for books whose text occurs more than once.

    Texts are compared by SHA-256; ``copy_group`` is the smallest path holding
    the same text. The groups are aggregates (min, count), so a text copied a
    million times is reduced per task before the shuffle.
    """
    hashed = books.select("file_path", "file_name", F.sha2(F.col("text"), 256).alias("digest"))
    groups = hashed.groupBy("digest").agg(
        F.min("file_path").alias("copy_group"), F.count("*").alias("n_copies")
    ).where(F.col("n_copies") > 1).persist()
    # One row per copy group; broadcast when a count shows it fits, so a
    # group holding a large share of all books does not skew the join.
    small = groups.count() <= 2_000_000
    return hashed.join(F.broadcast(groups) if small else groups, "digest").select(
        "file_path", "file_name", "copy_group", "n_copies"
    )


def tree_of(path) -> "F.Column":
    """The top folder below ``/corpus/`` of a path (``books`` or ``mirror``)."""
    return F.regexp_extract(path, r"^/corpus/([^/]+)/", 1)


def mirror_changes(meta: DataFrame) -> DataFrame:
    """Per file name held in more than one folder tree: copies and distinct header values.

    ``meta`` carries ``file_path, file_name`` and the metadata columns. A
    value above 1 in an ``n_*`` column means the copies disagree on it.
    """
    return (
        meta.withColumn("tree", tree_of(F.col("file_path")))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_copies"),
            F.count_distinct("tree").alias("n_trees"),
            F.count_distinct("title").alias("n_titles"),
            F.count_distinct("release_date").alias("n_release_dates"),
            F.count_distinct("language").alias("n_languages"),
            F.count_distinct("encoding").alias("n_encodings"),
        )
        .where(F.col("n_trees") > 1)
    )

"""TF-IDF features of books, as long-form tables instead of sparse vectors.

Features are rows ``(doc, term, tf, weight)``: a book's vector is its rows,
so similarity becomes a join on ``term`` and an aggregate, and no vector of
vocabulary size is ever built.

The model follows Spark ML's defaults (``CountVectorizer`` then ``IDF``):
the vocabulary is the ``size`` terms with the most occurrences (ties by
term), and ``idf = ln((N + 1) / (df + 1))`` with N counting every document,
empty ones included.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leafmill.functions.stopwords import ENGLISH_STOP_WORDS
from leafmill.functions.text import END_MARKER, START_MARKER, clean_text, remove_stop_words, split_clean_text
from leafmill.operators.ranking import number_rows, top_k_per_group
from leafmill.sources.tables import text_pieces

VOCAB_SIZE = 262144
# Vocabularies up to this many terms are broadcast to the feature joins.
BROADCAST_TERMS = 2_000_000


def clean_books(books: DataFrame, key: str = "file_path", text: str = "text") -> DataFrame:
    """``key, clean_text``: header and footer stripped, lower-case words."""
    return books.select(key, clean_text(F.col(text)).alias("clean_text"))


def terms_of(text) -> "F.Column":
    """Terms of a text: cleaned, split, English stop words removed."""
    return remove_stop_words(split_clean_text(clean_text(text)), lowered=True)


def book_terms(books: DataFrame, key: str = "file_path", text: str = "text") -> DataFrame:
    """``key, terms``: each book's term list, order and repeats kept."""
    return books.select(key, terms_of(F.col(text)).alias("terms"))


def term_counts(books: DataFrame, key: str = "file_path", text: str = "text") -> DataFrame:
    """``key, term, tf``: occurrences of each term in each document.

    The texts are dealt by ``key`` in pieces of bounded size, so that a task's
    counts fit into memory and need no shuffle of their own.
    """
    return (
        books.select(key, text)
        .repartition(text_pieces(books, text), key)
        .select(key, F.explode(terms_of(F.col(text))).alias("term"))
        .groupBy(key, "term")
        .agg(F.count("*").alias("tf"))
    )


def term_stats(tf: DataFrame, min_df: int = 1) -> DataFrame:
    """``term, corpus_count, df`` over a term-count table."""
    return (
        tf.groupBy("term")
        .agg(F.sum("tf").cast("bigint").alias("corpus_count"), F.count("*").alias("df"))
        .where(F.col("df") >= min_df)
    )


def vocabulary(tf: DataFrame, size: int = VOCAB_SIZE, min_df: int = 1) -> DataFrame:
    """``term, corpus_count, df`` of the ``size`` most frequent terms, ties by term.

    When there are more terms than ``size``, the cut-off count comes from a
    histogram of counts (one row per distinct count), every term above it is
    kept, and the terms at the cut-off are numbered in byte order with a
    distributed numbering; no step sorts the whole term table in one task.
    """
    return most_frequent(term_stats(tf, min_df), size)[0]


def most_frequent(stats: DataFrame, size: int) -> tuple[DataFrame, int]:
    """The rows of the ``size`` most frequent terms of ``term, corpus_count, df``, and their number."""
    stats = stats.persist()
    n_terms = stats.count()
    if n_terms <= size:
        return stats, n_terms
    hist = stats.groupBy("corpus_count").agg(F.count("*").alias("n"))
    running = F.sum("n").over(Window.orderBy(F.desc("corpus_count")).rowsBetween(Window.unboundedPreceding, 0))
    cut = (
        hist.withColumn("upto", running)
        .where(F.col("upto") >= size)
        .orderBy("upto")
        .select("corpus_count", (F.col("upto") - F.col("n")).alias("above"))
        .first()
    )
    threshold, above = cut["corpus_count"], cut["above"]
    ties = number_rows(stats.where(F.col("corpus_count") == threshold), ["term"])
    keep_ties = ties.where(F.col("position") < size - above).drop("position")
    return stats.where(F.col("corpus_count") > threshold).unionByName(keep_ties), size


def inverse_document_frequency(vocab: DataFrame, n_docs: int) -> DataFrame:
    """``term, df, idf`` with ``idf = ln((n_docs + 1) / (df + 1))``."""
    return vocab.select(
        "term", "df", F.ln((F.lit(n_docs) + 1) / (F.col("df") + 1)).cast("double").alias("idf")
    )


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_TERMS else df


@dataclass
class TfidfModel:
    """A fitted vocabulary and IDF table; both have one row per kept term."""

    idf: DataFrame
    n_docs: int
    n_terms: int
    capped: bool

    def weigh(self, tf: DataFrame, key: str = "file_path") -> DataFrame:
        """``key, term, tf, weight`` for a term-count table; out-of-vocabulary terms drop."""
        idf = _small(self.idf.select("term", "idf"), self.n_terms)
        return tf.join(idf, "term").select(
            key, "term", "tf", (F.col("tf") * F.col("idf")).cast("double").alias("weight")
        )


def fit_tfidf(tf: DataFrame, n_docs: int, size: int = VOCAB_SIZE, min_df: int = 1) -> TfidfModel:
    """Fit vocabulary and IDF on a term-count table of ``n_docs`` documents."""
    return model_of(term_stats(tf, min_df), n_docs, size)


def model_of(stats: DataFrame, n_docs: int, size: int = VOCAB_SIZE) -> TfidfModel:
    """The model of ``n_docs`` documents whose terms have the counts ``term, corpus_count, df``."""
    vocab, n_terms = most_frequent(stats, size)
    idf = inverse_document_frequency(vocab, n_docs)
    return TfidfModel(idf=idf, n_docs=n_docs, n_terms=n_terms, capped=n_terms >= size)


def term_frequencies(tf: DataFrame, vocab: DataFrame, key: str = "file_path") -> DataFrame:
    """``key, term, tf`` for vocabulary terms only."""
    return tf.join(vocab.select("term"), "term", "left_semi").select(key, "term", "tf")


def tfidf(books: DataFrame, key: str = "file_path", text: str = "text", size: int = VOCAB_SIZE) -> tuple[TfidfModel, DataFrame]:
    """Fit the model on ``books`` and return it with the weight rows ``key, term, tf, weight``."""
    tf = term_counts(books, key, text).persist()
    model = fit_tfidf(tf, books.count(), size)
    return model, model.weigh(tf, key)


def top_terms(weights: DataFrame, k: int = 10, key: str = "file_path") -> DataFrame:
    """``key, rank, term, weight``: each document's k heaviest terms (9-decimal ties by term)."""
    order = [F.desc(F.round("weight", 9)), F.asc("term")]
    return top_k_per_group(weights, k, [key], order).select(key, "rank", "term", "weight")


def stop_word_share(books: DataFrame, key: str = "file_path", text: str = "text") -> DataFrame:
    """``key, n_words, n_stop, share`` of the cleaned words that are stop words."""
    words = split_clean_text(clean_text(F.col(text)))
    stop = [w.lower() for w in ENGLISH_STOP_WORDS]
    counted = books.select(
        key,
        F.size(words).cast("bigint").alias("n_words"),
        F.size(F.filter(words, lambda t: t.isin(stop))).cast("bigint").alias("n_stop"),
    )
    return counted.withColumn(
        "share", F.when(F.col("n_words") > 0, F.col("n_stop") / F.col("n_words")).cast("double")
    )


def small_per_file(df: DataFrame, limit: int = BROADCAST_TERMS) -> DataFrame:
    """Broadcast a per-file table when a count shows it is small."""
    return F.broadcast(df) if df.count() <= limit else df


def _with_whole_markers(lines: DataFrame, key: str) -> DataFrame:
    """``key, offset, line``, with ``***`` put before ``START OF`` or ``END OF`` where it ends the line before.

    Blank lines may stand in between. Only files that hold both parts have
    their lines numbered, without the texts.
    """
    tail, head = F.col("line").rlike(r"(?U)\*\*\*\s*$"), F.col("line").rlike(r"(?iU)^\s*(?:START|END) OF")
    parts = lines.where(F.col("line").rlike(r"(?U)\S")).select(key, "offset", tail.alias("tail"), head.alias("head"))
    split = parts.groupBy(key).agg(F.bool_or("tail").alias("tail"), F.bool_or("head").alias("head")).where("tail AND head")
    numbered = number_rows(parts.join(split, key, "left_semi"), ["offset"], group=[key])
    before = numbered.where("tail").select(key, (F.col("position") + 1).alias("position"))
    marked = numbered.where("head").join(before, [key, "position"], "left_semi").select(key, "offset", F.lit("***").alias("stars"))
    return lines.join(small_per_file(marked), [key, "offset"], "left").select(key, "offset", F.concat(F.coalesce("stars", F.lit("")), "line").alias("line"))


def line_term_counts(lines: DataFrame, key: str = "file_path") -> DataFrame:
    """``key, term, tf`` of documents given as lines, without assembling any document.

    A document is its distinct lines (by ``offset``) joined in offset order.
    Header and footer stripping works on line positions: per file, the first
    line holding a START marker and the first later line holding a START or
    END marker (two small per-file aggregates) bound the kept region, and
    each line keeps its own part of it. Lines are then cleaned and split on
    their own, which gives the same terms as cleaning the joined text.
    """
    any_marker = r"(?iU)\*\*\*\s*(?:START|END) OF"
    # The distinct lines feed the marker passes and the main pass, so they are computed once.
    d = lines.select(key, "offset", "line").dropDuplicates([key, "offset"]).persist()
    d = _with_whole_markers(d, key)
    line = F.col("line")
    after_start = F.get(F.split(line, START_MARKER, 2), 1)
    first_start = (
        d.where(line.rlike(START_MARKER))
        .groupBy(key)
        .agg(F.min(F.struct(F.col("offset").alias("o"), after_start.rlike(any_marker).alias("m"))).alias("s"))
        .select(key, F.col("s.o").alias("s_off"), F.col("s.m").alias("s_marker"))
    )
    d = d.join(small_per_file(first_start), key, "left")
    cut_candidate = F.when(
        F.col("s_off").isNull(), line.rlike(END_MARKER)
    ).otherwise((F.col("offset") > F.col("s_off")) & line.rlike(any_marker))
    cut = d.where(cut_candidate).groupBy(key).agg(F.min("offset").alias("c_off"))
    d = d.join(small_per_file(cut), key, "left")
    before_marker = F.get(F.split(line, any_marker, 2), 0)
    off, s_off, c_off = F.col("offset"), F.col("s_off"), F.col("c_off")
    kept = (
        F.when(s_off.isNull() & (c_off.isNull() | (off < c_off)), line)
        .when(s_off.isNull() & (off == c_off), before_marker)
        .when(s_off.isNull(), F.lit(None))
        .when(off < s_off, F.lit(None))
        .when((off == s_off) & F.col("s_marker"), F.get(F.split(after_start, any_marker, 2), 0))
        .when(off == s_off, after_start)
        .when(F.col("s_marker"), F.lit(None))
        .when(c_off.isNull() | (off < c_off), line)
        .when(off == c_off, before_marker)
    )
    cleaned = F.trim(F.regexp_replace(F.lower(kept), r"[^\p{L}\p{N}_]+", " "))
    terms = remove_stop_words(split_clean_text(cleaned), lowered=True)
    # Exploded as an expression: dropped lines give a NULL list and no rows,
    # and no inferred filter re-runs the cleaning below the projection.
    return (
        d.select(key, F.explode(terms).alias("term"))
        .groupBy(key, "term")
        .agg(F.count("*").alias("tf"))
    )


def lexical_diversity(tf: DataFrame, key: str = "file_path") -> DataFrame:
    """``key, n_terms, n_distinct, diversity``: distinct terms over term occurrences per document."""
    return tf.groupBy(key).agg(
        F.sum("tf").cast("bigint").alias("n_terms"), F.count("*").alias("n_distinct")
    ).withColumn("diversity", (F.col("n_distinct") / F.col("n_terms")).cast("double"))

"""TF-IDF and book-similarity jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafmill.functions.header import (
    AUTHOR_SQL,
    LANGUAGE_SQL,
    RELEASE_DATE_TEXT_SQL,
    TITLE_SQL,
    UNICODE_SPACE_SQL,
    extract_author,
    extract_language,
    extract_release_date,
    extract_release_year,
)
from leafmill.functions.stopwords import ENGLISH_STOP_WORDS
from leafmill.functions.text import clean_text, split_clean_text
from leafmill.operators import allpairs, attribution, lsh, mentions, similarity as sim, tfidf
from leafmill.operators.ranking import top_k_per_group
from leafmill.operators.wordcount import adjacent_pairs, pair_lift
from leafmill.plans._common import books, report, text_lines
from leafmill.session import cut_lineage, run_dir
from leafmill.sources.tables import load_table

TARGET = "10.txt"


@dataclass
class Features:
    """A corpus with its fitted model and feature rows."""

    books: DataFrame
    tf: DataFrame
    model: tfidf.TfidfModel
    weights: DataFrame


def fit_books(spark: SparkSession, data_dir: str, size: int = tfidf.VOCAB_SIZE) -> Features:
    """Term counts, vocabulary, IDF and weights of the book corpus."""
    bk = books(spark, data_dir, ["file_path", "file_name", "modified_at", "text"], spread=False)
    tf = tfidf.term_counts(bk).persist()
    n_docs = load_table(spark, data_dir, "book_files", ["file_path"]).count()
    model = tfidf.fit_tfidf(tf, n_docs, size)
    weights = model.weigh(tf).persist()
    return Features(bk.drop("text"), tf, model, weights)


def clean_book_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each book's body, header and footer stripped, as lower-case words."""
    return tfidf.clean_books(books(spark, data_dir))


def book_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each book's terms: cleaned words without English stop words."""
    return tfidf.book_terms(books(spark, data_dir))


def adjacent_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of neighbouring words in the cleaned books, and how much they exceed chance."""
    words = split_clean_text(clean_text("text"))
    return pair_lift(books(spark, data_dir, ["text"]).select(F.inline(adjacent_pairs(words))))


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent terms of the corpus with corpus and document counts."""
    tf = tfidf.term_counts(books(spark, data_dir, spread=False))
    return tfidf.vocabulary(tf)


def inverse_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDF of every vocabulary term over the book corpus."""
    return fit_books(spark, data_dir).model.idf


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw counts of vocabulary terms per book."""
    return fit_books(spark, data_dir).weights.select("file_path", "term", "tf")


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weight of each vocabulary term in each book."""
    return fit_books(spark, data_dir).weights


def top_terms_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten heaviest TF-IDF terms of each book."""
    return tfidf.top_terms(fit_books(spark, data_dir).weights, 10)


def lexical_diversity_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term occurrences, distinct terms and their ratio per book (stop words removed)."""
    return tfidf.lexical_diversity(tfidf.term_counts(books(spark, data_dir, spread=False)))


def stop_word_share_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of stop words among each book's cleaned words."""
    return tfidf.stop_word_share(books(spark, data_dir))


def vocabulary_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books, distinct terms and term occurrences per extracted language value."""
    bk = books(spark, data_dir).select(extract_language("text").alias("language"), "text")
    per_book = bk.groupBy("language").agg(F.count("*").alias("n_books"))
    # The term list is exploded as an expression (see top_terms_per_year).
    per_term = (
        bk.select("language", F.explode(tfidf.terms_of(F.col("text"))).alias("term"))
        .groupBy("language", "term")
        .agg(F.count("*").alias("n"))
        .groupBy("language")
        .agg(F.count("*").alias("n_terms"), F.sum("n").cast("bigint").alias("n_occurrences"))
    )
    return per_book.join(per_term, "language", "left").select(
        "language", "n_books",
        F.coalesce("n_terms", F.lit(0)).cast("bigint").alias("n_terms"),
        F.coalesce("n_occurrences", F.lit(0)).cast("bigint").alias("n_occurrences"),
    )


def top_terms_per_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent terms of each release year's books (no vocabulary cap)."""
    year = extract_release_year(extract_release_date("text"))
    # The year comes from a projection below the explode and the term list is
    # exploded as an expression, so the header regex and the cleaning each
    # run once per book. (Exploding a term-list column instead lets Catalyst
    # infer a non-empty filter on it and push that below the projection,
    # running the cleaning twice; a filter on the year would do the same to
    # the header regex.) Books without a year get no terms.
    counts = (
        books(spark, data_dir)
        .select(year.alias("release_year"), "text")
        .select("release_year",
                F.explode(F.when(F.col("release_year") != "", tfidf.terms_of(F.col("text")))).alias("term"))
        .groupBy("release_year", "term")
        .agg(F.count("*").alias("count"))
    )
    ranked = top_k_per_group(counts, k, ["release_year"], [F.desc("count"), F.asc("term")])
    return ranked.select("release_year", "rank", "term", "count")


def tfidf_line_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line file weighed as a new document against the book model.

    A line file's document is its distinct lines in offset order; its terms
    are counted line by line (see :func:`leafmill.operators.tfidf.line_term_counts`),
    so a file holding a large share of all lines is never one row.
    """
    features = fit_books(spark, data_dir)
    tf = tfidf.line_term_counts(text_lines(spark, data_dir))
    return features.model.weigh(tf)


def _target(features: Features, target: str) -> str:
    return sim.pick_target(features.books, target)


def similarity_to_target(spark: SparkSession, data_dir: str, target: str = TARGET) -> DataFrame:
    """Cosine similarity of every candidate book to the target, zeros included."""
    features = fit_books(spark, data_dir)
    path = _target(features, target)
    return sim.similarity_to_target(features.weights, sim.candidates_for(features.books, target), path, target)


def target_features(spark: SparkSession, data_dir: str, target: str = TARGET) -> DataFrame:
    """The target book's TF-IDF rows; fails naming the target if it is missing."""
    features = fit_books(spark, data_dir)
    path = _target(features, target)
    return features.weights.where(F.col("file_path") == path).select("file_path", "term", "tf", "weight")


def similar_books_job(spark: SparkSession, data_dir: str, target: str = TARGET, k: int = 5) -> DataFrame:
    """The k books most similar to ``target``; reports corpus size first."""
    features = fit_books(spark, data_dir)
    summary = features.books.agg(F.count("*").alias("n"), F.count_distinct("file_name").alias("names")).first()
    report("similar_books", books=summary["n"], distinct_file_names=summary["names"])
    path = _target(features, target)
    scores = sim.similarity_to_target(features.weights, sim.candidates_for(features.books, target), path, target)
    return sim.most_similar(scores, k)


def similar_books_per_batch_job(spark: SparkSession, data_dir: str, target: str = TARGET,
                                batch_size: int = 100, k: int = 5) -> DataFrame:
    """The k best of each batch of ``batch_size`` candidates in name order."""
    features = fit_books(spark, data_dir)
    path = _target(features, target)
    candidates = sim.candidates_for(features.books, target)
    scores = sim.similarity_to_target(features.weights, candidates, path, target)
    return sim.most_similar_per_batch(scores, sim.candidate_positions(candidates), batch_size, k)


def candidate_page(spark: SparkSession, data_dir: str, target: str = TARGET, start: int = 0, end: int = 100) -> DataFrame:
    """Candidates ``start`` to ``end - 1`` in file-name order, the target excluded."""
    bk = books(spark, data_dir, ["file_path", "file_name"], spread=False)
    return sim.candidate_page(sim.candidates_for(bk, target), start, end)


def title_mentions_job(spark: SparkSession, data_dir: str, min_words: int = 3) -> DataFrame:
    """Books that mention the titles of other books, as direct evidence of influence."""
    return mentions.title_mentions(books(spark, data_dir, ["file_path", "file_name", "text"]), min_words)


def similarity_requests_job(spark: SparkSession, data_dir: str, default_k: int = 5) -> DataFrame:
    """Answer every similarity request with the top-k books for its target.

    The model is fitted once; rejected requests are written with a reason.
    """
    features = fit_books(spark, data_dir)
    requests = load_table(spark, data_dir, "similarity_requests", ["request_id", "target_file", "top_k"])
    requests = requests.dropDuplicates(["request_id"])
    name = F.lower(F.regexp_replace(F.col("target_file"), r"^(?U)\s+|(?U)\s+$", ""))
    latest = features.books.groupBy("file_name").agg(F.max(F.struct("modified_at", "file_path")).alias("b"))
    matched = (
        requests.select("request_id", name.alias("name"), F.coalesce("top_k", F.lit(default_k)).alias("k"))
        .join(latest.select(F.col("file_name").alias("name"), F.col("b.file_path").alias("target_path")), "name", "left")
    )
    reason = (
        F.when(F.col("name").isNull(), "no target")
        .when(F.col("target_path").isNull(), "no book has this file name")
        .when(F.col("k") < 1, "k below 1")
    )
    tagged = matched.withColumn("reason", reason).persist()
    out = run_dir(spark, "similarity_requests")
    tagged.where(F.col("reason").isNotNull()).select("request_id", "reason").write.parquet(f"{out}/rejected")
    report("similarity_requests", rejected=f"{out}/rejected")
    valid = tagged.where(F.col("reason").isNull()).select(
        "request_id", F.col("name").alias("target_file"), "target_path", "k"
    )
    k_max = valid.agg(F.max("k")).first()[0]
    if k_max is None:
        return spark.createDataFrame(
            [], "request_id bigint, rank int, target_file string, other_path string, other_file string, cosine_sim double"
        )
    targets = valid.select("target_file", "target_path").distinct()
    max_k = valid.groupBy("target_file").agg(F.max("k").alias("k"))
    scored = sim.similarity_for_targets(features.weights, features.books, targets, max_k)
    return sim.rank_requests(scored, valid.select("request_id", "target_file", "k"), int(k_max))


def similar_books_all_pairs_topk(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each book's five most similar books by exact cosine."""
    features = fit_books(spark, data_dir)
    return allpairs.all_pairs_top_k(features.weights, features.books, k)


def similar_authors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each author's k most alike authors by the cosine of their summed TF-IDF vectors.

    An author's vector is the sum of the weights of the books naming them
    (author as extracted for the network, '' left out). The sums are
    aggregates per (author, term), so an author of many books is reduced
    per task; the scoring is the blocked exact all-pairs product.
    """
    features = fit_books(spark, data_dir)
    authors = books(spark, data_dir).select("file_path", extract_author("text").alias("author")).where(
        F.col("author").isNotNull() & (F.col("author") != "")
    ).persist()
    vectors = (
        features.weights.join(tfidf.small_per_file(authors), "file_path")
        .groupBy("author", "term")
        .agg(F.sum("weight").alias("weight"))
        .select(F.col("author").alias("file_path"), "term", "weight")
    )
    names = authors.select(F.col("author").alias("file_path"), F.col("author").alias("file_name")).distinct()
    ranked = allpairs.all_pairs_top_k(vectors, names, k)
    return ranked.select(F.col("source_path").alias("author"), "rank",
                         F.col("other_path").alias("other_author"), "cosine_sim")


def suggest_missing_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each book without a named author, the author whose books' terms are most like its own.

    Authors are compared by the sum of their books' TF-IDF weights. A book like
    nobody's has no suggestion. Exact copies of a text are compared once.
    """
    named = cut_lineage(
        books(spark, data_dir).select(
            "file_path",
            F.coalesce(extract_author("text"), F.lit("")).alias("author"),
            F.sha2("text", 256).alias("text_sha256"),
        )
    )
    known = ~F.lower("author").isin("", "anonymous", "various")
    weights = fit_books(spark, data_dir).weights.select("file_path", "term", "weight")
    authors = weights.join(named.where(known), "file_path").groupBy(F.col("author").alias("owner"), "term").agg(F.sum("weight").alias("weight"))
    unnamed = named.where(~known)
    copies = unnamed.groupBy("text_sha256").agg(F.min("file_path").alias("doc"))
    texts = weights.join(copies.select(F.col("doc").alias("file_path")), "file_path").withColumnRenamed("file_path", "doc")
    best = attribution.best_owners(attribution.unit_vectors(texts, "doc"), attribution.unit_vectors(authors, "owner"))
    return unnamed.join(copies, "text_sha256").join(best, "doc", "left").select(
        "file_path", F.col("owner").alias("suggested_author"), F.coalesce("score", F.lit(0.0)).alias("cosine_sim")
    )


def approx_similar_books(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Pairs of differently named books whose cosine is at least ``threshold``.

    Candidate pairs come from random-hyperplane signatures (see
    :mod:`leafmill.operators.lsh`); each candidate is then scored exactly.
    """
    features = fit_books(spark, data_dir)
    pairs = lsh.similar_pairs(features.weights, features.books, threshold)
    return pairs.select("path_a", "path_b", F.col("cosine").alias("approx_cosine"))


# ---------------------------------------------------------------------------
# The same results stated in DuckDB SQL; the tests compare each job with it.

_STOP_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"


def _clean_sql(table: str, key: str, text: str) -> str:
    """CTE chain ``clean(key, clean_text)`` and ``terms(key, terms)`` over ``table``."""
    start = rf"(?i)\*\*\*{UNICODE_SPACE_SQL}*START OF"
    end = rf"(?i)\*\*\*{UNICODE_SPACE_SQL}*END OF"
    return rf"""
s1 AS (SELECT {key}, regexp_split_to_array(coalesce({text}, ''), '{start}') AS p FROM {table}),
s2 AS (SELECT {key}, CASE WHEN len(p) > 1 THEN p[2] ELSE p[1] END AS body FROM s1),
s3 AS (SELECT {key}, regexp_split_to_array(body, '{end}')[1] AS body FROM s2),
clean AS (SELECT {key}, trim(regexp_replace(lower(body), '[^\p{{L}}\p{{N}}_]+', ' ', 'g'), ' ') AS clean_text FROM s3),
terms AS (
  SELECT {key}, list_filter(CASE WHEN clean_text = '' THEN [] ELSE string_split(clean_text, ' ') END,
                            lambda t: NOT list_contains({_STOP_SQL}, t)) AS terms
  FROM clean)
"""


_MODEL_CTE = "WITH " + _clean_sql("book_files", "file_path", "text") + """,
occ AS (SELECT file_path, unnest(terms) AS term FROM terms),
tf AS (SELECT file_path, term, count(*) AS tf FROM occ GROUP BY file_path, term),
vocab AS (
  SELECT term, CAST(sum(tf) AS BIGINT) AS corpus_count, count(*) AS df FROM tf GROUP BY term
  ORDER BY corpus_count DESC, term LIMIT 262144),
n AS (SELECT count(*) AS n FROM book_files),
idf AS (SELECT term, df, ln((n.n + 1.0) / (df + 1.0)) AS idf FROM vocab, n),
w AS (SELECT tf.file_path, tf.term, tf.tf, tf.tf * idf.idf AS weight FROM tf JOIN idf ON tf.term = idf.term)
"""

CLEAN_BOOK_TEXT_SQL = "WITH " + _clean_sql("book_files", "file_path", "text") + "SELECT * FROM clean"
ADJACENT_WORD_PAIRS_SQL = f"""
WITH w AS (SELECT string_split(clean_text, ' ') AS w FROM ({CLEAN_BOOK_TEXT_SQL}) WHERE clean_text <> ''),
p AS (SELECT unnest(list_zip(w[:-2], w[2:])) AS p FROM w WHERE len(w) > 1),
c AS (SELECT p[1] AS first_word, p[2] AS second_word, count(*) AS count FROM p GROUP BY ALL)
SELECT first_word, second_word, count,
       CAST(count AS DOUBLE) * sum(count) OVER ()
         / (CAST(sum(count) OVER (PARTITION BY first_word) AS DOUBLE) * sum(count) OVER (PARTITION BY second_word)) AS lift
FROM c
"""
TITLE_MENTIONS_SQL = "WITH " + _clean_sql("book_files", "file_path", "text") + rf""",
own AS (
  SELECT DISTINCT file_name, trim(regexp_replace(lower({TITLE_SQL}), '[^\p{{L}}\p{{N}}_]+', ' ', 'g'), ' ') AS title
  FROM book_files),
t AS (SELECT DISTINCT title, string_split(title, ' ') AS tw FROM own WHERE len(string_split(title, ' ')) >= 3),
hits AS (
  SELECT title, tw, file_path, string_split(clean_text, ' ') AS w
  FROM t JOIN clean ON contains(' ' || clean_text || ' ', ' ' || title || ' ')),
places AS (SELECT title, tw, file_path, w, unnest(generate_series(1, len(w) - len(tw) + 1)) AS i FROM hits)
SELECT title, file_path, count(*) AS mentions
FROM places JOIN book_files b USING (file_path)
WHERE w[i] = tw[1] AND w[i:i + len(tw) - 1] = tw
  AND NOT EXISTS (FROM own WHERE own.title = places.title AND own.file_name = b.file_name)
GROUP BY title, file_path
"""
BOOK_TERMS_SQL = "WITH " + _clean_sql("book_files", "file_path", "text") + "SELECT * FROM terms"
VOCABULARY_SQL = _MODEL_CTE + "SELECT * FROM vocab"
INVERSE_DOCUMENT_FREQUENCY_SQL = _MODEL_CTE + "SELECT * FROM idf"
TERM_FREQUENCIES_SQL = _MODEL_CTE + "SELECT file_path, term, tf FROM w"
TFIDF_WEIGHTS_SQL = _MODEL_CTE + "SELECT * FROM w"
TOP_TERMS_PER_BOOK_SQL = _MODEL_CTE + """
SELECT file_path, rank, term, weight FROM (
  SELECT file_path, CAST(row_number() OVER (PARTITION BY file_path ORDER BY round(weight, 9) DESC, term)
         AS INTEGER) AS rank, term, weight FROM w)
WHERE rank <= 10
"""
STOP_WORD_SHARE_PER_BOOK_SQL = "WITH " + _clean_sql("book_files", "file_path", "text") + f""",
words AS (SELECT file_path, CASE WHEN clean_text = '' THEN [] ELSE string_split(clean_text, ' ') END AS ws FROM clean)
SELECT file_path, CAST(len(ws) AS BIGINT) AS n_words,
       CAST(len(list_filter(ws, lambda t: list_contains({_STOP_SQL}, t))) AS BIGINT) AS n_stop,
       CASE WHEN len(ws) > 0 THEN len(list_filter(ws, lambda t: list_contains({_STOP_SQL}, t))) / len(ws) END AS share
FROM words
"""
VOCABULARY_BY_LANGUAGE_SQL = "WITH " + _clean_sql("book_files", "file_path", "text") + f""",
lang AS (SELECT file_path, {LANGUAGE_SQL} AS language FROM book_files),
occ AS (SELECT l.language, unnest(t.terms) AS term FROM terms t JOIN lang l ON t.file_path = l.file_path),
per_term AS (SELECT language, count(DISTINCT term) AS n_terms, count(*) AS n_occurrences FROM occ GROUP BY language),
per_book AS (SELECT language, count(*) AS n_books FROM lang GROUP BY language)
SELECT b.language, n_books, coalesce(n_terms, 0) AS n_terms, coalesce(n_occurrences, 0) AS n_occurrences
FROM per_book b LEFT JOIN per_term t ON b.language = t.language
"""
TOP_TERMS_PER_YEAR_SQL = "WITH " + _clean_sql("book_files", "file_path", "text") + f""",
yr AS (SELECT file_path, regexp_extract({RELEASE_DATE_TEXT_SQL}, '([0-9]{{4}})', 1) AS release_year FROM book_files),
occ AS (SELECT y.release_year, unnest(t.terms) AS term FROM terms t JOIN yr y ON t.file_path = y.file_path
        WHERE y.release_year <> ''),
c AS (SELECT release_year, term, count(*) AS count FROM occ GROUP BY release_year, term)
SELECT release_year, rank, term, count FROM (
  SELECT release_year, CAST(row_number() OVER (PARTITION BY release_year ORDER BY count DESC, term) AS INTEGER)
         AS rank, term, count FROM c)
WHERE rank <= 10
"""

_TARGET_CTE = _MODEL_CTE + f""",
target AS (
  SELECT arg_max(file_path, (modified_at, file_path)) AS target_path FROM book_files WHERE file_name = '{TARGET}'),
tw AS (SELECT w.term, w.weight FROM w JOIN target ON w.file_path = target.target_path),
tsq AS (SELECT coalesce(sum(weight * weight), 0) AS tsq FROM tw),
dsq AS (SELECT file_path, sum(weight * weight) AS sq FROM w GROUP BY file_path),
dots AS (SELECT w.file_path, sum(w.weight * tw.weight) AS dot FROM w JOIN tw ON w.term = tw.term GROUP BY w.file_path),
scores AS (
  SELECT '{TARGET}' AS target_file, b.file_path AS other_path, b.file_name AS other_file,
         CASE WHEN coalesce(dsq.sq, 0) > 0 AND tsq.tsq > 0 AND dots.dot IS NOT NULL
              THEN least(greatest(dots.dot / (sqrt(dsq.sq) * sqrt(tsq.tsq)), 0.0), 1.0) ELSE 0.0 END AS cosine_sim
  FROM book_files b CROSS JOIN tsq LEFT JOIN dsq ON b.file_path = dsq.file_path
       LEFT JOIN dots ON b.file_path = dots.file_path
  WHERE b.file_name <> '{TARGET}')
"""

SIMILARITY_TO_TARGET_SQL = _TARGET_CTE + "SELECT * FROM scores"
TARGET_FEATURES_SQL = _TARGET_CTE + "SELECT w.* FROM w JOIN target ON w.file_path = target.target_path"
SIMILAR_BOOKS_SQL = _TARGET_CTE + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY round(cosine_sim, 6) DESC, other_path) AS INTEGER) AS rank,
         target_file, other_path, other_file, round(cosine_sim, 6) AS cosine_sim
  FROM scores)
WHERE rank <= 5
"""
SIMILAR_BOOKS_PER_BATCH_SQL = _TARGET_CTE + """,
numbered AS (
  SELECT *, CAST((row_number() OVER (ORDER BY other_file, other_path) - 1) // 100 AS INTEGER) AS batch FROM scores)
SELECT batch, rank, target_file, other_path, other_file, cosine_sim FROM (
  SELECT batch, CAST(row_number() OVER (PARTITION BY batch ORDER BY round(cosine_sim, 6) DESC, other_path)
         AS INTEGER) AS rank, target_file, other_path, other_file, round(cosine_sim, 6) AS cosine_sim
  FROM numbered)
WHERE rank <= 5
"""
CANDIDATE_PAGE_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY file_name, file_path) - 1 AS position, file_path, file_name
  FROM book_files WHERE file_name <> '{TARGET}')
WHERE position >= 0 AND position < 100
"""
SIMILARITY_REQUESTS_SQL = _MODEL_CTE + rf""",
req AS (
  SELECT DISTINCT ON (request_id) request_id,
         lower(regexp_replace(target_file, '^{UNICODE_SPACE_SQL}+|{UNICODE_SPACE_SQL}+$', '', 'g')) AS name,
         coalesce(top_k, 5) AS k
  FROM similarity_requests),
latest AS (SELECT file_name, arg_max(file_path, (modified_at, file_path)) AS target_path FROM book_files GROUP BY file_name),
valid AS (SELECT r.request_id, r.name, r.k, l.target_path FROM req r JOIN latest l ON r.name = l.file_name WHERE r.k >= 1),
targets AS (SELECT DISTINCT name, target_path FROM valid),
tw AS (SELECT t.name, w.term, w.weight FROM w JOIN targets t ON w.file_path = t.target_path),
tsq AS (SELECT t.name, coalesce(sum(tw.weight * tw.weight), 0) AS tsq FROM targets t LEFT JOIN tw ON t.name = tw.name GROUP BY t.name),
dsq AS (SELECT file_path, sum(weight * weight) AS sq FROM w GROUP BY file_path),
dots AS (SELECT tw.name, w.file_path, sum(w.weight * tw.weight) AS dot FROM w JOIN tw ON w.term = tw.term GROUP BY tw.name, w.file_path),
scores AS (
  SELECT t.name, b.file_path AS other_path, b.file_name AS other_file,
         CASE WHEN coalesce(dsq.sq, 0) > 0 AND tsq.tsq > 0 AND dots.dot IS NOT NULL
              THEN least(greatest(dots.dot / (sqrt(dsq.sq) * sqrt(tsq.tsq)), 0.0), 1.0) ELSE 0.0 END AS cosine_sim
  FROM targets t JOIN tsq ON t.name = tsq.name JOIN book_files b ON b.file_name <> t.name
       LEFT JOIN dsq ON b.file_path = dsq.file_path
       LEFT JOIN dots ON dots.name = t.name AND b.file_path = dots.file_path)
SELECT request_id, rank, target_file, other_path, other_file, cosine_sim FROM (
  SELECT v.request_id, CAST(row_number() OVER (PARTITION BY v.request_id ORDER BY round(s.cosine_sim, 6) DESC, s.other_path)
         AS INTEGER) AS rank, v.name AS target_file, s.other_path, s.other_file, round(s.cosine_sim, 6) AS cosine_sim, v.k
  FROM valid v JOIN scores s ON v.name = s.name)
WHERE rank <= k
"""
SIMILAR_BOOKS_ALL_PAIRS_TOPK_SQL = _MODEL_CTE + """,
dsq AS (SELECT file_path, sum(weight * weight) AS sq FROM w GROUP BY file_path),
names AS (SELECT file_path, file_name FROM book_files),
dots AS (
  SELECT a.file_path AS source_path, b.file_path AS other_path, sum(a.weight * b.weight) AS dot
  FROM w a JOIN w b ON a.term = b.term AND a.file_path <> b.file_path GROUP BY a.file_path, b.file_path),
scores AS (
  SELECT d.source_path, d.other_path, round(least(d.dot / (sqrt(sa.sq) * sqrt(sb.sq)), 1.0), 6) AS cosine_sim
  FROM dots d JOIN dsq sa ON d.source_path = sa.file_path JOIN dsq sb ON d.other_path = sb.file_path
       JOIN names na ON d.source_path = na.file_path JOIN names nb ON d.other_path = nb.file_path
  WHERE na.file_name <> nb.file_name AND sa.sq > 0 AND sb.sq > 0)
SELECT source_path, rank, other_path, cosine_sim FROM (
  SELECT source_path, CAST(row_number() OVER (PARTITION BY source_path ORDER BY cosine_sim DESC, other_path) AS INTEGER)
         AS rank, other_path, cosine_sim FROM scores WHERE cosine_sim > 0)
WHERE rank <= 5
"""
TFIDF_LINE_FILES_SQL = _MODEL_CTE.replace("WITH ", "WITH docs AS (SELECT file_path, string_agg(line, chr(10) ORDER BY \"offset\") AS text FROM (SELECT DISTINCT ON (file_path, \"offset\") file_path, \"offset\", line FROM text_lines) GROUP BY file_path),\n" + _clean_sql("docs", "file_path", "text").replace("clean AS", "lclean AS").replace("FROM clean", "FROM lclean").replace("terms AS", "lterms AS").replace("s1 AS", "l1 AS").replace("FROM s1", "FROM l1").replace("s2 AS", "l2 AS").replace("FROM s2", "FROM l2").replace("s3 AS", "l3 AS").replace("FROM s3", "FROM l3") + ",\n", 1) + """,
locc AS (SELECT file_path, unnest(terms) AS term FROM lterms),
ltf AS (SELECT file_path, term, count(*) AS tf FROM locc GROUP BY file_path, term)
SELECT ltf.file_path, ltf.term, ltf.tf, ltf.tf * idf.idf AS weight FROM ltf JOIN idf ON ltf.term = idf.term
"""
LEXICAL_DIVERSITY_PER_BOOK_SQL = _MODEL_CTE + """
SELECT file_path, CAST(sum(tf) AS BIGINT) AS n_terms, count(*) AS n_distinct, CAST(count(*) AS DOUBLE) / sum(tf) AS diversity
FROM tf GROUP BY file_path
"""
SIMILAR_AUTHORS_SQL = _MODEL_CTE.replace("WITH ", "WITH auth AS (SELECT file_path, " + AUTHOR_SQL + " AS author FROM book_files),\n", 1) + """,
av AS (SELECT a.author, w.term, sum(w.weight) AS weight FROM w JOIN auth a ON w.file_path = a.file_path
       WHERE a.author IS NOT NULL AND a.author <> '' GROUP BY a.author, w.term),
asq AS (SELECT author, sum(weight * weight) AS sq FROM av GROUP BY author),
dots AS (SELECT x.author AS a, y.author AS b, sum(x.weight * y.weight) AS dot
         FROM av x JOIN av y ON x.term = y.term AND x.author <> y.author GROUP BY x.author, y.author),
scores AS (SELECT d.a, d.b, round(least(d.dot / (sqrt(sa.sq) * sqrt(sb.sq)), 1.0), 6) AS cosine_sim
           FROM dots d JOIN asq sa ON d.a = sa.author JOIN asq sb ON d.b = sb.author WHERE sa.sq > 0 AND sb.sq > 0)
SELECT a AS author, rank, b AS other_author, cosine_sim FROM (
  SELECT a, CAST(row_number() OVER (PARTITION BY a ORDER BY cosine_sim DESC, b) AS INTEGER) AS rank, b, cosine_sim
  FROM scores WHERE cosine_sim > 0)
WHERE rank <= 5
"""
SUGGEST_MISSING_AUTHORS_SQL = _MODEL_CTE.replace("WITH ", "WITH auth AS (SELECT file_path, " + AUTHOR_SQL + " AS author FROM book_files),\n", 1) + """,
missing AS (SELECT file_path FROM auth WHERE author IS NULL OR lower(author) IN ('', 'anonymous', 'various')),
av AS (SELECT a.author, w.term, sum(w.weight) AS weight FROM w JOIN auth a ON w.file_path = a.file_path
       WHERE lower(a.author) NOT IN ('', 'anonymous', 'various') GROUP BY a.author, w.term),
asq AS (SELECT author, sum(weight * weight) AS sq FROM av GROUP BY author),
bsq AS (SELECT file_path, sum(weight * weight) AS sq FROM w SEMI JOIN missing USING (file_path) GROUP BY file_path),
dots AS (SELECT w.file_path, av.author, sum(w.weight * av.weight) AS dot
         FROM w SEMI JOIN missing USING (file_path) JOIN av ON w.term = av.term GROUP BY ALL),
scores AS (SELECT d.file_path, d.author, least(d.dot / (sqrt(b.sq) * sqrt(a.sq)), 1.0) AS cosine_sim
           FROM dots d JOIN asq a USING (author) JOIN bsq b USING (file_path) WHERE a.sq > 0 AND b.sq > 0),
best AS (SELECT * FROM scores WHERE round(cosine_sim, 6) > 0
         QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY round(cosine_sim, 6) DESC, author) = 1)
SELECT m.file_path, b.author AS suggested_author, coalesce(b.cosine_sim, 0.0) AS cosine_sim
FROM missing m LEFT JOIN best b USING (file_path)
"""

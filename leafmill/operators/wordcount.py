"""Word counts over lines or documents.

Counting is ``explode`` followed by ``groupBy(word).count()``: Spark adds a
map-side partial aggregate before the shuffle, so a word that occurs in
every line (or a file that holds a third of all lines) costs one partial
row per task, not one shuffled row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafmill.functions.text import letter_tokens, raw_tokens
from leafmill.session import cut_lineage
from leafmill.sources.tables import text_pieces

# Lines that are counted together have the same row number but for so many bits.
CHUNK_LINE_BITS = 10


def tokens_of(text: Column, lowercase: bool = False, letters_only: bool = False) -> Column:
    """Token array of one of the four normalisations.

    * raw: whitespace-separated runs, case and punctuation kept;
    * ``lowercase``: the same after full Unicode lower-casing;
    * ``letters_only``: everything but A-Z, a-z and U+0020 deleted first,
      then split on spaces (optionally lower-cased).
    """
    if letters_only:
        return letter_tokens(text, lowercase=lowercase)
    return raw_tokens(F.lower(text) if lowercase else text)


def explode_words(df: DataFrame, text: str = "line", keep=(), lowercase: bool = False, letters_only: bool = False) -> DataFrame:
    """One row per token occurrence: ``keep..., word``."""
    return df.select(*keep, F.explode(tokens_of(F.col(text), lowercase, letters_only)).alias("word"))


def word_count(df: DataFrame, text: str = "line", lowercase: bool = False, letters_only: bool = False) -> DataFrame:
    """``word, count`` over every row of ``df`` (repeated rows count each time)."""
    return explode_words(df, text, (), lowercase, letters_only).groupBy("word").agg(F.count("*").alias("count"))


def word_count_raw(df: DataFrame, text: str = "line") -> DataFrame:
    """Case and punctuation kept."""
    return word_count(df, text)


def word_count_lower(df: DataFrame, text: str = "line") -> DataFrame:
    """Lower-cased, punctuation kept."""
    return word_count(df, text, lowercase=True)


def word_count_letters_lower(df: DataFrame, text: str = "line") -> DataFrame:
    """ASCII letters only, lower-cased."""
    return word_count(df, text, lowercase=True, letters_only=True)


def word_count_letters(df: DataFrame, text: str = "line") -> DataFrame:
    """ASCII letters only, case kept."""
    return word_count(df, text, letters_only=True)


def sorted_counts(counts: DataFrame) -> DataFrame:
    """Counts ordered by the UTF-8 bytes of the word (``Z`` before ``a``)."""
    return counts.orderBy("word")


def merge_counts(counts: DataFrame, word: str = "word", count: str = "count") -> DataFrame:
    """Sum partial counts per word (the combiner and the reducer of a count)."""
    return counts.groupBy(F.col(word).alias("word")).agg(F.sum(count).cast("bigint").alias("count"))


def adjacent_pairs(words: Column) -> Column:
    """The pairs of neighbours in an array of words, as structs ``first_word, second_word``."""
    pair = lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word"))
    n = lambda w: F.greatest(F.size(w) - 1, F.lit(0))
    # Binding the array to a lambda's variable computes it once for both sides.
    return F.flatten(F.transform(F.array(words), lambda w: F.zip_with(F.slice(w, F.lit(1), n(w)), F.slice(w, F.lit(2), n(w)), pair)))


def pair_lift(pairs: DataFrame) -> DataFrame:
    """``first_word, second_word, count, lift`` of pair occurrences ``first_word, second_word``.

    ``lift`` says how much more often the pair occurs than if its words met by chance.
    """
    counts = cut_lineage(pairs.groupBy("first_word", "second_word").agg(F.count("*").alias("count")))
    total = counts.agg(F.sum("count")).first()[0] or 0
    firsts = counts.groupBy("first_word").agg(F.sum("count").alias("n_first"))
    seconds = counts.groupBy("second_word").agg(F.sum("count").alias("n_second"))
    lift = F.col("count").cast("double") * F.lit(float(total)) / (F.col("n_first").cast("double") * F.col("n_second"))
    return counts.join(firsts, "first_word").join(seconds, "second_word").select("first_word", "second_word", "count", lift.alias("lift"))


def word_count_per_file(lines: DataFrame, text: str = "line", path: str = "file_path") -> DataFrame:
    """``file_path, word, count``: raw token counts per input file.

    Almost every file has words of its own, so the counts grow with the text.
    Chunks of neighbouring lines are counted first, then their counts are added
    up by file and word, both in as many tasks as keep each one's counts small.
    """
    pieces = text_pieces(lines, text)
    chunk = F.shiftright(F.monotonically_increasing_id(), CHUNK_LINE_BITS)
    chunks = lines.select(F.col(path).alias("file_path"), text, chunk.alias("chunk")).repartition(pieces, "chunk")
    counts = explode_words(chunks, text, ("chunk", "file_path")).groupBy("chunk", "file_path", "word").agg(F.count("*").alias("count"))
    return counts.repartition(pieces, "file_path", "word").groupBy("file_path", "word").agg(F.sum("count").alias("count"))


def word_tokens(lines: DataFrame, text: str = "line") -> DataFrame:
    """One row per raw token occurrence: ``file_path, offset, position, word``."""
    return lines.select(
        "file_path", "offset", F.posexplode(raw_tokens(F.col(text))).alias("position", "word")
    ).select("file_path", "offset", F.col("position").cast("int").alias("position"), "word")


def line_file_summary(lines: DataFrame) -> DataFrame:
    """Per file: distinct lines, blank lines, tokens, UTF-8 bytes, longest line.

    Copies of a line (same ``file_path`` and ``offset``) count once.
    """
    distinct_lines = lines.select("file_path", "offset", "line").dropDuplicates(["file_path", "offset"])
    return distinct_lines.groupBy("file_path").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("line").rlike(r"^(?U)\s*$")).alias("n_blank"),
        F.sum(F.size(raw_tokens(F.col("line")))).cast("bigint").alias("n_tokens"),
        F.sum(F.octet_length("line")).cast("bigint").alias("n_bytes"),
        F.max(F.char_length("line")).cast("int").alias("max_line_chars"),
    )


LINE_BREAK = r"\r\n|\r|\n"


def line_list(text: Column | str) -> Column:
    """The lines of a text in order.

    CRLF, LF and a lone CR end a line; a final break does not start an
    empty line; a null or empty text has no lines.
    """
    t = F.col(text) if isinstance(text, str) else text
    parts = F.split(t, LINE_BREAK, -1)
    return (
        F.when(t.isNull() | (t == ""), F.array().cast("array<string>"))
        .when(t.rlike(r"[\r\n]$"), F.slice(parts, 1, F.size(parts) - 1))
        .otherwise(parts)
    )


def split_lines(docs: DataFrame, text: str = "text", keep=("file_path",)) -> DataFrame:
    """Whole documents to lines: ``keep..., line_no, line``, as in :func:`line_list`."""
    return docs.select(*keep, F.posexplode(line_list(text)).alias("pos", "line")).select(
        *keep, (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )

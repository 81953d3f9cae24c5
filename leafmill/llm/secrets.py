"""Finding credentials in texts, with a random forest that removes false positives.

Candidates are long runs of the characters that keys and tokens are made of,
and shorter values that are assigned to a credential's name.
Each is described by its length, its changes between kinds of characters, how
much of it consists of words of the corpus, whether it looks like a path, and
the words beside it. A forest trained from labelled findings decides.

All of it is DataFrame functions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafmill.session import cut_lineage

#: An equals sign before a value assigns it and is no part of the code.
CANDIDATE = r"""[A-Za-z0-9+/_-]{20,}(?:={1,2}(?!["']?[\w+/-]|=))?"""
#: Words that name what follows as a credential, and words that name other codes.
SECRET_WORDS = r"(?i)(token|secret|passw(or)?d|pwd|api.?key|access.?key|private.?key|credential|auth|bearer)"
OTHER_WORDS = r"(?i)(commit|revision|checksum|sha\d*|md5|digest|hash|uuid|etag|version)"
#: What stands between a credential's name and its value.
ASSIGNS = r"""[\w.-]{0,20}["']?\s{0,3}[:=]{1,2}>?\s{0,3}["']?"""
#: A value assigned to a credential's name. Numbers are counts or limits, unless they are named as a password.
VALUE = r"""[^\s"'`,;<>(){}\[\]]{6,}"""
ASSIGNED = rf"{SECRET_WORDS}{ASSIGNS}(?:(?<=(?:passw(?:or)?d|pwd)[^\w]{{1,10}})|(?![0-9.]+(?![^\s\"'`,;<>(){{}}\[\]]))){VALUE}"
#: Parts between slashes that look like words or numbers, as those of a path do; random codes change case and kind too often.
_PART = r"(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[A-Za-z]?[0-9]++)++|[A-Za-z])"
PATH = rf"^[/_-]*{_PART}(?:[/_-]++{_PART})*+[/_-]*$"
FEATURES = ["length", "transitions", "digits", "dictionary", "path", "assigned", "secret_word", "other_word"]
REDACTED = "<SECRET>"


def _hits(docs: DataFrame, pattern: str) -> DataFrame:
    """``doc_id, text`` with each match of ``pattern``, ``hit``, and its ``start``."""
    found = docs.select("doc_id", "text").where(F.col("text").rlike(pattern)).select(
        "doc_id", "text", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("hits"), F.split("text", pattern, -1).alias("between")
    )
    each = found.select("doc_id", "text", "hits", "between", F.posexplode("hits").alias("n", "hit"))
    length = lambda parts, n: F.aggregate(F.slice(parts, F.lit(1), n), F.lit(0), lambda s, x: s + F.length(x))
    return each.select("doc_id", "text", "hit", (length("between", F.col("n") + 1) + length("hits", F.col("n"))).alias("start"))


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, start`` (character, from 0), ``candidate`` and the text ``before`` and ``after`` it."""
    long = _hits(docs, CANDIDATE).withColumnRenamed("hit", "candidate")
    value = F.regexp_replace("hit", f"^{SECRET_WORDS}{ASSIGNS}", "")
    short = _hits(docs, ASSIGNED).withColumn("candidate", value).withColumn("start", F.col("start") + F.length("hit") - F.length("candidate"))
    found = long.unionByName(short.where(~F.col("candidate").rlike(CANDIDATE)).drop("hit"))
    return found.select(
        "doc_id",
        "start",
        "candidate",
        F.expr("substring(text, greatest(start - 40, 0) + 1, least(start, 40))").alias("before"),
        F.expr("substring(text, start + length(candidate) + 1, 40)").alias("after"),
    )


def dictionary(docs: DataFrame, least: int = 20) -> DataFrame:
    """The lower-cased words of three letters or more that occur at least ``least`` times."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
    return words.where(F.length("word").between(3, 40)).groupBy("word").count().where(F.col("count") >= least).select("word")


def describe(found: DataFrame, words: DataFrame) -> DataFrame:
    """Add the FEATURES of each distinct candidate and its surroundings."""
    c = F.col("candidate")
    distinct = found.select("candidate").distinct()
    parts = distinct.select("candidate", F.explode(F.split("candidate", r"[^A-Za-z]+|(?<=[a-z])(?=[A-Z])")).alias("part")).where("part <> ''")
    known = parts.join(words, F.lower("part") == F.col("word")).groupBy("candidate").agg(F.sum(F.length("part")).alias("known"))
    share = lambda n: (n / F.length(c)).cast("double")
    flag = lambda test: test.cast("double")
    changes = F.regexp_count(c, F.lit(r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Za-z])|(?<=[0-9])(?=[^0-9])|(?<=[+/_-])(?=[A-Za-z0-9])"))
    slashes = F.regexp_count(c, F.lit("/")) > 1
    return found.join(known, "candidate", "left").select(
        *found.columns,
        F.length(c).cast("double").alias("length"),
        share(changes).alias("transitions"),
        share(F.regexp_count(c, F.lit("[0-9]"))).alias("digits"),
        share(F.coalesce("known", F.lit(0))).alias("dictionary"),
        flag((slashes & (c.rlike(PATH) | F.col("before").rlike(r"[.~\\]$"))) | F.col("before").rlike(r"(://|www\.)\S*$") | F.col("after").rlike(r"^\.[a-z]{2,4}\b")).alias("path"),
        flag(F.col("before").rlike(r"""[:=]\s*["']?$""")).alias("assigned"),
        flag(F.concat_ws(" ", "before", "after").rlike(SECRET_WORDS)).alias("secret_word"),
        flag(F.col("before").rlike(OTHER_WORDS)).alias("other_word"),
    )


def label_by_rules(described: DataFrame) -> DataFrame:
    """Label the clear cases, for corpora without reviewed findings.

    A mixed code assigned to a credential's name is a secret (1), even if it
    looks like a path. A code without digits, a path, or one named as something
    else is none (0). Others get no label and are left out.
    """
    named = F.col("before").rlike(SECRET_WORDS + ASSIGNS + "$")
    beside = (F.col("assigned") == 1) & F.col("before").rlike(SECRET_WORDS) & (F.col("path") == 0)
    secret = (named | beside) & (F.col("digits") > 0.1)
    other = (F.col("digits") == 0) | (F.col("path") == 1) | (F.col("other_word") == 1)
    return described.withColumn("label", F.when(secret, 1.0).when(other, 0.0)).where("label is not null")


def judge(described: DataFrame, labelled: DataFrame, most_labelled: int = 20_000) -> DataFrame:
    """Add the forest's ``probability`` that a finding is a secret.

    ``labelled`` has FEATURES and ``label``; the forest is fitted on at most
    ``most_labelled`` of its rows with each label, picked by hash, so that rare
    secrets are not lost among other findings. Labels of one kind alone
    give that kind's probability to every finding, and none give null.
    """
    order = F.xxhash64("candidate", "before", "after")
    of_label = lambda label: labelled.where(F.col("label") == label).orderBy(order, "doc_id", "start").limit(most_labelled).select(*FEATURES, "label")
    sample = cut_lineage(of_label(0).unionByName(of_label(1)))
    least, most = sample.agg(F.min("label"), F.max("label")).first()
    if least == most:
        return described.withColumn("probability", F.lit(least).cast("double"))
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features_of_finding")
    forest = RandomForestClassifier(featuresCol="features_of_finding", labelCol="label", numTrees=20, maxDepth=6, minInstancesPerNode=2, seed=7)
    model = forest.fit(assemble.transform(sample))
    model.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("votes_of_finding")
    scored = model.transform(assemble.transform(described))
    return scored.withColumn("probability", vector_to_array("votes_of_finding")[1]).drop("features_of_finding", "votes_of_finding")


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """All candidates with their probability and whether they are secrets.

    Takes ``doc_id`` and ``text``. Without ``labelled`` findings the forest
    learns from those that rules label. Null and empty texts have no
    candidates; repeated rows give repeated findings; null ids are kept.
    """
    docs = docs.select("doc_id", F.col("text").cast("string"))
    described = cut_lineage(describe(candidates(docs), dictionary(docs)))
    judged = judge(described, label_by_rules(described) if labelled is None else labelled)
    return judged.withColumn("is_secret", F.coalesce(F.col("probability") >= threshold, F.lit(False)))


def redact(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` with every secret replaced by ``<SECRET>``; all rows stay.

    ``n_chars``, where it exists, follows the text.
    """
    found = find_secrets(docs, threshold=threshold).where("is_secret")
    by_doc = found.groupBy(F.col("doc_id").alias("id_of_secrets")).agg(F.collect_set(F.struct("start", "candidate")).alias("secrets_in_text"))
    changed = F.col("secrets_in_text").isNotNull()
    # From the last to the first, so that the places of the others stay; rows may share an id but not the text.
    last_first = F.reverse(F.array_sort("secrets_in_text"))
    there = lambda t, s: F.substring(t, s["start"] + 1, F.length(s["candidate"])) == s["candidate"]
    behind = lambda t, s: F.substring(t, s["start"] + F.length(s["candidate"]) + 1, F.length(t))
    without = lambda t, s: F.concat(F.substring(t, F.lit(1), s["start"]), F.lit(REDACTED), behind(t, s))
    text: Column = F.aggregate(last_first, F.col("text"), lambda t, s: F.when(there(t, s), without(t, s)).otherwise(t))
    joined = docs.join(by_doc, F.col("doc_id").eqNullSafe(F.col("id_of_secrets")), "left").withColumn("text", F.when(changed, text).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns])

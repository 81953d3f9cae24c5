"""Scoring documents with two co-trained classifiers.

One classifier sees only a document's text, the other only its page metadata
(language, source and length). Over several rounds each labels documents that
it is sure of for the other's next training set. On labelled documents held
back from both, their log-odds are then calibrated and weighed against each
other, and the combined model scores every document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafmill.session import cut_lineage, run_dir

VIEWS = ("text", "page")
#: A view passes on labels that it gives at least this probability.
CONFIDENT = 0.95
#: Words are hashed into so many features, however many there are.
TEXT_FEATURES = 1 << 18


def _viewed(docs: DataFrame, *kept: str) -> DataFrame:
    """The ``words`` of each text, runs of symbols included, and its ``page_features``."""
    text = F.coalesce("text", F.lit(""))
    known = lambda name: F.coalesce(name, F.lit("")).alias(name)
    ready = docs.select(*kept, text.alias("body"), known("lang"), known("source"), F.log1p(F.length(text)).alias("size"))
    words = RegexTokenizer(inputCol="body", outputCol="words", pattern=r"\p{L}+|[^\p{L}\s]+", gaps=False)
    page = FeatureHasher(inputCols=["lang", "source", "size"], outputCol="page_features", numFeatures=1 << 12)
    return page.transform(words.transform(ready)).drop("body", "lang", "source", "size")


def _log_odds(probability: str) -> Column:
    p = F.least(F.greatest(vector_to_array(probability)[1], F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _fit(view: str, rows: DataFrame) -> LogisticRegressionModel:
    # Scaled up to equal variance, the many words that occur once would drown the others.
    few = view == "page"
    learn = LogisticRegression(featuresCol=f"{view}_features", labelCol="label", family="binomial", maxIter=25, regParam=0.01 if few else 0.001, standardization=few)
    model = learn.fit(rows)
    return model.setProbabilityCol(f"{view}_probability").setRawPredictionCol("").setPredictionCol("")


def _score(models: dict[str, LogisticRegressionModel], rows: DataFrame) -> DataFrame:
    """Add each view's log-odds, ``text_odds`` and ``page_odds``."""
    scored = reduce(lambda df, view: models[view].transform(df), VIEWS, rows)
    return scored.withColumns({f"{v}_odds": _log_odds(f"{v}_probability") for v in VIEWS}).drop(*[f"{v}_probability" for v in VIEWS])


def score_documents(docs: DataFrame, labels: DataFrame, rounds: int = 3, most_labelled: int = 10_000) -> DataFrame:
    """``doc_id, text_score, page_score, score`` and ``good`` of every document.

    ``docs`` has ``doc_id, text, lang, source``; ``labels`` has ``doc_id`` and
    ``label`` (1 for documents to keep, 0 for others). Models are fitted on at
    most ``most_labelled`` labelled documents, picked by a hash of their ids,
    and on all without a label; all documents are scored. Scores are
    probabilities and ``good`` means 0.5 or more. Null columns count as empty.
    If all labels agree, every document gets that label as its score; without
    labels scores are null and no document is rejected.
    """
    labelled = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").cast("double").alias("label"))
    known = cut_lineage(labelled.join(docs.select("doc_id").distinct(), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled))
    least, most = known.agg(F.min("label"), F.max("label")).first()
    if least == most:
        same = F.lit(least).cast("double")
        return docs.select("doc_id", same.alias("text_score"), same.alias("page_score"), same.alias("score"), F.coalesce(same >= 0.5, F.lit(True)).alias("good"))
    viewed = _viewed(docs, "doc_id")
    # The text view sees which words occur.
    hashed = HashingTF(inputCol="words", outputCol="text_features", numFeatures=TEXT_FEATURES, binary=True)
    # Stored as Parquet, where the features take a fraction of the room of a checkpoint.
    folder = run_dir(docs.sparkSession, "quality_features")
    status = labelled.select("doc_id", F.lit(True).alias("has_label")).join(known, "doc_id", "left")
    hashed.transform(viewed).drop("words").join(status, "doc_id", "left").write.parquet(folder)
    features = docs.sparkSession.read.parquet(folder)
    held_back = F.pmod(F.xxhash64("doc_id", F.lit("held back")), F.lit(4)) == 0
    training = features.where(F.col("label").isNotNull() & ~held_back)
    pool = features.where("has_label is null and doc_id is not null")

    sets = {view: training for view in VIEWS}
    for n in range(rounds + 1):
        models = {view: _fit(view, rows) for view, rows in sets.items()}
        if n == rounds:
            break
        guessed = _score(models, pool)
        sure = F.log(F.lit(CONFIDENT / (1 - CONFIDENT)))
        for view, other in (VIEWS, VIEWS[::-1]):
            odds = F.col(f"{other}_odds")
            pseudo = guessed.where(F.abs(odds) >= sure).withColumn("label", (odds > 0).cast("double"))
            sets[view] = training.unionByName(pseudo.select(*training.columns))

    combine = Pipeline(stages=[
        VectorAssembler(inputCols=[f"{v}_odds" for v in VIEWS], outputCol="odds"),
        LogisticRegression(featuresCol="odds", labelCol="label", family="binomial", maxIter=50, regParam=0.001, probabilityCol="both"),
    ])
    judge = combine.fit(_score(models, features.where(F.col("label").isNotNull() & held_back)))
    scored = judge.transform(_score(models, features))
    chance = lambda view: 1 / (1 + F.exp(-F.col(f"{view}_odds")))
    score = vector_to_array("both")[1]
    return scored.select("doc_id", chance("text").alias("text_score"), chance("page").alias("page_score"), score.alias("score"), (score >= 0.5).alias("good"))

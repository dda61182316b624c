"""Learned reports: source-language filling and keyword volume forecasts."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import CountVectorizer, HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = ("und", "qme", "zxx")
TONES = ("negative", "neutral", "positive")


def language_pipeline(num_features: int = 1 << 18) -> Pipeline:
    """Word unigrams and bigrams of the lower-cased text, hashed, into a multinomial
    naive Bayes classifier: deterministic, one pass over the data per fit."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="full_text", outputCol="words", pattern=r"[^\p{L}]+", toLowercase=True),
            NGram(n=2, inputCol="words", outputCol="bigrams"),
            SQLTransformer(statement="SELECT *, concat(words, bigrams) AS grams FROM __THIS__"),
            HashingTF(inputCol="grams", outputCol="features", numFeatures=num_features),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial"),
        ]
    )


def labelled_posts(latest: DataFrame) -> DataFrame:
    """Posts whose source language is exactly ``in`` or ``en``, labelled 1.0 for ``in``."""
    return latest.where(F.col("full_text").isNotNull() & F.col("lang").isin("in", "en")).withColumn(
        "label", (F.col("lang") == "in").cast("double")
    )


def unlabelled_posts(latest: DataFrame) -> DataFrame:
    """Posts with a text whose source language is missing or undetermined."""
    return latest.where(F.col("full_text").isNotNull() & (F.col("lang").isNull() | F.col("lang").isin(*UNDETERMINED)))


def fit_language_model(labelled: DataFrame) -> PipelineModel | float:
    """The fitted pipeline; when the labelled posts lack one of the two languages,
    the share of ``in`` among them (0.5 with none) stands in as a constant model."""
    classes = {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(classes) < 2:
        return 1.0 if 1.0 in classes else (0.0 if classes else 0.5)
    return language_pipeline().fit(labelled)


def predict_language(model: PipelineModel | float, posts: DataFrame) -> DataFrame:
    """``seq``, ``predicted_lang`` (``in`` or ``en``) and ``p_in``."""
    if isinstance(model, float):
        scored, p_in = posts, F.lit(model)
    else:
        scored, p_in = model.transform(posts), vector_to_array("probability")[1]
    return scored.select(
        "seq",
        F.when(p_in >= 0.5, F.lit("in")).otherwise(F.lit("en")).alias("predicted_lang"),
        p_in.cast("double").alias("p_in"),
    )


def holdout_accuracy(labelled: DataFrame, train_share: float = 0.8, seed: int = 17) -> float:
    """Accuracy on held-out ids after training on a seeded random share of the ids."""
    bucket = (F.abs(F.xxhash64(F.lit(seed), "id")) % 1000) / 1000.0
    train = labelled.where(bucket < train_share)
    test = labelled.where(bucket >= train_share)
    pred = predict_language(fit_language_model(train), test).join(test.select("seq", "lang"), "seq")
    return pred.agg(F.avg((F.col("predicted_lang") == F.col("lang")).cast("double"))).collect()[0][0]


def forecast_daily(series: DataFrame, horizon: int = 7, window_days: int = 28) -> DataFrame:
    """Forecast ``daily`` per keyword for the ``horizon`` dates after its last date.

    Every future date gets the median daily count of the trailing
    ``window_days`` days: the point forecast that minimises absolute error
    for a stable rate, and robust to spike days.
    """
    last = series.groupBy("keyword").agg(F.max("date").alias("last"))
    level = (
        series.join(last, "keyword")
        .where(F.col("date") > F.date_sub(F.col("last"), window_days))
        .groupBy("keyword", "last")
        .agg(F.percentile("daily", 0.5).alias("forecast"))
    )
    return level.select(
        F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon))).alias("date"),
        "keyword",
        F.greatest(F.coalesce("forecast", F.lit(0.0)), F.lit(0.0)).cast("double").alias("forecast"),
    )


def backtest_error(series: DataFrame, holdout: int = 14) -> DataFrame:
    """Per keyword: total absolute error of a forecast fitted without the last ``holdout``
    dates and scored on them, with their actual total."""
    cut = series.groupBy("keyword").agg(F.date_sub(F.max("date"), holdout).alias("cut"))
    marked = series.join(cut, "keyword")
    fit = marked.where(F.col("date") <= F.col("cut")).drop("cut")
    actual = marked.where(F.col("date") > F.col("cut")).drop("cut")
    pred = forecast_daily(fit, horizon=holdout)
    return (
        actual.join(pred, ["date", "keyword"], "left")
        .groupBy("keyword")
        .agg(
            F.sum(F.abs(F.col("daily") - F.coalesce("forecast", F.lit(0.0)))).alias("abs_error"),
            F.sum("daily").alias("actual"),
        )
    )



def tone_pipeline(max_words: int = 1 << 16) -> Pipeline:
    """Which words occur in a tweet, into a sparse multinomial logistic regression.

    Only words of at least five labelled tweets are features, ``max_words`` of them at most.
    """
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="tweet", outputCol="_words", pattern="[^a-z0-9]+", toLowercase=True),
            CountVectorizer(inputCol="_words", outputCol="_features", minDF=5, binary=True, vocabSize=max_words),
            LogisticRegression(
                featuresCol="_features", labelCol="label", rawPredictionCol="_raw", probabilityCol="_probability",
                predictionCol="_tone", regParam=0.005, elasticNetParam=1.0,
            ),
        ]
    )


def labelled_tones(posts: DataFrame, tones: DataFrame) -> DataFrame:
    """``id``, ``tweet`` and ``label`` (the place in ``TONES``) of labelled posts; other tones are left out."""
    usable = tones.where(F.col("tone").isin(*TONES)).select(
        F.col("post_id").alias("id"), (F.array_position(F.lit(list(TONES)), F.col("tone")) - 1).cast("double").alias("label")
    )
    labelled = posts.where(F.col("tweet").isNotNull()).select("id", "tweet").join(usable, "id")
    return labelled.dropDuplicates(["id"])


def fit_tone_model(labelled: DataFrame) -> PipelineModel | str:
    """The fitted pipeline; with too few labels for any word to count, the commonest tone (or neutral)."""
    counts = {TONES[int(r["label"])]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2 or sum(counts.values()) < 50:
        return max(counts, key=lambda tone: (counts[tone], tone)) if counts else "neutral"
    return tone_pipeline().fit(labelled)


def with_tone(model: PipelineModel | str, posts: DataFrame) -> DataFrame:
    """``posts`` with the ``tone`` judged from ``tweet`` alone; a null tweet counts as empty."""
    if isinstance(model, str):
        return posts.withColumn("tone", F.lit(model))
    scored = model.transform(posts.withColumn("tweet", F.coalesce("tweet", F.lit(""))))
    return scored.select(*posts.columns, F.element_at(F.lit(list(TONES)), F.col("_tone").cast("int") + 1).alias("tone"))


def tone_accuracy(labelled: DataFrame, train_share: float = 0.8, seed: int = 17) -> DataFrame:
    """One row: labels used for training and held out, and the accuracy on those held out."""
    part = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1000)) / 1000
    train, test = labelled.where(part < train_share), labelled.where(part >= train_share)
    right = F.element_at(F.lit(list(TONES)), F.col("label").cast("int") + 1) == F.col("tone")
    scored = with_tone(fit_tone_model(train), test).agg(
        F.count(F.lit(1)).alias("held_out"), F.avg(right.cast("double")).alias("accuracy")
    )
    return scored.select(F.lit(train.count()).alias("trained"), "held_out", "accuracy")

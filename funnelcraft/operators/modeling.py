"""Models over the per-user table and over active days, trained with Spark ML.

The first two one-hot encode signup attributes as stored; values not seen in
training fall into a spare slot instead of failing. Training is distributed
(gradient and normal-equation aggregates over partitions); only the fitted
coefficients, a few hundred numbers, come back to the driver.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("plan", "device", "company_size", "acquisition_channel", "country")
COUNTRY_SLOTS = 256


def _encoders(columns, drop_last: bool):
    """Index and one-hot encode ``columns``.

    With ``drop_last`` the levels are ordered rarest first and the last,
    most common level is dropped, so it becomes the reference level;
    otherwise every level keeps a slot and unseen values get a spare one.
    """
    order = "frequencyAsc" if drop_last else "frequencyDesc"
    indexer = StringIndexer(inputCols=columns, outputCols=[f"{c}_ix" for c in columns],
                            handleInvalid="error" if drop_last else "keep", stringOrderType=order)
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in columns], outputCols=[f"{c}_oh" for c in columns],
                            dropLast=drop_last, handleInvalid="error" if drop_last else "keep")
    return indexer, encoder


def _filled(df: DataFrame, columns) -> DataFrame:
    """NULL attribute values become the explicit level '(missing)'."""
    return df.fillna({c: "(missing)" for c in columns})


def conversion_propensity(uf: DataFrame, seed: int = 42, reg: float = 0.0, max_iter: int = 100) -> DataFrame:
    """Each eligible account's probability of paid conversion from its signup attributes.

    A logistic regression over one-hot attributes plus one indicator per
    (plan, company size, channel) cell. Without regularisation the fitted
    probabilities of each cell sum to its observed conversions, so the model
    is calibrated cell by cell, while the main effects share strength across
    small cells. Country is free text, so its values share ``COUNTRY_SLOTS``
    slots by hash and the model's size doesn't depend on how many there are.
    """
    cols = list(FEATURES) + ["cell"]
    data = (_filled(uf.filter(F.col("is_eligible")), FEATURES)
            .withColumn("cell", F.concat_ws("|", "plan", "company_size", "acquisition_channel"))
            .withColumn("country", F.pmod(F.xxhash64("country"), F.lit(COUNTRY_SLOTS)).cast("string"))
            .withColumn("label", F.col("converted").cast("double")))
    indexer, encoder = _encoders(cols, drop_last=False)
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in cols], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter,
                            tol=1e-9, standardization=False)
    model = Pipeline(stages=[indexer, encoder, assembler, lr]).fit(data)
    scored = model.transform(data)
    return scored.select("user_id", vector_to_array("probability")[1].alias("p_convert"))


def segment_effects(uf: DataFrame, outcomes=("is_activated", "converted"),
                    dims=("plan", "device", "company_size", "acquisition_channel")) -> DataFrame:
    """Multiplicative effect of each segment value on each outcome, other attributes held fixed.

    A Poisson regression with log link per outcome (a log-binomial
    approximation that always converges) over eligible accounts; each
    value's effect is ``exp(coefficient)`` relative to its dimension's most
    common value, beside the number of eligible accounts holding it. Only
    the coefficients reach the driver.
    """
    spark = uf.sparkSession
    data = _filled(uf.filter(F.col("is_eligible")), dims)
    rows = []
    for outcome in outcomes:
        indexer, encoder = _encoders(dims, drop_last=True)
        assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in dims], outputCol="features")
        glm = GeneralizedLinearRegression(family="poisson", link="log", featuresCol="features",
                                          labelCol="label", maxIter=50)
        model = Pipeline(stages=[indexer, encoder, assembler, glm]).fit(
            data.withColumn("label", F.col(outcome).cast("double")))
        fitted = model.stages[-1]
        pos = 0
        for c, labels in zip(dims, model.stages[0].labelsArray):
            rows.append((outcome, c, labels[-1], 1.0, True))
            for label in labels[:-1]:
                rows.append((outcome, c, label, math.exp(float(fitted.coefficients[pos])), False))
                pos += 1
    effects = spark.createDataFrame(rows, "outcome string, dimension string, value string, effect double, "
                                          "is_reference boolean")
    sizes = (data.select(F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"))
                                             for d in dims])).alias("p"))
             .groupBy("p.dimension", "p.value").agg(F.count(F.lit(1)).alias("accounts")))
    return effects.join(sizes, ["dimension", "value"], "left").select(
        "outcome", "dimension", "value", "accounts", "effect", "is_reference").orderBy(
        "outcome", "dimension", F.col("accounts").desc())


def auc(scored: DataFrame, label: DataFrame) -> float:
    """Area under the ROC curve of ``p_convert`` against the conversion flag."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    j = scored.join(label.select("user_id", F.col("converted").cast("double").alias("label")), "user_id")
    return BinaryClassificationEvaluator(rawPredictionCol="p_convert", labelCol="label").evaluate(j)


def recent_activity(days: DataFrame, as_of: dt.date, window: int = 28) -> DataFrame:
    """Accounts active in the ``window`` days up to ``as_of``, with what their days so far tell.

    ``days`` has one row per account and active day (``user_id``, ``event_date``). Later days are
    not looked at. All columns but the id are small whole numbers: days since the last active
    one, active days in the last 7, 14 and 28 and in all (30 at most), and weeks since the first
    (13 at most).
    """
    ago = F.datediff(F.lit(as_of), "event_date")
    within = lambda n: F.count_if(ago < n)
    return (days.where(ago >= 0).groupBy("user_id")
            .agg(F.min(ago).alias("last"), within(7).alias("days_7"), within(14).alias("days_14"), within(28).alias("days_28"),
                 F.least(F.count("*"), F.lit(30)).alias("days"),
                 F.least(F.floor(F.max(ago) / 7), F.lit(13)).alias("weeks"))
            .where(F.col("last") < window))


def inactivity_risk(days: DataFrame, as_of: dt.date, window: int = 28, past: int = 3) -> DataFrame:
    """Probability that an account active in the ``window`` days up to ``as_of`` has no active day in the next ``window``.

    A logistic regression learned at the ends of ``past`` earlier windows, where what
    followed is known by ``as_of``. Every value of each number has its own weight, so no shape is assumed.
    Accounts with the same numbers are one weighted row: training has as many rows as there
    are such combinations, in a fixed order, and gives the same model each time. Where only
    one outcome is known, or none, its share (or one half) is everyone's probability.
    """
    numbers = ["last", "days_7", "days_14", "days_28", "days", "weeks"]

    def followed(end: dt.date) -> DataFrame:
        later = days.where(F.datediff("event_date", F.lit(end)).between(1, window)).select("user_id").distinct().withColumn("came_back", F.lit(True))
        return recent_activity(days, end, window).join(later, "user_id", "left").withColumn("label", F.col("came_back").isNull().cast("double"))

    known = (reduce(DataFrame.union, [followed(as_of - dt.timedelta(days=window * k)) for k in range(1, past + 1)])
             .groupBy(*numbers, "label").agg(F.count("*").cast("double").alias("weight"))
             .repartition(1).sortWithinPartitions(*numbers, "label").persist())
    asked = recent_activity(days, as_of, window)
    outcomes = {r.label: r.weight for r in known.groupBy("label").agg(F.sum("weight").alias("weight")).collect()}
    if len(outcomes) < 2:
        known.unpersist()
        return asked.select("user_id", F.lit(next(iter(outcomes), 0.5)).alias("p_inactive"))
    slots = OneHotEncoder(inputCols=numbers, outputCols=[f"{c}_slots" for c in numbers], handleInvalid="keep")
    gathered = VectorAssembler(inputCols=[f"{c}_slots" for c in numbers], outputCol="features")
    regression = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=200, standardization=False)
    model = Pipeline(stages=[slots, gathered, regression]).fit(known)
    known.unpersist()
    return model.transform(asked.withColumn("weight", F.lit(1.0))).select("user_id", F.round(vector_to_array("probability")[1], 9).alias("p_inactive"))

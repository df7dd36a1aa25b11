"""Learned models over calls and tickets, trained and scored with Spark MLlib.

Training is distributed (gradients are tree-aggregated across partitions);
features are built with DataFrame expressions, and a caller's history is a
bucketed running count, so no caller's calls are gathered in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.config import TICKET_RULES, TicketRules
from deskpulse.operators.scans import Running, keyed_running
from deskpulse.operators.tickets import category_dimension, live_tickets
from deskpulse.session import run_dir

DEFAULT_SPLIT = dt.date(2026, 11, 1)


def caller_history(calls: DataFrame) -> DataFrame:
    """Each call with its caller's earlier calls and earlier unanswered calls (before it in time)."""
    missed = F.when(~F.col("answered"), 1).otherwise(0)
    keyed = calls.withColumn("_key", F.coalesce(F.col("caller"), F.lit("")))
    scanned = keyed_running(
        keyed, ["_key"], F.floor(F.col("started") / 3600), [F.col("started"), F.col("pkid")],
        [Running("prior_calls", F.lit(1), "sum", include_current=False),
         Running("prior_missed", missed, "sum", include_current=False)],
    )
    return scanned.drop("_key")


def abandonment_model(facts: DataFrame, split: dt.date = DEFAULT_SPLIT, reg: float = 0.01) -> DataFrame:
    """Probability that an outside call goes unanswered, from what is known when it starts.

    Features: hour, weekday, direction and route (one-hot), the caller's
    earlier calls and earlier unanswered calls (log counts and a smoothed
    rate).  Trained on calls before ``split``; every later call is scored.
    """
    calls = facts.filter(F.col("direction").isin("inbound", "ivr")).select(
        "pkid", "caller", "started", "day", "hour", "direction", "route", "answered"
    )
    rows = caller_history(calls).withColumns({
        "label": F.when(F.col("answered"), 0.0).otherwise(1.0),
        "weekday": F.dayofweek("day").cast("string"),
        "hour_s": F.col("hour").cast("string"),
        "log_prior": F.log1p(F.col("prior_calls").cast("double")),
        "log_missed": F.log1p(F.col("prior_missed").cast("double")),
        "missed_rate": ((F.col("prior_missed") + 0.5) / (F.col("prior_calls") + 1.0)).cast("double"),
        "first_call": F.when(F.col("prior_calls") == 0, 1.0).otherwise(0.0),
    })
    cats = ["hour_s", "weekday", "direction", "route"]
    # Training passes over the rows several times; stored, they are worked out once.
    numbers = ["log_prior", "log_missed", "missed_rate", "first_call"]
    path = run_dir(facts.sparkSession, "abandonment") + "/calls"
    rows.select("pkid", "day", "label", *cats, *numbers).write.parquet(path)
    rows = facts.sparkSession.read.parquet(path)
    indexer = StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats],
                            handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_v" for c in cats] + numbers,
        outputCol="features",
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0,
                            maxIter=100)
    train = rows.filter(F.col("day") < F.lit(split))
    test = rows.filter(F.col("day") >= F.lit(split))
    model = Pipeline(stages=[indexer, encoder, assembler, lr]).fit(train)
    scored = model.transform(test)
    return scored.select(
        "pkid",
        (F.col("label") == 1.0).alias("actual"),
        vector_to_array(F.col("probability"))[1].cast("double").alias("probability"),
    )


def ticket_category_classifier(tickets: DataFrame, categories: DataFrame, split: dt.date = DEFAULT_SPLIT,
                               features: int = 1 << 14, reg: float = 0.01,
                               rules: TicketRules = TICKET_RULES) -> DataFrame:
    """Suggest a ticket's report bucket from its title and text.

    Words of name and content (lower-cased, split on non-letters) are hashed
    into a term-frequency vector weighted by IDF; a multinomial logistic
    regression is trained on labelled live tickets opened before ``split``
    and scores every live ticket opened on or after it.
    """
    dim = category_dimension(categories, rules).select(F.col("id").alias("_cat"), F.col("bucket").alias("actual"))
    live = live_tickets(tickets, rules).select("id", "date", "itilcategories_id", "name", "content")
    rows = live.join(dim, live["itilcategories_id"] == dim["_cat"], "left").withColumn(
        "text", F.concat_ws(" ", F.coalesce(F.col("name"), F.lit("")), F.coalesce(F.col("content"), F.lit("")))
    )
    labels = list(rules.bucket_labels)
    label_index = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("actual")) - 1
    rows = rows.withColumn("label", label_index.cast("double"))
    tokenizer = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=features)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", regParam=reg,
                            maxIter=100)
    train = rows.filter((F.col("date") < F.lit(split)) & F.col("actual").isNotNull())
    test = rows.filter(F.col("date") >= F.lit(split))
    model = Pipeline(stages=[tokenizer, tf, idf, lr]).fit(train)
    scored = model.transform(test)
    probs = vector_to_array(F.col("probability"))
    predicted = F.array(*[F.lit(x) for x in labels])[F.col("prediction").cast("int")]
    return scored.select(
        "id", "actual", predicted.alias("predicted"), F.array_max(probs).cast("double").alias("confidence")
    )

"""Forecast whether a product's mid price rises, learnt from earlier quotes."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Quotes of average outcome that each product's own share of rises is mixed with.
PRIOR_QUOTES = 50
FEATURES = ["usual", "imbalance"]


def forecast_moves(outcomes: DataFrame, cutoff_ns: int, span_ns: int) -> DataFrame:
    """Quotes from the cutoff on with went_up and p_up, the probability of a rise.

    ``outcomes`` come from ``quote_outcomes``; those that were known before the
    cutoff are learnt from. A logistic regression weighs how often the product
    has risen so far, as log odds, and the quote's size imbalance.
    """
    quotes = outcomes.withColumn("went_up", F.col("outcome") > 0).withColumn("label", F.col("went_up").cast("double"))
    known, asked = quotes.where(F.col("at") + span_ns < cutoff_ns), quotes.where(F.col("at") >= cutoff_ns)
    rises, count = known.agg(F.sum("label"), F.count("*")).first()
    share = ((rises or 0.0) + 1) / (count + 2)
    odds = lambda p: F.log(p / (1 - p))
    own = (F.sum("label") + PRIOR_QUOTES * share) / (F.count("*") + PRIOR_QUOTES)
    products = known.groupBy("symbol").agg(odds(own).alias("usual"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")

    def described(rows: DataFrame) -> DataFrame:
        usual = F.coalesce("usual", odds(F.lit(share)))
        return assembler.transform(rows.join(products, "symbol", "left").withColumn("usual", usual).withColumn("imbalance", F.coalesce("imbalance", F.lit(0.0))))

    p_up = F.lit(share)
    forecast = asked
    if 0 < (rises or 0) < count:
        model = LogisticRegression(regParam=0.001).fit(described(known))
        forecast, p_up = model.transform(described(asked)), vector_to_array("probability")[1]
    bounded = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p_up))
    return forecast.select("symbol", F.col("at").alias("exchange_ts_ns"), "sequence_num", "went_up", bounded.alias("p_up"))

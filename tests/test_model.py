"""The bid-win model learns a planted signal and scores held-out bids well."""

import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from logloom.plans import adlog
from logloom.sources.ad_events import DETAIL_SCHEMA, GEO_COLUMNS


def made_up_bids(spark):
    """Auction bids made up for the test: a bid wins mostly when it clears the floor by a margin."""
    rng = random.Random(11)
    schema = [(n, t) for n, t in DETAIL_SCHEMA if n not in GEO_COLUMNS]
    rows = []
    for i in range(3000):
        row = {n: None for n, _ in schema}
        floor = rng.uniform(1, 10)
        price = floor + rng.uniform(-3, 3)
        win = 1 if (price - floor) + rng.gauss(0, 0.7) > 0.5 else 0
        row.update(sessionid=f"s{i}", ip="1.1.1.1", requestdate="2026-03-02 10:00:00", appid=f"a{i % 7}",
                   requestmode=1, iseffective=1, isbilling=1, adplatformproviderid=100000, isbid=1,
                   adorderid=30000 + i, iswin=win, bidprice=price, bidfloor=floor, devicetype=i % 3)
        rows.append(tuple(row[n] for n, _ in schema))
    return spark.createDataFrame(rows, ", ".join(f"{n} {t}" for n, t in schema))


def test_win_model_held_out_auc(spark):
    data = adlog.bid_win_training_rows(made_up_bids(spark))
    model = adlog.train_win_model(data.where("is_train"))
    held_out = model.transform(data.where(~F.col("is_train")))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(held_out)
    assert data.where(~F.col("is_train")).count() > 300
    assert auc > 0.85
    scored = adlog.score_bids(model, data.where(~F.col("is_train")))
    assert scored.where((F.col("win_probability") < 0) | (F.col("win_probability") > 1)).isEmpty()


def test_win_model_scores_after_an_observed_query(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    data = adlog.bid_win_training_rows(made_up_bids(spark))
    scored = adlog.score_bids(adlog.train_win_model(data.where("is_train")), data.where("not is_train"))
    assert scored.where("win_probability between 0 and 1").count() == scored.count() > 300

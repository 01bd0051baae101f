"""Held-out accuracy of the models."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.functions.timestamps import ntz
from starloom.plans import models


def test_delivery_days_beat_the_training_mean(spark, sf001):
    frame = models.delivery_training_frame(spark, sf001).persist()
    mean = frame.where(F.col("purchase_ts") < ntz(models.TRAINING_CUTOFF)).agg(F.avg("label")).first()[0]
    scored = models.delivery_days_model(spark, sf001).join(frame, "order_id")
    error, of_mean = scored.agg(F.avg(F.abs(F.col("predicted_days") - F.col("label"))), F.avg(F.abs(F.col("label") - mean))).first()
    assert error <= 0.85 * of_mean

"""Predictions are computed once however often later steps read them; the slots are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetcast.plans import ret_model


@pytest.fixture
def predicted_rows(spark, monkeypatch):
    """Counts the rows that the model, replaced by a function of the hour, predicts."""
    counted = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def model(hour):
        counted.add(1)
        return 10.0 + hour

    rows = [("Z1", "TOWN", hour, day, 11.0 + hour) for hour in range(10) for day in ("Mon", "Tue")]
    slots = spark.createDataFrame(rows, "zone_code string, city string, hour_of_day int, week_of_day string, ret_avg double")
    monkeypatch.setattr(ret_model, "read_table", lambda *_: None)
    monkeypatch.setattr(ret_model, "_saved_model", lambda *_: model)
    monkeypatch.setattr(ret_model, "predict", lambda model, rows, keep: rows.select(*keep, model("hour_of_day").alias("predicted_ret")))
    monkeypatch.setattr(ret_model, "build_scoring_set", lambda *_: slots)
    monkeypatch.setattr(ret_model, "_held_out_rows", lambda *_: slots)
    monkeypatch.setattr(ret_model, "_training_rows", lambda *_: slots)
    return counted


def test_slots_are_scored_once(spark, predicted_rows):
    rows = ret_model.score_slots(spark, "unread").collect()
    assert len(rows) == 20 and max(r["capped_ret"] for r in rows) == 19.0
    assert predicted_rows.value == 20


def test_held_out_slots_are_scored_once(spark, predicted_rows):
    found = ret_model.ret_model_oot_metrics(spark, "unread").first()
    assert (found["n_rows"], found["mae"], found["rmse"]) == (20, 1.0, 1.0)
    assert predicted_rows.value == 20

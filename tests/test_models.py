import os
import random

import pytest
from pyspark.sql import functions as F
from recordflow.models.regression import train_and_predict
from recordflow.plans import postings, service


def test_regressor_beats_median_on_held_out_rows(spark, scratch):
    random.seed(11)
    rows = []
    for i in range(1500):
        exp = random.choice(["1-3年", "3-5年", "5-10年", ""])
        city = random.choice(["北京", "上海", "深圳"])
        base = {"1-3年": 12, "3-5年": 20, "5-10年": 35, "": 15}[exp]
        # made up for the test: a few salaries written in yuan instead of thousands
        label = base * 1000 if random.random() < 0.03 else base + random.randint(-3, 3)
        rows.append(("f", i, exp, city, label))
    df = spark.createDataFrame(rows, "file string, byte_offset bigint, exp string, city string, y int")
    preds, report = train_and_predict(df, ["exp", "city"], "y", f"{scratch}/model")
    r = report.first()
    assert r.held_out_rows == 300
    assert r.model_mae < r.baseline_mae
    assert preds.where(F.pmod("byte_offset", F.lit(5)) != 0).count() == 0


@pytest.mark.parametrize("job,table", [
    (postings.run_salary_prediction, "posting_lines"), (service.run_repair_days_prediction, "service_lines")])
def test_predictions_beat_the_median_on_the_sample_tables(spark, data_root, scratch, job, table):
    job(spark, os.path.join(data_root, "sf0.1", f"{table}.parquet"), f"{scratch}/model", f"{scratch}/report")
    report = spark.read.json(f"{scratch}/report").first()
    assert report.model_mae < report.baseline_mae

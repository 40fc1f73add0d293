"""Whole texts are shuffled no more often than needed, on rows made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from recordflow.llm.mixing import mix_sources
from recordflow.llm.shingle_join import _likely_among, keep_one_of_each_group
from recordflow.operators.lineage import save


def _text_shuffles(df):
    """Exchanges that texts, the only strings, pass through when all tables are too large to broadcast."""

    def count(plan):
        steps, columns = plan.children(), plan.schema().simpleString()
        return (plan.nodeName() == "Exchange" and "string" in columns) + sum(count(steps.apply(n)) for n in range(steps.size()))

    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: df.sparkSession.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            df.sparkSession.conf.set(k, v)
        return count(df.select("*")._jdf.queryExecution().executedPlan())
    finally:
        for k, v in before.items():
            df.sparkSession.conf.set(k, v)


def test_one_of_each_group_is_kept_with_one_shuffle_of_texts(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (None, "g h"), (None, "g h"), (3, "i"), (3, "j"), (4, None), (4, None), (5, " ")]
    kept = keep_one_of_each_group(save(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [rows[0], rows[2], *rows[4:]]))
    assert _text_shuffles(kept) == 1


def test_rows_are_put_in_order_and_numbered_with_one_shuffle_of_their_texts(spark):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.lit(1).alias("source"), F.lit("b c").alias("text"), F.lit(2).alias("size"))
    # The other two: to the small table of sources, broadcast otherwise, and for rows that hold much of their source.
    assert _text_shuffles(mix_sources(docs)) == 3


def test_hardly_any_unwanted_text_is_left_to_compare(spark):
    docs = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("doc_id"), F.xxhash64("id").alias("text_id"))
    wanted = docs.where("doc_id is null or doc_id % 100 = 0")
    found = _likely_among(docs, wanted)
    assert wanted.exceptAll(found).isEmpty() and found.count() < 300
    assert _likely_among(docs, wanted.limit(0)).isEmpty()

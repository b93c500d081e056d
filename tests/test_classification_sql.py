"""Labelled-extract jobs against their SQL statements, and the sampling laws."""

import os

import pytest
from pyspark.sql import functions as F

from tablewright.operators import sampling
from tablewright.plans import classification as jobs
from tests.conftest import data_root
from tests.sql_check import assert_same_rows

CASES = [
    ("filter_class", jobs.FILTER_CLASS_SQL),
    ("fill_numeric_nulls", jobs.FILL_NUMERIC_NULLS_SQL),
    ("class_ratio", jobs.CLASS_RATIO_SQL),
    ("sample_rows", jobs.SAMPLE_ROWS_SQL),
    ("undersample", jobs.UNDERSAMPLE_SQL),
    ("train_test_split", jobs.TRAIN_TEST_SPLIT_SQL),
    ("balance_report", jobs.BALANCE_REPORT_SQL),
    ("split_class_mix", jobs.SPLIT_CLASS_MIX_SQL),
    ("balanced_split", jobs.BALANCED_SPLIT_SQL),
    ("index_categories", jobs.INDEX_CATEGORIES_SQL),
    ("category_vocabulary", jobs.CATEGORY_VOCABULARY_SQL),
    ("one_hot", jobs.ONE_HOT_SQL),
    ("assemble_features", jobs.ASSEMBLE_FEATURES_SQL),
    ("encoded_features", jobs.ENCODED_FEATURES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql, folder):
    d = os.path.join(data_root(), folder)
    assert_same_rows(getattr(jobs, name)(spark, d), d, sql)


def test_keyed_draws_ignore_layout(spark, data_dir):
    labelled = jobs.read_labelled(spark, data_dir)
    a = sampling.undersample(labelled.repartition(2), "class", 1, 1.0, 1234, key="row_id")
    b = sampling.undersample(labelled.repartition(5, "pssm_r2_m3_a"), "class", 1, 1.0, 1234, key="row_id")
    assert sorted(r[0] for r in a.select("row_id").collect()) == sorted(r[0] for r in b.select("row_id").collect())


def test_sampling_bounds_and_laws(spark, data_dir):
    labelled = jobs.read_labelled(spark, data_dir)
    n = labelled.count()
    k = jobs.sample_rows(spark, data_dir).count()
    assert abs(k - 0.1 * n) <= 4 * (0.09 * n) ** 0.5 + 1
    other = sampling.sample_rows(labelled, 0.1, 99, key="row_id")
    assert other.exceptAll(jobs.sample_rows(spark, data_dir)).count() > 0

    split = jobs.train_test_split(spark, data_dir)
    t = split.where("split = 'test'").count()
    assert split.count() == n and abs(t - 0.3 * n) <= 4 * (0.21 * n) ** 0.5 + 1

    ones = labelled.where("class = 1").count()
    n0 = labelled.where("class <> 1").count()
    balanced = jobs.undersample(spark, data_dir)
    assert balanced.where("class = 1").count() == ones
    m = balanced.where("class <> 1").count()
    p = min(1.0, ones / n0)
    assert abs(m - p * n0) <= 4 * (n0 * p * (1 - p)) ** 0.5 + 1
    assert balanced.where("class IS NULL").count() == 0

    mix = {(r["split"], r["class"]): r["rows"] for r in jobs.split_class_mix(spark, data_dir).collect()}
    assert set(mix) == {("train", 0), ("train", 1), ("test", 0), ("test", 1)}
    assert mix[("train", 1)] + mix[("test", 1)] == ones


def test_undersample_errors_and_null_labels(spark):
    only_ones = spark.createDataFrame([(1, 1), (2, 1), (3, None)], "row_id long, class int")
    with pytest.raises(Exception, match="cannot balance"):
        sampling.undersample(only_ones, "class", 1, 1.0, 1, key="row_id").collect()
    majority_base = spark.createDataFrame([(i, 1) for i in range(10)] + [(10, 0), (11, None)], "row_id long, class int")
    kept = sampling.undersample(majority_base, "class", 1, 1.0, 1, key="row_id")
    assert sorted(r[0] for r in kept.collect()) == list(range(11))


def test_filter_class_laws(spark, data_dir):
    labelled = jobs.read_labelled(spark, data_dir)
    yes = sampling.filter_class(labelled, "class", 1)
    no = sampling.filter_class(labelled, "class", 1, negate=True)
    assert yes.join(no, "row_id").count() == 0
    assert yes.count() + no.count() == labelled.where(F.col("class").isNotNull()).count()


def test_class_ratio_without_zeros_is_null(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "class int")
    row = sampling.class_ratio(df, "class").first()
    assert (row["ones"], row["zeros"], row["nulls"], row["ratio"]) == (2, 0, 1, None)

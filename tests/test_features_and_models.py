"""Encoders on hand-made rows, score cuts, error rates, and the model presets."""

import pytest

from tablewright.operators import features
from tablewright.plans import classification as jobs


def test_index_order_null_and_unseen(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "x string")
    _, model = features.index_categories(df, ["x"], invalid="keep")
    probe = spark.createDataFrame([("c",), ("a",), ("b",), ("z",), (None,)], "x string")
    got = [r[0] for r in model.transform(probe).select("x_index").collect()]
    assert got == [0.0, 1.0, 2.0, 3.0, 3.0]
    with pytest.raises(Exception):
        features.index_categories(df, ["x"])[1].transform(probe).collect()


def test_vector_length(spark):
    rows = [(1, 1, 1, "a", "p", "u"), (2, 2, 2, "b", "q", "v"), (3, 3, None, "c", "r", "w"), (4, 4, 4, "a", "s", "x"), (5, 5, 5, "b", "t", "u")]
    df = spark.createDataFrame(rows, "n1 int, n2 int, n3 int, c1 string, c2 string, c3 string")
    encoder = features.fit_encoders(df, ["n1", "n2", "n3"], ["c1", "c2", "c3"])
    sizes = features.vocabulary_sizes(encoder)
    assert sizes == [3, 5, 4]
    vectors = features.encode(encoder, df, ["n1", "n2", "n3"]).select(features.as_array("features")).collect()
    assert {len(v[0]) for v in vectors} == {6 + 3 + 5 + 4}
    assert vectors[2][0][2] == 0.0  # a null number becomes 0


@pytest.fixture(scope="module")
def separable(spark):
    # Labelled rows made up for the test, separable by two predictors.
    rows = []
    for i in range(400):
        label = i % 2
        rows.append((i, "H" if label else "E", "C", str(i % 3), 2 * label, 5 if label else -5, (i % 7) - 3, label))
    df = spark.createDataFrame(rows, jobs.LABELLED_SCHEMA)
    return jobs.prepare(df)


def test_preset_quality(spark, data_dir):
    result = jobs.compare_models(spark, data_dir).collect()
    for r in result:
        bound = 0.42 + 1 / r["n"] ** 0.5
        if r["family"] == "logistic":
            assert r["test_error"] <= 0.45 + 1 / r["n"] ** 0.5 or r["predicted_classes"] == 1
        else:
            assert r["test_error"] <= bound, r


def test_assemble_features_operator_keeps_order(spark):
    from pyspark.ml.linalg import Vectors

    df = spark.createDataFrame([(1.0, 2.0, Vectors.dense([3.0, 4.0]))], ["a", "b", "v"])
    out = features.assemble_features(df, ["v", "a", "b"]).select(features.as_array("features")).first()[0]
    assert out == [3.0, 4.0, 1.0, 2.0]

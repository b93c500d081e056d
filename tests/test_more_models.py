"""Naive Bayes against its formula, the perceptron on wide vectors, and the choice of a preset."""

import math
import statistics

from tablewright.operators import naive_bayes
from tablewright.plans import classification as jobs


def _log_odds(rows, x, c):
    """Log odds of class 1 for one number and one category, by the textbook."""
    total = 0.0
    k = len({r[1] for r in rows}) + 1
    for label, sign in ((1, 1), (0, -1)):
        of_class = [r for r in rows if r[2] == label]
        total += sign * math.log(len(of_class) + 1)
        total += sign * math.log((sum(r[1] == c for r in of_class) + 1) / (len(of_class) + k))
        if x is not None:
            numbers = [r[0] for r in of_class if r[0] is not None]
            total += sign * math.log(statistics.NormalDist(statistics.mean(numbers), statistics.pstdev(numbers)).pdf(x))
    return total


def test_naive_bayes_equals_its_formula(spark):
    rows = [((i * 7) % 11 - 8 + 3 * (i % 3 == 0), "abcd"[i % (2 + i % 3)] if i % 13 else None, int(i % 3 == 0)) for i in range(200)]
    rows += [(None, "a", 1), (-3, "e", 0)]
    train = spark.createDataFrame([*rows, (5, "a", None)], "x int, c string, class int")
    model = naive_bayes.fit_naive_bayes(train, "class", ["x"], ["c"])
    probe = [(-20, "a", 0), (4, None, 1), (None, "b", 1), (0, "unseen", None), (-3, "e", 0), (-3, "e", 0)]
    got = naive_bayes.score_naive_bayes(model, spark.createDataFrame(probe, "x int, c string, score int"), "odds").collect()
    assert len(got) == len(probe)
    for r in got:
        want = _log_odds(rows, r.x, r.c)
        assert math.isclose(r.odds, want, rel_tol=1e-9, abs_tol=1e-9) and r.prediction == float(want > 0)


def test_naive_bayes_of_constant_and_missing_predictors(spark):
    train = spark.createDataFrame([(1, None, "a", 1), (1, None, "a", 0), (1, None, "a", 0)], "x int, y int, c string, class int")
    for rows, want in ((train, 0.0), (train.where("class = 1"), 1.0), (train.where("false"), 0.0)):
        scored = naive_bayes.score_naive_bayes(naive_bayes.fit_naive_bayes(rows, "class", ["x", "y"], ["c"]), train)
        assert {r.prediction for r in scored.collect()} == {want}


def _labelled(spark, n=600, values=70):
    # Labelled rows made up for the test: two predictors tell the class apart in most rows.
    rows = [(i, "HEC"[i % 3], "H" if (i % 2) ^ (i % 10 == 0) else "E", str(i % values), i % 3, (5 if i % 2 else -5) + i % 4, i % 7, i % 2) for i in range(n)]
    return spark.createDataFrame([*rows, (n, None, None, None, None, None, None, 1)], jobs.LABELLED_SCHEMA)

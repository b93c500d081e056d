"""Jobs without a SQL statement, checked against independent computations over whole tables."""

import os
import re
import unicodedata
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F
from tablewright.plans import classification, incidents
from tests.conftest import data_root


def _normal(text):
    if text is None:
        return None
    text = unicodedata.normalize("NFKC", text).replace("\u2013", "-").replace("\u2014", "-")
    text = re.sub(r"\s+", " ", text).strip().upper()
    return text or None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_normalized_counts_match_a_python_count(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    raw = duckdb.sql(f"SELECT crimedescr FROM '{data_dir}/incident_reports.parquet'").fetchall()
    counts, spellings = Counter(), defaultdict(set)
    for (text,) in raw:
        key = _normal(text)
        counts[key] += 1
        if text is not None and key is not None:
            spellings[key].add(text)
    want = {k: (n, len(spellings[k]) if k is not None else 0) for k, n in counts.items()}
    got = {r["description"]: (r["count"], r["variants"]) for r in incidents.count_by_description_normalized(spark, data_dir).collect()}
    assert got == want


@pytest.fixture(scope="module")
def family_rows(spark, data_dir):
    return {
        "forest": classification.fit_random_forest(spark, data_dir).collect(),
        "svm": classification.fit_linear_svm(spark, data_dir).collect(),
        "tree": classification.fit_decision_tree(spark, data_dir).collect(),
        "boost": classification.fit_boosted_trees(spark, data_dir).collect(),
        "logistic": classification.fit_logistic(spark, data_dir).collect(),
    }


def _errors(rows):
    by_preset = defaultdict(list)
    for r in rows:
        by_preset[r["preset"]].append(r)
    return {p: (sum(r["prediction"] != r["class"] for r in rs) / len(rs), len(rs), {r["prediction"] for r in rs}) for p, rs in by_preset.items()}


def test_families_meet_the_held_out_bound(family_rows):
    for family in ("forest", "svm", "tree", "boost"):
        for preset, (err, n, _) in _errors(family_rows[family]).items():
            assert err <= 0.42 + 1 / n**0.5, (preset, err)
    logistic = _errors(family_rows["logistic"])
    err, n, _ = logistic["lr_light"]
    assert err <= 0.42 + 1 / n**0.5
    for preset in ("lr_1", "lr_2"):
        err, n, classes = logistic[preset]
        assert err <= 0.45 + 1 / n**0.5 or len(classes) == 1


def test_one_row_per_test_row_and_preset(spark, data_dir, family_rows):
    test_rows = classification.balanced_split(spark, data_dir).where("split = 'test'").count()
    for family, presets in (("forest", 2), ("svm", 2), ("tree", 2), ("boost", 2), ("logistic", 3)):
        rows = family_rows[family]
        assert len(rows) == presets * test_rows
        assert len({(r["row_id"], r["preset"]) for r in rows}) == len(rows)
        assert all(r["prediction"] in (0.0, 1.0) for r in rows)


def test_score_rows_keeps_every_test_row(spark, data_dir):
    scored = classification.score_rows(spark, data_dir)
    test_ids = classification.balanced_split(spark, data_dir).where("split = 'test'").select("row_id")
    assert scored.count() == test_ids.count()
    assert scored.select("row_id").exceptAll(test_ids).count() == 0
    assert scored.where(F.col("prediction").isNull()).count() == 0

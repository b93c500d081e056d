"""Property checks against brute force on random small tables."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablewright.operators import quality, ranking

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(
    values=st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=6)), min_size=0, max_size=30),
    k=st.integers(min_value=1, max_value=8),
)
def test_top_with_ties_matches_brute_force(spark, values, k):
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id long, v long")
    got = sorted((r["id"], r["rank"]) for r in ranking.top_with_ties(df, "v", k).collect())
    known = [v for v in values if v is not None]
    want = []
    for i, v in rows:
        if v is None:
            continue
        rank = 1 + sum(1 for w in known if w > v)
        if rank <= k:
            want.append((i, rank))
    assert got == sorted(want)


@SETTINGS
@given(counts=st.lists(st.integers(min_value=0, max_value=40), min_size=1, max_size=6), chunk=st.integers(min_value=1, max_value=9))
def test_expand_counts_emits_each_unit_once(spark, counts, chunk):
    df = spark.createDataFrame([(g, n) for g, n in enumerate(counts)], "g long, n long")
    out = quality.expand_counts(df, "n", ["g"], chunk=chunk, index_col="i").collect()
    per_group = Counter(r["g"] for r in out)
    assert per_group == Counter({g: n for g, n in enumerate(counts) if n > 0})
    for g, n in enumerate(counts):
        assert sorted(r["i"] for r in out if r["g"] == g) == list(range(n))

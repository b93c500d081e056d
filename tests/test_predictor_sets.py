"""Comparing sets of predictors: only training lines may decide what is chosen and learned."""

import random

from tablewright.plans.classification import mark_split
from tablewright.plans.predictor_sets import compare_sets, number_columns

HEADER = [
    "@relation made_up", "@attribute noise integer[0,9]", "@attribute early real[0.0,1.0]", "@attribute late-+1 {A,B}", "@attribute class {0,1}",
    "@inputs noise, early,", "@inputs  late-+1\r", "@outputs class", "@data",
]


def test_test_lines_change_neither_choice_nor_training(spark):
    header = spark.createDataFrame(list(enumerate(HEADER, 1)), "line_no int, line string")
    assert number_columns(header) == {"noise", "early"}
    held_out = {r.line_id for r in mark_split(spark.range(900).toDF("line_id"), "line_id").where("split = 'test'").collect()}
    draw, rows = random.Random(2), []
    for i in range(900):
        label = int(i % 3 == 0)
        # ``early`` tells the class of training lines and misleads on test lines; over all lines ``late`` would win.
        early = label if i not in held_out else 1 - label
        late = label if i in held_out or draw.random() < 0.85 else 1 - label
        rows.append((i, f"{draw.choice(['?', 'x', '', 'NaN', '3', ' 7', '-2'])},{early / 2}, {'AB'[late]},{label}" + draw.choice(["", "\r"])))
    rows += [(900, ""), (901, "1,0.5"), (902, "1,0.5,A,?"), (903, "1,0.5,A,1.0")]
    got = {r.predictor_set: r for r in compare_sets(spark.createDataFrame(rows, "line_id long, line string"), header, ["noise"]).collect()}
    assert {k: r.n_predictors for k, r in got.items()} == {"six": 1, "chosen": 1, "all": 3}
    assert len({r.n for r in got.values()}) == 1 and got["six"].n > 100
    assert got["chosen"].n_wrong == got["chosen"].n
    assert 0.3 < got["six"].test_error < 0.7

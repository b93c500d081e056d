"""Chosen columns against a plain calculation over the same lines."""

import math
import random
import re
from collections import Counter

from tablewright.operators.predictor_choice import choose_columns


def _plain(lines, width, label):
    rows = [[v.strip(" ") for v in line.removesuffix("\r").split(",")] for line in lines]
    rows = [(r + [""] * width)[:width] for r in rows if len(r) > label and r[label] in ("0", "1")]
    number = re.compile(r"-?[0-9]+(\.[0-9]+)?")
    for k in range(width):
        found = [float(r[k]) for r in rows if number.fullmatch(r[k])]
        for r in rows:
            if number.fullmatch(r[k]):
                a, b = min(found), max(found)
                r[k] = 0 if a == b else min(9, math.floor(10 * (float(r[k]) - a) / (b - a)))
            elif r[k] in ("", "?"):
                r[k] = None
    return rows


def _information(rows, j, k):
    both = Counter((r[j], r[k]) for r in rows if r[j] is not None and r[k] is not None)
    n, own, other = sum(both.values()), Counter(), Counter()
    for (a, b), c in both.items():
        own[a] += c
        other[b] += c
    return sum(c / n * math.log(c * n / (own[a] * other[b])) for (a, b), c in both.items())


def test_choice_equals_plain_calculation(spark):
    draw = random.Random(5)
    lines = []
    for i in range(400):
        label = draw.choice("01")
        strong = draw.gauss(2 * int(label), 1)
        fields = [f"{strong:.2f}", f"{strong:.2f}", draw.choice("HEC") if label == "1" else "H", str(draw.randrange(-9, 10)), "7", draw.choice(["?", " 0.5", "x", ""]), label]
        lines.append(",".join(fields) + draw.choice(["", "\r"]))
    lines += ["", "1,2", "1,1,H,3,7,x,2", lines[0] + ",extra", lines[1]]
    names = ["strong", "copy", "shape", "noise", "constant", "odd", "class"]
    got = choose_columns(spark.createDataFrame([(x,) for x in lines], "line string"), names, 6, wanted=4).collect()

    rows, chosen, want = _plain([x for x in lines if x], 7, 6), [], []
    while len(chosen) < 4:
        scores = {}
        for k in set(range(6)) - set(chosen):
            relevance = _information(rows, k, 6)
            redundancy = sum(_information(rows, k, c) for c in chosen) / max(1, len(chosen))
            scores[k] = (-round(relevance - redundancy, 9), k, relevance, redundancy)
        _, best, relevance, redundancy = min(scores.values())
        chosen.append(best)
        want.append((len(chosen), best, names[best], round(relevance, 9), round(redundancy, 9)))
    assert [(r.choice, r.position, r.name, round(r.relevance, 9), round(r.redundancy, 9)) for r in got] == want
    assert got[0].name == "strong" and "copy" not in [r.name for r in got]


def test_no_labelled_line_gives_columns_without_information(spark):
    got = choose_columns(spark.createDataFrame([("a,b,?",)], "line string"), ["x", "y", "class"], 2).collect()
    assert [(r.name, r.relevance, r.redundancy) for r in got] == [("x", 0.0, 0.0), ("y", 0.0, 0.0)]

"""Hard negatives, periodic runs and personal data against plain searches."""

import hashlib
import random
import re

import numpy as np

from tablewright.llm import queries
from tablewright.llm.hard_negatives import _Best, mine_hard_negatives, summarize
from tablewright.llm.periodic_runs import periodic_runs
from tablewright.llm.personal_data import find_personal_data, personal_data
from tests.llm.rows import documents, frame


def _mined(rows, scale, positives, negatives):
    """Every anchor against every row."""
    usable = [(i, np.floor(np.array(v, float) * scale).astype(int), label) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(np.array(v, float)).all()]
    out = []
    for a, x, label in usable:
        if a % 10:
            continue
        scored = sorted((-int(x @ y), b, other) for b, y, other in usable if len(y) == len(x))
        for p, b, _ in [s for s in scored if s[2] == label and s[1] != a][:positives]:
            fitting = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            out += [(a, b, rank, n, -p, -score) for rank, (score, n, _) in enumerate(fitting, 1)]
    return sorted(out)


def test_hard_negatives_equal_a_plain_search(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 20))
    made = (centres[draw.integers(6, size=1500)] + 0.8 * draw.normal(size=(1500, 20))).astype(np.float32)
    made[700:760] = made[700]  # ties
    rows = [(i, v.tolist(), int(draw.integers(4)) if i % 3 else 1) for i, v in enumerate(made)]
    rows += [(5000 + i, v, 1) for i, v in enumerate([None, [], [0.0] * 20, [float("nan")] * 20, [None] * 20, [float("inf")] * 20, [1.0, 2.0], [2.0, 2.0], [-1.0, 1.0]])]
    rows += [(6000, [1.0] * 20, None), (6010, [1.5, 1.0], 2)]
    vectors = spark.createDataFrame([(*r, 0) for r in [*rows, rows[0], rows[1]]], "vec_id long, embedding array<float>, label int, rank int").repartition(4)
    got = mine_hard_negatives(vectors, vectors.vec_id % 10 == 0, positives=3, negatives=4)
    want = _mined(rows, 256, 3, 4)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 1000


def test_an_anchor_is_compared_once_for_all_its_limits():
    rows = {"id": np.arange(6), "label": np.ones(6, np.int64), "vectors": np.arange(6)[:, None] * np.ones((1, 2), np.int64)}
    anchors = {"id": np.array([9, 9]), "label": np.zeros(2, np.int64), "vectors": np.ones((2, 2), np.int64), "low": np.array([0, 2]), "high": np.array([4, 8])}
    best = _Best(anchors | {"summaries": summarize(np.ones((2, 2)))}, 2, own_label=False)
    best.meet(rows | {"summaries": summarize(rows["vectors"].astype(float))})
    assert len(best.distinct["id"]) == 1
    assert best.ids.tolist() == [[2, 1], [4, 3]] and best.scores.tolist() == [[4, 2], [8, 6]]


def test_hard_negatives_of_nothing(spark):
    schema = "vec_id long, embedding array<float>, label int"
    for rows in ([], [(1, None, None)], [(10, [1.0], 1)]):
        vectors = spark.createDataFrame(rows, schema)
        assert mine_hard_negatives(vectors, vectors.vec_id % 10 == 0).count() == 0


def _runs(w):
    """Every stretch with every period."""
    out = []
    for p in range(1, len(w) // 3 + 1):
        i = 0
        while i + p < len(w):
            j = i
            while j + p < len(w) and w[j] == w[j + p]:
                j += 1
            stretch = w[i : j + p]
            smaller = any(stretch[q:] == stretch[:-q] for q in range(1, p))
            if j > i and len(stretch) >= max(24, 3 * p) and not smaller:
                out.append((i, len(stretch), p))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_periodic_runs_equal_a_plain_search(spark):
    draw = random.Random(7)
    texts = [None, "", " \n\t ", "one", "x" * 5000, "Same same " * 30, "a b " * 24, "gone " * 3000]
    for _ in range(150):
        words = []
        while len(words) < draw.randrange(150):
            unit = [draw.choice("abcdefgh"[: draw.choice([2, 3, 8])]) for _ in range(draw.choice([1, 2, 3, 5, 8, 9, 16, 17, 20, 33]))]
            words += (unit * draw.choice([1, 2, 4, 25]))[: draw.randrange(1, 120)]
        texts.append(draw.choice([" ", "\n", "\t  "]).join(words))
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    found = 0
    for r in periodic_runs(frame(spark, rows)).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        runs = _runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert (r.n_words, [tuple(x) for x in r.runs]) == (len(words), runs)
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        found += len(runs)
    assert found > 100
    assert periodic_runs(frame(spark, [])).count() == 0


# The contact data, card and account numbers below are made up for the tests.
PIECES = "a.b+c@mail.example.org @ x@y x@y.z@w.v .. 10.0.0.255 1.2.3.256 1.2.3.4.5.6.7.8 0001.2.3.4 4111111111111111 4111 1111-1111 1111 4111111111111112 +1 (555) 010-9999 +49.30.1234 +123 +1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 é漢 word - \n".split(" ")


def _plain(text):
    """The plain forms as their definitions have them."""
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        total = sum(digits[-1::-2]) + sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])
        out += [("card", *m.span())] if 16 <= len(digits) <= 19 and total % 10 == 0 else []
    return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]


def test_plain_personal_data_equals_its_definition(spark, tmp_path):
    draw = random.Random(11)
    rows = [(10_000 + i, draw.choice(["", " ", ", "]).join(draw.choice(PIECES) for _ in range(draw.randrange(1, 12))), "s") for i in range(4000)] + documents()
    counts = {}
    for doc_id, text, _ in rows:
        spans = personal_data(text or "")
        plain = [s[:3] for s in spans if s[4]]
        assert plain == _plain(text or "")
        assert all(a[2] <= b[1] or b[2] <= a[1] for a in spans if not a[4] for b in spans if a is not b)
        for s in plain:
            counts[s[0]] = counts.get(s[0], 0) + 1
    assert min(counts[k] for k in ("email", "ip", "card", "phone")) > 50
    frame(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in queries.personal_data_spans(spark, str(tmp_path)).collect()}
    for doc_id, text, _ in rows[:4000:7]:
        plain, r = _plain(text), got[doc_id]
        listed = [",".join("%s:%d:%d" % s[:3] for s in spans) for spans in (plain, personal_data(text))]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in plain) for k in ("email", "ip", "card", "phone")]
        assert (r.base_sha256, r.spans) == (hashlib.sha256(listed[0].encode()).hexdigest(), listed[1])
    found = find_personal_data(frame(spark, rows[-10:])).collect()
    assert sorted(str([tuple(s) for s in r.spans]) for r in found) == sorted(str(personal_data(t or "")) for _, t, _ in rows[-10:])


def test_other_forms_need_a_checksum_or_a_telling_word():
    def kinds(text):
        return [(s[0], text[s[1] : s[2]]) for s in personal_data(text) if not s[4]]

    assert kinds("IBAN GB82 WEST 1234 5698 7654 32.") == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert kinds("IBAN GB83 WEST 1234 5698 7654 32.") == []
    assert kinds("call 555-010-9999 now") == [("phone", "555-010-9999")]
    assert kinds("between 555-010-9999 now") == [] and kinds("order phone 555-010-9999") == []
    assert kinds("his SSN 123-45-6789") == [("ssn", "123-45-6789")]
    assert kinds("card 12 4111111111111111 34") == [("card", "4111111111111111")]
    assert kinds("write to ann [at] mail [dot] org") == [("email", "ann [at] mail [dot] org")]


def test_very_long_runs_of_one_letter_are_searched_in_one_pass():
    for unit in ("a", "1", "1.", "a@", "1 ", "+1", "(", "A1"):
        personal_data(unit * 200_000)

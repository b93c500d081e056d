"""Operators on documents against brute force, exact round trips and held-out rows."""

import collections
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tablewright.llm import fingerprints, near_duplicates, packing, quality, repeated_lines, token_files, word_bpe, word_model
from tests.llm.rows import documents, frame


def _key(rows):
    return sorted(rows, key=str)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    return documents()


def test_ids_and_decoded_text_equal_the_library(spark, rows):
    library = Tokenizer.from_file(_vocabulary("word_bpe_49k.json"))
    ids = [library.encode(r[1] or "", add_special_tokens=False).ids for r in rows]
    want = [(r[0], i, library.decode(i, skip_special_tokens=False)) for r, i in zip(rows, ids, strict=True)]
    got = word_bpe.encode_and_decode(frame(spark), _vocabulary("word_bpe_49k.json")).collect()
    assert _key(map(tuple, got)) == _key(want)


def test_token_files_hold_every_document_in_order(spark, rows, tmp_path):
    library = Tokenizer.from_file(_vocabulary("byte_bpe_50k.json"))
    want = [(r[0], library.encode(r[1] or "", add_special_tokens=False).ids + [0]) for r in rows]
    token_files.write_token_files(frame(spark), _vocabulary("byte_bpe_50k.json"), str(tmp_path / "ids"))
    files = token_files.read_token_files(spark, str(tmp_path / "ids"))
    assert _key((r.doc_id, r.ids) for r in files.collect()) == _key(want)
    index = sorted(token_files.token_index(files).collect(), key=lambda r: r.start)
    assert [r.start for r in index] == [0, *np.cumsum([r.n_tokens for r in index])[:-1]]
    ids = [r.doc_id for r in index]
    assert ids[-1] is None and ids[:-1] == sorted(ids[:-1])


def _components(n, linked):
    label = list(range(n))
    for i in range(n):
        for j in range(i):
            if label[i] != label[j] and linked(i, j):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return label


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicate_groups_equal_all_pairs(spark, rows, width):
    sets = []
    for r in rows:
        w = _words(r[1])
        sets.append({tuple(w[i : i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set()))
    label = _components(len(rows), lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))
    lowest = {x: min((rows[i][0] for i in range(len(rows)) if label[i] == x and rows[i][0] is not None), default=None) for x in label}
    want = [(r[0], len(s), lowest[x] if s else r[0]) for r, s, x in zip(rows, sets, label, strict=True)]
    got = near_duplicates.near_duplicate_groups(frame(spark), width).collect()
    assert _key((r.doc_id, r.n_shingles, r.component_id) for r in got) == _key(want)
    kept = near_duplicates.without_near_duplicates(frame(spark), width)
    assert kept.columns == frame(spark).columns
    assert kept.count() == len({x for x, s in zip(label, sets, strict=True) if s}) + sum(not s for s in sets)


@pytest.mark.parametrize("long_list", [2, repeated_lines.LONG_LIST])
def test_repeated_lines_equal_all_pairs(spark, monkeypatch, long_list):
    monkeypatch.setattr(repeated_lines, "LONG_LIST", long_list)
    short = ["Amen.\n漢字かな交じりの文\none two three four\n \n", "so be it\namen.\n漢字かな交じりの文\n \none two three four five\nbe it so", "Amen."]
    rows = [r for r in dict.fromkeys(documents()) if r[0] is not None] + [(900 + i, t, "s0") for i, t in enumerate(short)]
    lines = [(r[0], k, frozenset(w for w in re.split(r"[ \t\n\x0B\f\r]+", t.lower()) if w), i) for i, r in enumerate(rows) for k, t in enumerate((r[1] or "").split("\n"))]
    lines = [x for x in lines if x[2]]
    gone = collections.defaultdict(set)
    for doc, k, words, i in lines:
        if any((d, n) < (doc, k) and 180 * len(words & w) >= 80 * (len(words) + len(w)) for d, n, w, _ in lines):
            gone[i].add(k)
    assert [sorted(gone[len(rows) - k]) for k in (3, 2, 1)] == [[], [1, 2, 4, 5], [0]]
    want = [(r[0], None if r[1] is None else "\n".join(t for k, t in enumerate(r[1].split("\n")) if k not in gone[i]), len(gone[i])) for i, r in enumerate(rows)]
    got = repeated_lines.remove_repeated_lines(frame(spark, rows))
    assert got.columns == [*frame(spark, rows).columns, "lines_removed"] and sum(map(len, gone.values())) > 20
    assert _key((r.doc_id, r.text, r.lines_removed) for r in got.collect()) == _key(want)


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_short_lines_equal_all_pairs(spark, percent):
    draw = random.Random(percent)
    lines = [" ".join(draw.choice("abcdefghijklmnop"[: draw.choice([6, 16])]) for _ in range(draw.randrange(1, 16))) for _ in range(500)]
    sets = [set(t.split()) for t in lines]
    gone = {i for i in range(len(lines)) if any((100 + percent) * len(sets[i] & s) >= percent * (len(sets[i]) + len(s)) for s in sets[:i])}
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "doc_id long, text string")
    got = {r.doc_id for r in repeated_lines.remove_repeated_lines(docs, percent).collect() if r.lines_removed}
    assert got == gone and 50 < len(gone) < 480


def test_packed_sequences_are_full_and_hold_each_id_once(spark, rows):
    library = Tokenizer.from_file(_vocabulary("word_bpe_49k.json"))
    pieces = packing.pack(frame(spark), _vocabulary("word_bpe_49k.json"), length=512).collect()
    place = 0
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.sequence_id * 512 + p.offset == place and p.offset + p.length <= 512
        place += p.length
    texts = collections.defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        texts[p.doc_id].append(p)
    for doc_id, text, _ in rows:
        if sum(r[0] == doc_id for r in rows) == 1:
            ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in texts[doc_id]])
            assert ids.tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 1]


def test_every_window_has_the_mixture_of_sources(spark):
    sizes = spark.createDataFrame([(i, "abc"[min(i % 6, 2)], 700 + i % 50) for i in range(600)], "row long, source string, n_tokens long")
    pieces = packing.schedule(sizes, 2048).join(sizes.select("row", "source"), "row").groupBy("sequence_id", "source").sum("size").collect()
    share = {s: sum(r[2] for r in sizes.collect() if r[1] == s) for s in "abc"}
    for r in pieces:
        if r.sequence_id < max(p.sequence_id for p in pieces) - 1:
            assert abs(r[2] - 2048 * share[r.source] / sum(share.values())) <= 2 * packing.QUANTUM


def test_edited_fingerprints_follow_the_next_document(spark):
    rows = [r for r in dict.fromkeys(documents()) if r[0] not in (None, 5)]
    rows.sort(key=lambda r: -r[0])
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(frame(spark, rows)).collect()}
    assert len(got) == len(rows)
    for (doc_id, text, _), (_, other, _) in zip(rows, rows[1:] + rows[:1], strict=True):
        text, other, r = text or "", other or "", got[doc_id]
        part = len(text) // 3
        assert r.edited == text[: len(text) - part] + other[:part] and r.n_chars == len(text)
        assert r.near_next == 1 or text != other
    text = " ".join(t for _, t, _ in rows[10:40])
    chunks = fingerprints.chunk_set(text)
    assert fingerprints.likeness(chunks, fingerprints.chunk_set("shifted " + text)) > 0.98
    assert 0.4 < fingerprints.likeness(chunks, fingerprints.chunk_set(text[: len(text) // 2])) < 0.6


def test_text_scores_have_exact_counts_and_a_total_of_one(spark, rows):
    model = word_model.fit_word_model(frame(spark))
    counts = collections.Counter(w for r in rows for w in [*_words(r[1]), "\n"])
    total, distinct = sum(counts.values()), len(counts)
    assert (model.tokens, model.distinct) == (total, distinct)
    known = sum(10**r.score for r in model.words.collect())
    assert known + 10**model.unknown_score == pytest.approx(1, abs=1e-6) and known < 1
    fresh = [(1, "amber1 unheard words", None), (2, None, None)]
    got = {r.doc_id: r for r in word_model.score_texts(frame(spark, [*fresh]), model).collect()}
    base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in ["amber1", "unheard", "words", "\n"])
    assert (got[1].n_tokens, got[2].n_tokens, got[2].n_known) == (4, 1, 1) and got[1].base_score == pytest.approx(base)
    assert got[1].score > got[1].base_score


def test_text_scores_depend_on_the_word_before(spark, rows):
    model = word_model.fit_word_model(frame(spark))
    words, pairs = model.words.toPandas(), dict(map(tuple, model.pairs.collect()))
    tokens = words["token"].to_numpy().view(np.uint64)
    for k in range(0, len(words), 50):  # what may follow a word has a total of one
        added = [pairs.get(x, 0.0) for x in word_model.pair_keys(np.full(len(tokens), tokens[k]), tokens).view(np.int64).tolist()]
        follows = 10 ** (words["score"] + words["back"][k] + added)
        assert follows.sum() + 10 ** (model.unknown_score + words["back"][k]) == pytest.approx(1, abs=1e-6)
    line = "the same closing line stands below many texts"
    got = {r.doc_id: r.score for r in word_model.score_texts(frame(spark, [(1, line, None), (2, " ".join(reversed(line.split())), None)]), model).collect()}
    assert got[1] > got[2] + 3


def test_a_fitted_word_model_leaves_only_its_own_tables(spark):
    tables = os.path.join(spark.conf.get("spark.checkpoint.dir"), "tablewright")
    before = set(os.listdir(tables)) if os.path.isdir(tables) else set()
    model = word_model.fit_word_model(frame(spark))
    read = {os.path.basename(os.path.dirname(f)) for f in [*model.words.inputFiles(), *model.pairs.inputFiles()]}
    assert set(os.listdir(tables)) - before == read


def test_copies_of_a_text_are_each_scored_alike(spark):
    line = "the same closing line stands below many texts"
    docs = frame(spark, [(1, line, None), (1, line, None), (1, "other", None), (2, line, None), (None, line, None), (None, None, None)])
    got = word_model.score_texts(docs, word_model.fit_word_model(docs)).collect()
    alike = [(r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in got if r.n_tokens == 9]
    assert len(got) == 6 and len(alike) == 4 and len(set(alike)) == 1


def test_seating_follows_the_restaurant():
    customers, weight = np.full(4000, 50), np.full(4000, 2.0)
    tables = word_model.seat(customers, weight, 0.5, np.arange(4000, dtype=np.uint64))
    draw, exact = np.random.default_rng(1), []
    for _ in range(4000):
        t = 1
        for seated in range(1, 50):
            t += draw.random() * (2 + seated - 0.5 * t) < 2
        exact.append(t)
    assert tables.mean() == pytest.approx(np.mean(exact), rel=0.05) and tables.min() >= 1


def test_quality_is_learned_and_holds_on_other_documents(spark):
    good = [(i, r[1], None) for i, r in enumerate(documents(160, 5)) if i < 160]
    poor = [(1000 + i, (t.upper() + "!!! ") * 2 if i // 2 % 2 else "buy " * 60, None) for i, t, _ in good]  # made-up junk
    docs = frame(spark, good + poor + [(5000, None, None), (5001, "", None)])
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _, _ in good + poor] + [(7, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels, labels.doc_id % 2 == 0)
    scored = quality.score_quality(docs, model)
    right = [(r.score >= quality.BOUNDARY) == (r.doc_id < 1000) for r in scored.collect() if r.doc_id < 5000 and r.doc_id % 2]
    assert sum(right) >= 0.97 * len(right) and scored.count() == len(good + poor) + 2
    same = quality.fit_quality(docs, labels.where("quality = 1"))
    assert same.scores(pa.array(["x", None])).tolist() == pytest.approx([0.7, 0.7])


def test_empty_tables_give_empty_results(spark, tmp_path):
    none, words = frame(spark, []), _vocabulary("word_bpe_49k.json")
    token_files.write_token_files(none, _vocabulary("byte_bpe_50k.json"), str(tmp_path / "ids"))
    results = [
        word_bpe.encode_and_decode(none, words),
        token_files.token_index(token_files.read_token_files(spark, str(tmp_path / "ids"))),
        near_duplicates.near_duplicate_groups(none),
        near_duplicates.without_near_duplicates(none),
        repeated_lines.remove_repeated_lines(none),
        packing.pack(none, words),
        fingerprints.compare_with_edits(none),
        word_model.score_texts(none, word_model.fit_word_model(none)),
        quality.score_quality(none, quality.fit_quality(none, spark.createDataFrame([], "doc_id long, quality int"))),
    ]
    assert [r.count() for r in results] == [0] * len(results)



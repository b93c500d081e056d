"""Remove lines that repeat or nearly repeat an earlier line of the corpus.

An exact set-similarity join over the distinct lines, in DataFrame functions
only.  A line is the set of its words, ordered from rare to frequent.  Two
lines of the wanted Jaccard similarity share a word among the first few of
each, so lines meet on those words; lengths, word positions and parity bits
then bound the similarity before the full sets confirm it.

Short lines often consist of frequent words.  At most one word may differ
between two of them, so they meet on digests of the whole set and of the set
less one word, which only similar lines share.

In the list of a word that few lines share, every line meets all earlier ones.
In a longer list, lines first meet the earliest one; only lines that this leaves
in place meet the others, so thousands of variants of one line cost as many
comparisons as there are variants.

Words are dealt into ``TURNS`` parts whose lists are searched one after the
other, so only a part of all lists is on disk at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.storage import stored

#: Counters of word frequency; words share one by hash, which affects the order of words alone.
#: Their values stand in the text of every plan that uses them, so they are few.
COUNTERS = 1 << 16
#: Lists of more lines than this are searched in two steps.  Both ways find the same lines.
LONG_LIST = 256
#: Parts of the words that are searched one after the other.
TURNS = 4
_MASK = (1 << 50) - 1


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[ \t\n\x0B\f\r]+"), "")


def _slot(word: Column) -> Column:
    return F.pmod(word, F.lit(COUNTERS)).cast("int")


def _rarity(docs: DataFrame) -> Column:
    """For each counter one byte: the order of magnitude of its words' frequency in all documents."""
    words = docs.select(F.explode(_words(F.col("text"))).alias("word"))
    counts = words.groupBy(_slot(F.xxhash64("word")).alias("slot")).count().toPandas()  # at most COUNTERS rows
    levels = bytearray(COUNTERS)
    for slot, count in zip(counts["slot"].tolist(), counts["count"].tolist(), strict=True):
        levels[slot] = (2 * count).bit_length()
    return F.lit(levels)


def _keys(line: Column, rarity: Column) -> Column:
    """The distinct words of a line as numbers, rare ones first.

    In a large corpus every counter has many words, so rare words look alike to
    it; among those of one level, long words are taken for rarer.  To be selected
    as it is: ``explode`` keeps Spark from working the array out again for each use.
    """

    def key(word: Column) -> Column:
        hashed = F.xxhash64(word)
        level = F.ascii(F.substring(rarity, _slot(hashed) + 1, F.lit(1)).cast("string"))
        order = level * 64 + 63 - F.least(F.length(word), F.lit(63))
        return F.shiftleft(order.cast("long"), 50).bitwiseOR(hashed.bitwiseAND(F.lit(_MASK)))

    return F.explode(F.array(F.sort_array(F.array_distinct(F.transform(_words(line), key)))))


def _earlier(a: str, b: str) -> Column:
    return (F.col(f"{a}.doc") < F.col(f"{b}.doc")) | ((F.col(f"{a}.doc") == F.col(f"{b}.doc")) & (F.col(f"{a}.line_no") < F.col(f"{b}.line_no")))


def _one_word_apart(percent: int) -> float:
    """Similar lines with fewer words than this in total differ by one word at most."""
    return 2 * (100 + percent) / (100 - percent) if percent < 100 else float("inf")


def _matched_short(sets: DataFrame, percent: int) -> DataFrame:
    """Short lines (``line``) equal to an earlier one, or with one word more or less."""
    limit, place = _one_word_apart(percent), F.struct("doc", "line_no").alias("place")
    whole = F.expr("aggregate(words, 0L, (bits, k) -> bits ^ xxhash64(k))")
    short = sets.filter(2 * F.col("n") - 1 < limit).select("line", place, "n", "words", F.explode(F.array(whole)).alias("whole"))
    own = F.when(2 * F.col("n") < limit, F.array(F.struct(F.lit(True).alias("own"), F.xxhash64("n", "whole").alias("digest"))))
    less = F.transform("words", lambda k: F.struct(F.lit(False).alias("own"), F.xxhash64(F.col("n") - 1, F.col("whole").bitwiseXOR(F.xxhash64(k))).alias("digest")))
    less = F.when((F.col("n") - 1) * 100 >= F.col("n") * percent, less)
    none = F.expr("array_remove(array(named_struct('own', true, 'digest', 0L)), named_struct('own', true, 'digest', 0L))")
    entries = short.select("line", "place", F.inline(F.concat(F.coalesce(own, none), F.coalesce(less, none))))
    firsts = entries.groupBy("digest").agg(F.min(F.when(F.col("own"), F.col("place"))).alias("first_own"), F.min(F.when(~F.col("own"), F.col("place"))).alias("first_less"))
    met = entries.join(firsts, "digest")
    earlier = (F.col("first_own") < F.col("place")) | (F.col("own") & (F.col("first_less") < F.col("place")))
    return met.filter(earlier).select("line").distinct()


def _can_match(percent: int) -> Column:
    """Bounds on the similarity of two lines that share the word at positions ``a.at`` and ``b.at``."""
    n, m = F.col("a.n"), F.col("b.n")
    most = F.least(n - F.col("a.at"), m - F.col("b.at"))
    differing = F.bit_count(F.col("a.parity").bitwiseXOR(F.col("b.parity")))
    return (
        (n + m >= _one_word_apart(percent))
        & (F.least(n, m) * 100 >= F.greatest(n, m) * percent)
        & (most * (100 + percent) >= (n + m) * percent)
        & (differing * (100 + percent) <= (n + m) * (100 - percent))
    )


def _confirmed(pairs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """Lines (``line``) of the pairs whose full sets reach the similarity with their earlier line."""
    pairs = stored(pairs.select("first", "later").distinct(), "met-pairs")
    # Stored, so that Spark knows its size: where few lines met, the texts of all others are not shuffled.
    needed = stored(pairs.select(F.explode(F.array("first", "later")).alias("line")).distinct(), "met")
    words = F.array_distinct(F.transform(_words(F.col("text")), lambda w: F.xxhash64(w)))
    texts = stored(lines.select("line", "text").join(needed, "line", "left_semi"), "met-texts").select("line", F.explode(F.array(words)).alias("words"))

    def side(name: str) -> DataFrame:
        return texts.select(F.col("line").alias(name), F.col("words").alias(f"{name}_words"))

    def similar(part: DataFrame) -> DataFrame:
        full = part.join(side("later"), "later").join(side("first"), "first")
        both = F.size(F.array_intersect("later_words", "first_words"))
        return full.filter(both * (100 + percent) >= (F.size("later_words") + F.size("first_words")) * percent).select(F.col("later").alias("line")).distinct()

    return _in_turns(pairs, similar, "confirmed", "later")


def _in_turns(entries: DataFrame, step: Callable[[DataFrame], DataFrame], name: str, by: str = "word") -> DataFrame:
    """What ``step`` finds in each part of the rows, dealt by the hash ``by``; a part's shuffles are gone before the next one starts."""
    parts = (entries.filter(F.pmod(by, F.lit(TURNS)) == k) for k in range(TURNS))
    return reduce(DataFrame.unionByName, [stored(step(part), name) for part in parts])


def _met(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs of lines that meet in short lists (``first_line``, ``line``), and whole long lists, each row with the list's first line."""
    # The joins below ask for columns without nulls.  Asked for here, it leaves one plan for all uses, and Spark shuffles the entries once.
    entries = entries.filter(" AND ".join(f"{c} IS NOT NULL" for c in entries.columns)).repartition("word")
    common = entries.groupBy("word").agg(F.min(F.struct("doc", "line_no", "line", "n", "parity", "at")).alias("first"), F.count("*").alias("lines"))
    lists = entries.join(common.filter("lines > 1"), "word")

    short = lists.filter((F.col("lines") <= LONG_LIST) & (F.col("line") != F.col("first.line"))).drop("first", "lines")
    met = entries.alias("a").join(short.alias("b"), (F.col("a.word") == F.col("b.word")) & _earlier("a", "b") & _can_match(percent))
    met = met.select(F.col("a.line").alias("first_line"), F.col("b.line").alias("line"))
    return met.unionByName(lists.filter(F.col("lines") > LONG_LIST).drop("lines"), allowMissingColumns=True)


def _matched(lines: DataFrame, rarity: Column, percent: int) -> DataFrame:
    """Lines (``line``) similar to an earlier one; ``lines`` are distinct and have their first place."""
    limit, n = _one_word_apart(percent), F.size("keys")
    parity = F.expr("coalesce(aggregate(keys, 0L, (bits, k) -> bits ^ shiftleft(1L, cast(k & 63 as int))), 0L)")
    first_few = n - F.ceil(n * percent / 100).cast("int") + 1
    needed = F.slice("keys", 1, F.when(2 * n - 1 < limit, n).otherwise(first_few))  # short lines are matched on all words
    keyed = lines.select("line", "doc", "line_no", _keys(F.col("text"), rarity).alias("keys")).filter(n > 0)
    sets = stored(keyed.select("line", "doc", "line_no", n.alias("n"), parity.alias("parity"), needed.alias("words")), "word-sets")
    few_words = stored(_matched_short(sets, percent), "matched-short")

    n = F.col("n")
    sets = sets.filter(n + F.floor(n * 100 / percent) >= limit)
    entries = sets.select("line", "doc", "line_no", "n", "parity", F.posexplode(F.slice("words", 1, n - F.ceil(n * percent / 100).cast("int") + 1)).alias("at", "word"))
    entries = entries.filter(F.shiftright("word", 56) > 2)  # a word that occurs once is in no other line
    found = _in_turns(entries, lambda part: _met(part, percent), "met-lines")

    pairs = found.filter("word IS NULL").select(F.col("first_line").alias("first"), F.col("line").alias("later"))
    long = found.filter("word IS NOT NULL")
    with_first = long.alias("b").select("b.*", F.col("first").alias("a")).filter(F.col("line") != F.col("a.line"))
    with_first = with_first.select("a", F.struct("line", "n", "parity", "at").alias("b")).filter(_can_match(percent))
    pairs = pairs.unionByName(with_first.select(F.col("a.line").alias("first"), F.col("b.line").alias("later")))

    matched = stored(_confirmed(pairs, lines, percent), "matched")

    long = long.drop("first", "first_line")

    def left_over(part: DataFrame) -> DataFrame:
        met = part.alias("a").join(part.join(matched, "line", "left_anti").alias("b"), (F.col("a.word") == F.col("b.word")) & _earlier("a", "b") & _can_match(percent))
        return met.select(F.col("a.line").alias("first"), F.col("b.line").alias("later")).distinct()

    more = _confirmed(_in_turns(long, left_over, "left-over"), lines, percent)
    return matched.unionByName(more).unionByName(few_words).distinct()


def remove_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Drop every line that matches an earlier one; the first of each kind stays.

    ``docs`` has ``doc_id`` and ``text``; all its columns are returned, ``text``
    without the dropped lines, and ``lines_removed`` tells their number.  Lines
    match when the Jaccard similarity of their word sets (letter case aside) is
    at least ``percent`` / 100.  Lines are ordered by ``doc_id``, then by
    place; rows without a ``doc_id`` come last.  Lines without a word always
    stay, as do null and empty texts.  Rows that repeat both ``doc_id`` and
    ``text`` are treated alike.
    """
    base = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"), F.xxhash64("text").alias("text_key"), "text")
    every = base.select("doc", "text_key", F.posexplode(F.split("text", "\n")).alias("line_no", "text"))
    every = every.filter(F.col("text") != "").withColumn("line", F.xxhash64("text"))
    lines = stored(
        every.groupBy("line").agg(F.min(F.struct("doc", "line_no")).alias("place"), F.count("*").alias("copies"), F.first("text").alias("text")).select("line", "place.*", "copies", "text"), "lines"
    )

    enough = F.when(F.col("copies") > 1, F.size(_words(F.col("text"))) > 0).otherwise(False)
    places = lines.select("line", F.col("doc").alias("first_doc"), F.col("line_no").alias("first_no"), enough.alias("copied"))
    matched = _matched(lines, _rarity(base), percent).withColumn("matched", F.lit(True))
    repeated = places.join(matched, "line", "left").filter("matched OR copied")
    dropped = every.drop("text").join(repeated, "line").filter("matched OR doc != first_doc OR line_no != first_no")
    dropped = stored(dropped.groupBy("doc", "text_key").agg(F.collect_set("line_no").alias("dropped")), "dropped-lines")

    keyed = docs.withColumn("_doc", F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))).withColumn("_key", F.xxhash64("text"))
    found = keyed.join(dropped.toDF("_doc", "_key", "_dropped"), ["_doc", "_key"], "left")
    changed = F.col("_dropped").isNotNull()
    found = found.withColumn("_lines", F.explode(F.array(F.when(changed, F.split("text", "\n")))))  # split once for all lines
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_dropped"), lambda i: F.get("_lines", i))
    text = F.when(changed, F.array_join(kept, "\n")).otherwise(F.col("text"))
    removed = F.when(changed, F.size("_dropped")).otherwise(0)
    return found.select(*(text.alias("text") if c == "text" else F.col(c) for c in docs.columns), removed.alias("lines_removed"))

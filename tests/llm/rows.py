"""Small made-up documents for the tests: copies, odd texts, repeated and missing ids."""

import random

WORDS = "amber birch cedar delta ember fjord grove heath inlet knoll larch marsh north ocean pines quartz ridge slope thorn umber vale woods".split()


def documents(n: int = 120, seed: int = 3) -> list[tuple]:
    """``(doc_id, text, source)``: random prose, near and exact copies, and odd rows."""
    draw = random.Random(seed)
    out = []
    for i in range(n):
        if i % 4 == 3:  # a copy of an earlier text with one word changed, or none
            words = out[draw.randrange(i)][1].split(" ")
            if i % 8 == 3:
                words[draw.randrange(len(words))] = "changed"
            text = " ".join(words)
        else:
            text = " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(draw.randrange(6, 90)))
            if i % 5 == 0:
                text += "\nThe same closing line stands below many texts\n" + text.upper()[:60]
        out.append((i, text, f"s{i % 3}"))
    odd = [None, "", "  \n\t ", "one", "Ünïcode “quotes” 漢字 é Σ x<|endoftext|>y", "a" * 5000, "long text " * 4000]
    out += [(n + i, t, None if i % 2 else "s0") for i, t in enumerate(odd)]
    return [*out, out[0], (5, "another text with an id that is taken", "s1"), (None, "a text without an id", "s2")]


def frame(spark, rows=None, parts: int = 3):
    """The rows with an extra column and names that operators use themselves."""
    rows = documents() if rows is None else rows
    df = spark.createDataFrame([(*r, 1, "extra") for r in rows], "doc_id long, text string, source string, line int, score string")
    return df.repartition(parts)

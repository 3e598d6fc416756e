"""Spelling variants against a comparison of all pairs of made-up words."""

import random
from collections import Counter

import pytest

from viewdelta.llm import spelling_variants
from viewdelta.llm.spelling_variants import group_variants


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts: list[str | None]) -> dict:
    counts = Counter()
    for text in texts:
        run = ""
        for c in (text or "") + " ":
            if c.isascii() and c.isalpha() or "À" <= c <= "ÿ":
                run += c.lower() if c.isascii() else c
            elif run:
                counts[run] += 1
                run = ""
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    forms = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-words[x], x), default=None)
        forms[w] = best if best and words[best] >= 10 * words[w] else None
    out = {}
    for w, n in words.items():
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (forms[w], root, n, len(near[w]), forms[w] and words[forms[w]])
    return out


def made_up_texts() -> list[str | None]:
    """Words with few letters, so that many are alike; common ones have misspelt forms of their own."""
    pick = random.Random(3)
    words = ["".join(pick.choice("abÉ") for _ in range(pick.randint(6, 9))) for _ in range(400)]
    common = ["longitude"] * 400 + ["longtude"] * 30 + ["lngtude", "Longtud"] * 2 + ["aaaaaaa", "aaaaaaaa"] * 3
    words = words * 2 + common + ["verylong" * 300, "verylong" * 300 + "x"] * 2
    pick.shuffle(words)
    return [", ".join(words[i:i + 50]) for i in range(0, len(words), 50)] + [None, "", "42 - _", "x" * 7]


@pytest.mark.parametrize("most_together", [1_000, 6])
def test_variants_equal_all_pairs(spark, monkeypatch, most_together):
    monkeypatch.setattr(spelling_variants, "MOST_TOGETHER", most_together)  # few: halves are halved again
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string").repartition(3)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_variants(docs).collect()}
    assert got == expected(texts)
    assert got["lngtude"][:2] == ("longtude", "longitude")


def test_no_words_give_no_rows(spark):
    assert group_variants(spark.createDataFrame([], "text string")).count() == 0
    assert group_variants(spark.createDataFrame([(None,)], "text string")).count() == 0

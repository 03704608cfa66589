"""Spelling variants against a comparison of all pairs. All words are made up."""

import random
import re
from collections import Counter

import pytest

from sensorlake.llm.spelling import count_words, group_variants

random.seed(11)


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_words_are_counted_in_whole_texts(spark):
    texts = [None, "", "Wörterbuch wörterbuch, WöRTERBUCH!", "short Abcdefg-abcdefg 1abcdefg2", "ÀBCDEFG àbcdefg", "x" * 90_000 + " " + "x" * 90_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as word", "2 as n")
    found = {r.word: r.n for r in count_words(docs).collect()}
    lower = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})
    plain = Counter(w for t in texts for w in re.findall("[a-zA-ZÀ-ÿ]+", (t or "").translate(lower)) if len(w) >= 7)
    assert found == {w: n for w, n in plain.items() if n >= 2}


@pytest.mark.parametrize("letters,sizes,count", [("ab", (1, 9), 500), ("abcdefgé𝒳", (2, 6), 900), ("a", (1, 40), 40)])
def test_near_words_are_those_with_one_edit(spark, letters, sizes, count):
    words = {"".join(random.choices(letters, k=random.randint(*sizes))): random.choice([1, 2, 9, 20, 400]) for _ in range(count)}
    words["z" * 3000], words["z" * 1500 + "y" + "z" * 1499] = 5, 50
    table = spark.createDataFrame([*words.items(), (None, 7)], "word string, n long")
    found = {r.word: r for r in group_variants(table).collect()}
    form, near = {}, {w: [x for x in words if one_edit(w, x)] for w in words}
    for w, others in near.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None
    assert found.keys() == words.keys()
    for w, r in found.items():
        root = w
        while form[root]:
            root = form[root]
        assert (r.n, r.n_near, r.form, r.root, r.form_n) == (words[w], len(near[w]), form[w], root, words.get(form[w]))


def test_repeated_words_add_up_and_none_give_none(spark):
    twice = spark.createDataFrame([("letters", 3), ("letters", 4)], "word string, n long")
    assert [tuple(r) for r in group_variants(twice).collect()] == [("letters", None, "letters", 7, 0, None)]
    assert group_variants(twice.limit(0)).isEmpty()

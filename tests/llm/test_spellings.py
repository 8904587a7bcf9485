"""Spelling variants against a brute-force comparison of all pairs, on made-up words."""

import random
import re
from collections import Counter

from tidemark.llm import spellings


def edited(word, rnd):
    k, letter = rnd.randrange(len(word)), rnd.choice("abcdé")
    return rnd.choice([word[:k] + word[k + 1 :], word[:k] + letter + word[k:], word[:k] + letter + word[k + 1 :]])


def is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected_rows(words, min_length, min_count):
    n = {w: c for w, c in Counter(words).items() if len(w) >= min_length and c >= min_count}
    near = {w: [x for x in n if is_near(w, x)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        form[w] = best if best is not None and n[best] >= 2 * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root] is not None:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return rows


def test_variants_of_made_up_words(spark):
    rnd = random.Random(2)
    base = ["".join(rnd.choice("abcdé") for _ in range(rnd.randint(1, 9))) for _ in range(60)] + ["a" * 3000, "😀bcde"]
    pool = base + [edited(w, rnd) for w in base for _ in range(3)]
    pool += [edited(w, rnd) for w in pool if w]
    words = [w for w in pool if w for _ in range(rnd.choice([1, 1, 2, 3, 5, 11, 30]))]
    table = spark.createDataFrame([(w, 1, "x") for w in [*words, None, ""]], "word string, n int, near string")
    for min_length, min_count in ((5, 3), (1, 1)):
        got = [tuple(r) for r in spellings.spelling_variants(table, min_length, min_count).collect()]
        assert len(got) == len(set(got)) and set(got) == expected_rows(words, min_length, min_count)
    assert spellings.spelling_variants(table.where("false")).count() == 0


def test_words_are_runs_of_letters(spark):
    texts = [None, "", "One twO's É×é", "É naïve_x", "word " * 200_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, word int")
    got = Counter(tuple(r) for r in spellings.words_in(docs).collect())
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    assert got == Counter((i, w) for i, t in enumerate(lower) for w in re.findall("[A-Za-zÀ-ÿ]+", t))

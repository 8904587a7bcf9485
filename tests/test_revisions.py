"""Sources of revised files and smallest edit scripts, on small made-up files."""

import hashlib
import random

import pytest

from tidemark.operators import revisions as R

SCHEMA = "line_id long, path string, line_no int, value string"


def longest(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = row[:]
        for j, y in enumerate(b):
            row[j + 1] = last[j] + 1 if x == y else max(last[j + 1], row[j])
    return row[-1]


def test_common_lines_are_as_many_as_possible():
    rnd = random.Random(4)
    for _ in range(800):
        a, b = ([rnd.choice("abcd"[: rnd.randint(1, 4)]) for _ in range(rnd.randint(0, 9))] for _ in range(2))
        pairs = R.common_lines(a, b)
        assert all(a[i] == b[j] for i, j in pairs) and len(pairs) == longest(a, b)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))


@pytest.mark.parametrize("common_files", [1000, 1, 0])
def test_script_leads_from_source_to_revision(spark, common_files):
    rnd = random.Random(7)
    vocabulary = ["", " ", "license", "same"] + [f"line {i}" for i in range(25)]
    sources = {f"s{i}": ["license", *rnd.choices(vocabulary, k=rnd.randint(0, 14))] for i in range(14)}
    revisions = {"alone": ["nothing like it", ""], "blank": ["", " "], "hot": ["license", "x", "y"]}
    for i in range(20):
        lines = [x for x in sources[f"s{rnd.randrange(14)}"] if rnd.random() < 0.8]
        lines.insert(rnd.randint(0, len(lines)), rnd.choice(vocabulary))
        revisions[f"r{i}"] = [x + "\r" if i % 3 == 0 else x for x in lines]
    text_of = {}

    def table(files, first):
        rows = []
        for path, lines in files.items():
            for no, line in enumerate(lines):
                text_of[first + len(rows)] = line.removesuffix("\r")
                rows.append((first + len(rows), path, no, line))
        return spark.createDataFrame(rows, SCHEMA).repartition(3), rows

    (old, old_rows), (new, new_rows) = table(sources, 0), table(revisions, 10_000)
    sets = {p: {x.removesuffix("\r") for x in lines if x.strip()} for p, lines in (sources | revisions).items()}
    got = {r.path: r for r in R.line_changes(new, old, common_files).collect()}
    for path in revisions:
        shares = {s: len(sets[path] & sets[s]) / len(sets[path] | sets[s]) for s in sources if sets[path] & sets[s]}
        assert (path in got) == bool(shares)
        if not shares:
            continue
        r = got[path]
        assert r.source == min(shares, key=lambda s: (-shares[s], s))
        left = [text_of[i] for i, p, *_ in old_rows if p == r.source and i not in r.removed]
        assert left == [text_of[i] for i, p, *_ in new_rows if p == path and i not in r.added]
        a, b = ([x.removesuffix("\r") for x in lines] for lines in (sources[r.source], revisions[path]))
        assert r.changes == len(r.removed) + len(r.added) == len(a) + len(b) - 2 * longest(a, b)
        assert r.removed == sorted(r.removed) and r.added == sorted(r.added)
    assert R.line_changes(new.where("false"), old).count() == R.line_changes(new, old.where("false")).count() == 0


def test_digests_that_end_in_zero_bytes_are_compared_whole(spark):
    text = next(t for t in map(str, range(5000)) if hashlib.md5(t.encode()).digest()[-1] == 0)
    old, new = (spark.createDataFrame([(i, p, 1, text), (i + 1, p, 2, p)], SCHEMA) for i, p in ((1, "old"), (3, "new")))
    assert [tuple(r) for r in R.line_changes(new, old).collect()] == [("new", "old", 2, [2], [4])]

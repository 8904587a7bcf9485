import datetime as dt
import random

from pyspark.sql import functions as F

from tidemark.operators import model as M
from tidemark.operators import prices as P
from tidemark.operators.similarity import near_duplicate_pairs, pairs_to_compare


def jaccard(a, b):
    return len(a & b) / len(a | b)


def test_near_duplicates_against_brute_force(spark):
    rnd = random.Random(7)
    vocab = [f"w{i:04d}" for i in range(5000)]
    base = rnd.sample(vocab, 300)
    near = base[:294] + rnd.sample(vocab, 6)
    files = {
        "a.txt": base,
        "a_copy.txt": list(base),
        "a_near.txt": near,
        "b.txt": rnd.sample(vocab, 300),
        "c.txt": rnd.sample(vocab, 250),
        "empty.txt": ["x"],
    }
    data = [(p, " ".join(ws[i : i + 20])) for p, ws in files.items() for i in range(0, len(ws), 20)]
    got = {(r.path_a, r.path_b): r.similarity for r in near_duplicate_pairs(spark.createDataFrame(data, "path string, value string")).collect()}
    sets = {p: {w for w in ws if len(w) > 1} for p, ws in files.items()}
    linked = {frozenset(k) for k in got}
    assert frozenset(("a.txt", "a_copy.txt")) in linked
    assert frozenset(("a.txt", "a_near.txt")) in linked
    for (a, b), s in got.items():
        assert s == jaccard(sets[a], sets[b]) >= 0.8
    assert all("b.txt" not in k and "c.txt" not in k for k in linked)


def test_pairs_just_above_the_threshold_are_found_and_those_below_are_not(spark):
    rnd = random.Random(11)
    data, want = [], set()
    for i in range(40):
        words = [f"f{i}w{k}" for k in range(90 + 90)]
        common = 80 if i % 2 else 78  # of 100 words in either file: 0.8 or 0.78
        own = (100 - common) // 2
        a, b = words[: common + own], words[:common] + words[common + own : 100]
        rnd.shuffle(b)
        data += [(f"{i:02d}a", " ".join(a)), (f"{i:02d}b", " ".join(b))]
        if common == 80:
            want.add((f"{i:02d}a", f"{i:02d}b"))
    got = near_duplicate_pairs(spark.createDataFrame(data, "path string, value string"))
    assert {(r.path_a, r.path_b) for r in got.collect()} == want


def test_files_that_only_share_single_rare_words_are_not_compared(spark):
    # Every two of the files have a word that no third one has, and nothing else in common but frequent words.
    n, rows = 24, []
    for i in range(n):
        own = [f"own{i}w{k}" for k in range(100)] + [f"both{min(i, j)}and{max(i, j)}" for j in range(n) if j != i] + [f"all{k}" for k in range(77)]
        rows += [(f"{i:02d}", 200, w) for w in own]
    rows += [("similar", 200, w) for p, _, w in rows if p == "00" and w != "own0w0"] + [("similar", 200, "other")]
    got = pairs_to_compare(spark.createDataFrame(rows, "path string, size long, word string"), 0.8)
    assert [(r.path_a, r.path_b) for r in got.collect()] == [("00", "similar")]


def test_no_pair_of_small_files_is_missed(spark):
    rnd = random.Random(5)
    files = {f"{i:03d}": frozenset(rnd.sample([f"w{k}" for k in range(11)], rnd.randint(3, 11))) for i in range(150)}
    lines = spark.createDataFrame([(p, " ".join(ws)) for p, ws in files.items()], "path string, value string")
    for threshold in (0.6, 0.8):
        first = {ws: min(p for p in files if files[p] == ws) for ws in files.values()}
        want = {tuple(sorted((first[a], first[b]))) for a in first for b in first if a != b and jaccard(a, b) >= threshold}
        want |= {(first[ws], p) for p, ws in files.items() if p != first[ws]}
        assert {(r.path_a, r.path_b) for r in near_duplicate_pairs(lines, threshold).collect()} == want


def test_price_model_scores_held_out_sales(spark):
    rnd = random.Random(3)
    base = {"D1": 200_000, "D2": 400_000, "D3": 800_000}
    rows = []
    for i in range(3000):
        d = rnd.choice(list(base))
        t = rnd.choice("DSTF")
        price = int(base[d] * {"D": 1.5, "S": 1.1, "T": 0.9, "F": 0.6}[t] * rnd.uniform(0.95, 1.05))
        day = dt.datetime(2020 + i % 4, 1 + i % 12, 1, tzinfo=dt.timezone.utc)
        rows.append((i, f"t{i}", price, day, "CM2 0AA", t, "N", "F", "1", None, "ST", "T", d, "C", "A", "A"))
    schema = ("id long, transaction_id string, price long, date_of_transfer timestamp, postcode string, property_type string, "
              "old_new string, duration string, paon string, saon string, street string, town_city string, district string, "
              "county string, ppd_category_type string, record_status string")
    cur = P.merge_current(spark.createDataFrame(rows, schema), extra=True)
    scored = M.score_held_out(cur)
    n = scored.count()
    assert 450 < n < 750
    assert scored.agg(F.avg("abs_pct_error")).first()[0] < 0.05
    held = {r.transaction_id for r in scored.select("transaction_id").collect()}
    again = {r.transaction_id for r in M.score_held_out(cur).select("transaction_id").collect()}
    assert held == again

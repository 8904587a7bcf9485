"""Removal of repeated byte strings against a plain search, on made-up texts."""

import random

import numpy as np

from tidemark.llm import repeatedbytes


def plain_removal(texts, size):
    first, out = set(), {}
    for i in sorted(texts):
        text, gone = (texts[i] or "").encode(), set()
        for k in range(len(text) - size + 1):
            string = text[k : k + size]
            if string in first:
                gone.update(range(k, k + size))
            first.add(string)
        runs = sum(k - 1 not in gone for k in gone)
        out[i] = (len(text), len(gone), runs, bytes(b for k, b in enumerate(text) if k not in gone))
    return out


def made_up_texts(rnd):
    def prose(n):
        return " ".join("".join(rnd.choice("aeistnéж😀") for _ in range(rnd.randint(1, 7))) for _ in range(n))

    base, shared = prose(150), prose(30)
    texts = [None, "", "short", "a" * 700, "no " * 300, base, base, base[1:], "x" + base[:-3], shared[:99], shared[:100], prose(3000)]
    texts += [prose(rnd.randint(0, 20)) + shared + prose(rnd.randint(0, 20)) for _ in range(12)]  # ends of a repeat in many contexts
    for edits in range(1, 7):
        copy = list(base)
        for _ in range(edits):
            copy[rnd.randrange(len(copy))] = rnd.choice("xyz")
        texts.append("".join(copy))
    texts.append(texts[11][500:4000] + texts[11][300:900])
    return texts


def test_repeats_are_removed(spark, monkeypatch):
    monkeypatch.setattr(repeatedbytes, "RANGE_BYTES", 3000)
    texts = made_up_texts(random.Random(5))
    random.Random(1).shuffle(texts)
    texts = {i - 5: t for i, t in enumerate(texts)}
    rows = [(i, t, b"", 1) for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[3], (None, texts[0], b"", 1)], "doc_id long, text string, marks binary, part int").repartition(3)
    got = repeatedbytes.remove_repeated_bytes(docs).collect()
    expected = plain_removal(texts, 100)
    untouched = (texts[0] or "").encode()
    assert len(got) == len(rows) + 2
    for r in got:
        wanted = expected[r.doc_id] if r.doc_id is not None else (len(untouched), 0, 0, untouched)
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == wanted
    assert repeatedbytes.remove_repeated_bytes(docs.where("false")).count() == 0


def test_long_texts_are_parsed_in_chunks(monkeypatch):
    data = np.frombuffer("".join(t or "" for t in made_up_texts(random.Random(6))).encode(), dtype=np.uint8)
    ends, at = np.full(len(data), len(data)), np.arange(0, len(data) - 100, 7)
    whole = repeatedbytes.strings_at(data, at, 100)
    monkeypatch.setattr(repeatedbytes, "CHUNK", 333)
    marks = [repeatedbytes.mark(start, length) for start, length, *_ in repeatedbytes.phrases(data, ends, 100)]
    assert repeatedbytes.positions(np.concatenate(marks)).tolist() == list(range(len(data) - 99))
    assert (repeatedbytes.strings_at(data, at, 100) == whole).all()


def test_equal_keys_share_a_range_however_many_there_are():
    keys = np.array([0, 1, 2**63 - 1, 2**63, 2**63 + 1, 2**64 - 1], dtype=np.uint64)
    places = np.arange(len(keys))
    for parts in (1, 2, 3, 5, 64):
        rows = repeatedbytes.pack(keys, keys, places, places, parts).to_pylist()
        found = {int(k): r["part"] for r in rows for k in repeatedbytes.from_planes(r["keys"], np.uint64)}
        assert found == {int(k): min(int(k) // (2**64 // parts), parts - 1) for k in keys}

"""Repeated passages, collocations and vector codes against plain Python on rows made up for these tests."""

import collections
import math
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from mlbatch.llm import repeated_passages as passages
from mlbatch.llm.repeated_passages import drop_repeated_passages
from mlbatch.llm.vector_codes import compress_vectors, nearest_entries, with_label_errors

DOCS = "doc_id long, text string, lang string, passages string, runs int, n long"


def documents(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, "x", 1, 2) for i, t, lang in rows], DOCS)


def expected_passages(rows, window):
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in rows]
    first = {}
    for doc, words in split:
        for at in range(len(words) - window + 1):
            key = tuple(words[at : at + window])
            if doc is not None:
                first[key] = min(doc, first.get(key, doc))
    out = []
    for doc, words in split:
        gone = set()
        for at in range(len(words) - window + 1):
            if doc is not None and first[tuple(words[at : at + window])] < doc:
                gone.update(range(at, at + window))
        out.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    shared = [[f"p{k}w{i}" for i in range(rng.choice([50, 51, 70, 130]))] for k in range(6)]
    out = []
    for doc in range(60):
        text = [f"W{rng.randrange(10**6)}" for _ in range(rng.choice([0, 3, 40]))]
        for _ in range(rng.choice([0, 1, 2])):
            part = rng.choice(shared)
            start = rng.randrange(10)
            text += part[start : len(part) - rng.randrange(10)] + [f"x{rng.randrange(10**6)}"] * rng.randrange(3)
        out.append((doc, rng.choice(["  ", " ", "\n"]).join(text), "en"))
    same = out[5][1] + " " + " ".join(shared[3])
    out += [(100 + i, same, "en") for i in range(5)] + [(100, same, "en"), (7, same + " end", "en")]
    out += [(None, same, None), (201, None, "en"), (202, "", "en"), (203, " \t\n", None), (204, "a é " * 2000, "fr"), (205, "É a é " + "a é " * 1500, "fr")]
    return out


@pytest.mark.parametrize("most", [passages.TREE_SEGMENTS, 3])
def test_repeated_passages_equal_plain_python(spark, rows, monkeypatch, most):
    """With few segments for each tree, most passages take the way of very common ones."""
    monkeypatch.setattr(passages, "TREE_SEGMENTS", most)
    found = [tuple(r) for r in drop_repeated_passages(documents(spark, rows)).collect()]
    assert sorted(found, key=repr) == expected_passages(rows, 50)


def test_a_very_long_text_repeats_a_short_one(spark):
    long = " ".join(f"n{i}" for i in range(200_000))
    docs = documents(spark, [(2, long, "en"), (1, " ".join(f"n{i}" for i in range(1000, 1060)), "en")])
    assert {r.doc_id: r.n_removed for r in drop_repeated_passages(docs).collect()} == {1: 0, 2: 60}


def expected_collocations(rows, min_count, most):
    count = collections.defaultdict(collections.Counter)
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                count[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in count.items():
        total = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: c for p, c in f.items() if len(p) > 1 and c >= min_count}
        covered = set()
        for p, c in candidates.items():
            for size in range(2, len(p)):
                covered |= {q for i in range(len(p) - size + 1) if 100 * c >= 80 * f[q := p[i : i + size]]}
        scored = []
        for p, a in candidates.items():
            if p not in covered:
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total, -score))
    return sorted(out)


def expected_codes(vectors):
    whole = {i: [math.floor(4096 * x) for x in v] for i, v in vectors}
    size = len(next(iter(whole.values()))) // 8
    parts = {i: [v[p * size : (p + 1) * size] for p in range(8)] for i, v in whole.items()}
    books = [[parts[i][p] for i in sorted(parts)[:16]] for p in range(8)]

    def nearest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry)), n) for n, entry in enumerate(book))

    for _ in range(6):
        for p, book in enumerate(books):
            groups = collections.defaultdict(list)
            for v in parts.values():
                groups[nearest(v[p], book)[1]].append(v[p])
            for n, members in groups.items():
                book[n] = [sum(c) // len(members) for c in zip(*members)]
    codes = {}
    for i, v in parts.items():
        found = [nearest(v[p], books[p]) for p in range(8)]
        codes[i] = ("".join(f"{n:02x}" for _, n in found), sum(d for d, _ in found))
    return codes, books


@pytest.mark.parametrize("scale,count", [(1.0, 300), (1e30, 60), (1.0, 5)])
def test_vector_codes_equal_plain_python(spark, scale, count):
    rng = random.Random(2)
    good = [(i, [rng.choice([0.5, -0.25, 0.125, rng.gauss(0, 1)]) * scale for _ in range(24)]) for i in range(10, 10 + count)]
    good += [(1000 + i, good[i][1]) for i in range(3)]
    odd = [(1, None), (2, [0.5] * 23 + [None]), (3, [float("nan")] * 24), (None, [0.5] * 24), (4, [float("inf")] * 24), (2000, [0.5] * 16), (5, [])]
    rows = [(i, v, (i or 0) % 4 or None, 1) for i, v in good + odd] + [(good[0][0], good[0][1], good[0][0] % 4 or None, 1)]
    codes, books = compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, error int"))
    found = with_label_errors(codes).collect()
    expected, expected_books = expected_codes(good)
    expected = {i: (code, error if error < 2**63 else None) for i, (code, error) in expected.items()}
    assert {r.vec_id: (r.code, r.error) for r in found} == expected and len(found) == len(expected)
    assert books.tolist() == expected_books
    if scale == 1.0:
        for row in found:
            assert row.label_error == sum(r.error for r in found if r.label == row.label)


def test_entry_tree_finds_the_lowest_of_equal_entries():
    rng = np.random.default_rng(4)
    entries = rng.integers(-3, 4, (200, 2))
    points = rng.integers(-5, 6, (500, 2))
    distances = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    number, best = nearest_entries(points, entries)
    assert (number == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()

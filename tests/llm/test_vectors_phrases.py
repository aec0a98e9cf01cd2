"""Whitening, approximate search and phrases on small made-up rows, against plain versions of the same results."""

import re
from collections import Counter

import numpy as np
import pytest

from inspectra.llm import cluster_tree, phrases, whitening

VECTORS = "vec_id bigint, embedding array<double>, row string, x string, id string"


def vector_rows(spark, vectors, odd=True):
    rows = [(i, None if v is None else [float(c) for c in v], "r", "x", "i") for i, v in enumerate(vectors)]
    if odd:
        inf, nan = float("inf"), float("nan")
        rows += [(900, None, None, None, None), (901, [1.0, None], "", "", ""), (902, [nan, 0.0], "", "", ""),
                 (903, [inf, 1.0], "", "", "")]
    return spark.createDataFrame(rows, VECTORS)


def test_one_vector_at_a_time_gives_the_whole_decomposition():
    rng = np.random.default_rng(1)
    rows = [*rng.normal(size=(40, 7)), np.zeros(7), np.eye(7)[0], np.eye(7)[0] * 1e-9, *np.repeat([np.ones(7)], 3, 0)]
    values, basis, total = np.zeros(7), np.eye(7), np.zeros((7, 7))
    for row in rows:
        values, basis = whitening.add_vector(values, basis, row)
        total += np.outer(row, row)
        assert np.allclose(basis * values @ basis.T, total, atol=1e-11)
        assert np.allclose(basis.T @ basis, np.eye(7), atol=1e-12)


@pytest.mark.parametrize("n, dim", [(700, 12), (1, 3), (0, 3)])
def test_whitening_matches_a_plain_eigendecomposition(spark, n, dim):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(n, dim)) @ np.diag(np.arange(1, dim + 1)) * 0.1
    found = whitening.whiten(whitening.whole_numbers(vector_rows(spark, x)).repartition(5)).toPandas()
    assert len(found) == n * min(dim, 8)
    if n > 1:
        whole = np.floor(1024 * x).astype(int) + 100_000
        away = n * whole - whole.sum(0)
        values, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
        found = found.sort_values(["id", "component"])
        got = found["whitened"].to_numpy().reshape(n, 8)
        want = (away / n) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
        assert np.allclose(np.abs(got), np.abs(want), atol=1e-8)
        assert found["deviation"].tolist()[::8] == [sum(int(c)**2 for c in row) for row in away]
        assert np.allclose(found["explained"][:8], values[::-1][:8] / values.sum(), rtol=1e-9)
        assert found["identity_error"].max() < 1e-9
    elif n:
        assert found["whitened"].isna().all() and (found["deviation"] == 0).all()


@pytest.mark.parametrize("n, copies", [(3000, 400), (15, 3), (0, 0)])
def test_most_true_neighbours_are_found(spark, monkeypatch, n, copies):
    monkeypatch.setattr(cluster_tree, "CELL", 300)
    monkeypatch.setattr(cluster_tree, "QUERIES", 40)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(n, 10)) * rng.uniform(0.5, 2, size=(n, 1))
    x[:copies] = 1.0  # many equal vectors
    rows = vector_rows(spark, [*x, np.zeros(10)])
    vectors = cluster_tree.usable_vectors(rows).checkpoint()
    found = cluster_tree.nearest(vectors, vectors.where("id % 20 = 0"), k=5).toPandas()
    hits = total = 0
    for q in range(0, n, 20):
        scores = x @ x[q]
        others = sorted((i for i in range(n) if i != q), key=lambda i: (-round(scores[i], 9), i))[:5]
        own = found[found["query_id"] == q].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, len(others) + 1))
        assert np.allclose(own["score"], scores[own["vec_id"]]) and q not in own["vec_id"].tolist()
        hits, total = hits + len(set(own["vec_id"]) & set(others)), total + len(others)
        if q < copies and n > 1000:
            assert own["vec_id"].tolist() == others  # the smallest ids of many equal ones
    assert hits >= 0.9 * total and (total or not len(found))


def plain_phrases(rows, min_count, top):
    n, counts = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    frequent = {p: c for p, c in counts.items() if c >= min_count and len(p) > 2}
    best = {}
    for (lang, *words), a in frequent.items():
        inside = [f for (other, *longer), f in frequent.items() if other == lang and len(longer) > len(words)
                  and any(longer[i:i + len(words)] == words for i in range(len(longer)))]
        if not any(100 * f >= 80 * a for f in inside):
            cuts = [(2_000_000 * a // (counts[lang, *words[:k]] + counts[lang, *words[k:]]), k)
                    for k in range(1, len(words))]
            score, k = min(cuts)
            best.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[lang, *words[:k]],
                                              counts[lang, *words[k:]]))
    return {(lang, rank, p.decode(), -a, l, r, n[lang], -s) for lang, found in best.items()
            for rank, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)}


@pytest.mark.parametrize("filled, buffer", [(phrases.FILLED, phrases.BUFFER), (1, 500)])
def test_phrases_match_plain_counting(spark, monkeypatch, filled, buffer):
    monkeypatch.setattr(phrases, "FILLED", filled)
    monkeypatch.setattr(phrases, "BUFFER", buffer)
    rng = np.random.default_rng(4)
    words = ["The", "the", "of", "New", "York", "city", "é", "中文", "A-b", "x\x85y", "ok ok"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "! ", "\x0b"]
    texts = ["".join(w + g for w, g in zip(rng.choice(words, 60), rng.choice(gaps, 60))) for _ in range(80)]
    texts += ["new york city hall"] * 9 + ["a a a a a a"] * 3 + [None, "", " \t", ".,;", "word"]
    langs = ["en", "de", None, "und", "en"]
    rows = [(langs[i % 5], t, "k", "n") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "lang string, text string, key string, n string")
    found = phrases.collocations(docs, min_count=4, top=50).collect()
    assert {tuple(r) for r in found} == plain_phrases([r[:2] for r in rows], 4, 50)
    assert len(found) > 60
    assert phrases.collocations(docs.limit(0)).count() == 0

"""Token counts, whitened embeddings and phrases against the library, numpy and plain counting."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dimloom.llm import collocations, eigen, token_counts, whitening
from dimloom.llm.phrase_index import phrases
from dimloom.llm.words import word_blocks

# Odd texts, made up for the test.
ODD = [None, "", " \n\t", "x" * 30_000, "<|endoftext|> a<|endoftext|>b <|EndOfText|>c", "I'LL  don't\x0bé x́ ́a İSTANBUL ΑΣ 12 34", "a\x85b c\x1cq"]


def made_up_texts(n=120, seed=5):
    """Sentences over few words, so that phrases repeat."""
    pick = np.random.default_rng(seed)
    words = ["The", "the", "red", "house", "on", "hill,", "of", "course.", "é", "new", "york;", "city\n"]
    return [" ".join(pick.choice(words, pick.integers(1, 60))) for _ in range(n)]


def test_token_counts_match_the_library(spark):
    texts = ODD + made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] * 2, "doc_id bigint, text string, n_tokens string")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    want = [len(e) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    got = token_counts.token_counts(docs, limit=20).collect()
    assert len(got) == 2 * len(texts)
    for r in got:
        size = len((texts[r["doc_id"]] or "").encode())
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (size, want[r["doc_id"]], want[r["doc_id"]] > 20)
    assert token_counts.token_counts(docs.limit(0)).count() == 0


def test_long_texts_are_cut_at_white_space_and_rare_words_forgotten(monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_WORDS", 30)
    texts = [*ODD, " ".join(made_up_texts()), "end"]
    pieces, owner = token_counts.cut_long_texts(pa.array(texts)[1:], 200)
    parts = defaultdict(str)
    for text, at in zip(pieces.to_pylist(), owner.tolist()):
        parts[at] += text
    assert [parts[i] for i in range(len(texts) - 1)] == texts[1:] and len(pieces) > len(texts)
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    counter, library = token_counts.WordCounter(path), Tokenizer.from_file(path)
    for _ in range(2):
        got = sum(int(counter.count(block).sum()) for block in word_blocks(pieces))
        assert got == sum(len(library.encode(t, add_special_tokens=False)) for t in texts[1:])


@pytest.mark.parametrize("size", [1, 2, 3, 30])
def test_leading_components_solve_the_eigenproblem(size):
    rng = np.random.default_rng(size)
    square = rng.standard_normal((size, size))
    turn = np.linalg.qr(square)[0]
    line = square[:, :1] @ square[:, :1].T
    close = turn @ np.diag(np.r_[2.0, 2.0, 2.0 - 1e-9, np.ones(size)][:size]) @ turn.T
    for matrix in (square @ square.T, line, np.eye(size), close, np.zeros((size, size))):
        values, vectors = eigen.leading_components(matrix, 4)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], atol=1e-12 * size)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * size)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(3)
    good = np.round(rng.standard_normal((60, 6)) * [9, 5, 3, 2, 1, 1] + 40, 3)
    good[40:] = good[0]  # copies count once for the covariance
    rows = [(i, v) for i, v in enumerate(good.tolist())]
    broken = [None, [1.0] * 5, [1.0] * 5 + [None], [float("nan")] * 6, [1.0] * 5 + [float("inf")]]
    table = spark.createDataFrame([(i, v, "x") for i, v in [*rows, *((100 + i, v) for i, v in enumerate(broken))]], "vec_id bigint, embedding array<double>, x string")
    got = {(r["vec_id"], r["component"]): r for r in whitening.whitened(table).collect()}
    assert set(got) == {(i, k) for i in range(60) for k in range(1, 5)}
    x = np.floor(good * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    for k in range(1, 5):
        want = (x - sums / n) @ axes[:, -k] / np.sqrt(values[-k])
        have = np.array([got[i, k]["whitened"] for i in range(60)])
        assert np.allclose(have * np.sign(have[0]), want * np.sign(want[0]), atol=1e-9)
        assert got[0, k]["explained"] == pytest.approx(values[-k] / values.sum())
    assert [int(got[i, 1]["deviation"]) for i in range(60)] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert got[0, 1]["n"] == n and got[0, 1]["identity_error"] < 1e-12
    assert whitening.whitened(table.where("vec_id = 1")).count() == 0  # one vector has no variance
    assert whitening.whitened(table.where("vec_id >= 103")).count() == 0
    assert whitening.whitened(table.limit(0)).count() == 0


def test_phrase_index_counts_every_phrase():
    for seed, size in enumerate([1, 2, 9, 400]):
        text = np.r_[0, np.random.default_rng(seed).integers(0, 4, size), 0]
        want = Counter(tuple(text[i : i + k].tolist()) for k in (2, 3, 4) for i in range(len(text) - k + 1))
        found = [(tuple(w), c) for level in phrases(text, 4) for w, c in zip(level.words.tolist(), level.count.tolist())]
        assert len(found) == len(dict(found)) and dict(found) == {p: c for p, c in want.items() if 0 not in p}


def plain_collocations(rows, min_count, limit):
    total, found = Counter(), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            own = re.findall("[^ \t]+", piece)
            total[lang] += len(own)
            found.update((lang, tuple(own[i : i + k])) for k in range(1, 5) for i in range(len(own) - k + 1))
    frequent = {(lang, p): a for (lang, p), a in found.items() if len(p) > 1 and a >= min_count}
    inner = {(lang, p[i : i + k]) for (lang, p), b in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
             if 100 * b >= 80 * found[lang, p[i : i + k]]}
    out = defaultdict(list)
    for (lang, p), a in frequent.items():
        if (lang, p) not in inner:
            cuts = [(found[lang, p[:k]], found[lang, p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            out[lang].append((-score, -a, " ".join(p).encode(), left, right))
    return {
        (lang, i, p.decode(), -a, left, right, total[lang], -score)
        for lang, own in out.items()
        for i, (score, a, p, left, right) in enumerate(sorted(own)[:limit], 1)
    }


def test_collocations_match_plain_counting(spark):
    texts = [(t, lang) for i, t in enumerate(ODD + made_up_texts()) for lang in ("en", "EN", None)[: 1 + i % 3]]
    docs = spark.createDataFrame([(i, t, lang, "x") for i, (t, lang) in enumerate(texts)], "doc_id bigint, text string, lang string, phrase string")
    for limit in (2000, 7):
        got = collocations.collocations(docs, min_count=5, limit=limit).collect()
        assert len(got) > 10 and {tuple(r) for r in got} == plain_collocations([(lang, t) for t, lang in texts], 5, limit)
    assert collocations.collocations(docs.limit(0)).count() == 0
    assert collocations.collocations(docs.where(F.col("text").isNull())).count() == 0

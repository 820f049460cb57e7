"""Searches for repeated passages and for test items against brute-force versions."""

import re

import numpy as np
import pytest

import corpus_pipeline
from dimloom.llm import contamination, repeated_lines


def lines_left(texts):
    """Each text without the runs of fifty words in whole lines that stand before, apart from themselves."""
    rows = [[(i, line) for i, line in enumerate((t or "").split("\n")) if line.split()] for t in texts]
    seen, out = {}, []
    for doc, own in enumerate(rows):
        gone = set()
        for a in range(len(own)):
            for b in range(a, len(own)):
                run = tuple(line for _, line in own[a : b + 1])
                if sum(len(line.split()) for line in run) >= 50:
                    at = seen.setdefault(run, (doc, b))
                    if at[0] < doc or at[1] < a:
                        gone |= set(range(own[a][0], own[b][0] + 1))
        kept = [line for i, line in enumerate((texts[doc] or "").split("\n")) if i not in gone]
        out.append("\n".join(kept))
    return out


def test_repeated_passages_match_all_runs(spark):
    # Lines made up for the test, drawn from few so that runs repeat within and across texts.
    draw = np.random.default_rng(11)
    lines = [" ".join(f"w{i}x{j}" for j in range(n)) for i, n in enumerate([3, 9, 14, 20, 31, 52])] + ["", " "]
    songs = [[lines[i] for i in draw.integers(0, len(lines), 12)] for _ in range(6)]
    texts = ["\n".join(["a b c"] * n) for n in (30, 17, 16, 45)]
    texts += ["\n".join(["d e f"] * 45), "", " \n"]
    for _ in range(25):
        a, b = (songs[i] for i in draw.integers(0, len(songs), 2))
        texts.append("\n".join(a[draw.integers(0, 6) :] + [f"own {draw.integers(99)}"] + b[: draw.integers(3, 12)]))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    got = {r["doc_id"]: r["text"] for r in repeated_lines.cleaned_texts(rows).collect()}
    assert got == dict(enumerate(lines_left(texts)))


@pytest.mark.parametrize("index_items", [1000, 15])
def test_leaks_match_all_pairs(spark, monkeypatch, index_items):
    # Items of every length and texts that hold them with a few changed words, made up for the test.
    monkeypatch.setattr(contamination, "INDEX_ITEMS", index_items)
    draw = np.random.default_rng(4)
    items = {n: [f"w{i}" for i in draw.integers(0, 400, n)] for n in range(1, 41)}
    texts = ["", "...", None]
    for n, item in items.items():
        for changes in {0, n // 5, n // 5 + 1}:
            words = list(item)
            for at in draw.permutation(n)[:changes]:
                words[at] = draw.choice(["", "new", f"{words[at]} more"])
            around = [f"v{i}" for i in draw.integers(0, 400, 10)]
            texts.append(" ".join(around[:5] + words + around[5:]) + ".")
    want = set()
    number = {}
    for doc, text in enumerate(texts):
        words = [number.setdefault(w, len(number)) for w in re.findall("[a-z0-9]+", text or "")]
        for n, item in items.items():
            far = contamination.edit_distance_within([number.setdefault(w, len(number)) for w in item], words)
            if far <= (n // 5 if n >= 8 else 0):
                want.add((doc, n, far))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    tests = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id bigint, text string")
    got = [tuple(r) for r in contamination.contaminated_documents(docs, tests).collect()]
    assert len(got) == len(want) and set(got) == want and len({n for _, n, _ in want}) == 40
    clean = contamination.without_benchmark(docs, tests)
    assert {r["doc_id"] for r in clean.collect()} == set(range(len(texts))) - {doc for doc, _, _ in want}


def test_pipeline_stages_keep_columns_of_any_name(spark, tmp_path):
    # A trusted corpus with a copy, a repeated passage and a leaked item, made up for the test.
    draw = np.random.default_rng(6)
    texts = [" ".join(f"word{i}" for i in draw.integers(0, 300, 70)) for _ in range(30)]
    item = " ".join(texts[3].split()[10:40])
    texts += [texts[0], f"{texts[1]}\nand a line of its own", None, ""]
    names = ["_id", "_version", "_cut", "_gone", "gone", "cut", "version", "row", "_trusted", "size", "hits"]
    rows = [(i, text, "en", "s", len(text or ""), *names) for i, text in enumerate(texts)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars int, " + ", ".join(f"`{n}` string" for n in names)
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    stages = dict(corpus_pipeline.STAGES)
    left = {}
    for name in list(stages)[:-1]:
        out = stages[name](spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        left[name] = {r["doc_id"] for r in out.collect()}
    everything = set(range(len(texts)))
    assert left["line dedup"] == everything - {30} and left["near dedup"] == everything - {30, 31}
    assert left["decontamination"] == everything - {3} and not left["quality classifier"] & {32, 33}
    done = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert 3 not in done and len(done) >= 25 and all(len(r["ids"]) > 70 for i, r in done.items() if i < 30)

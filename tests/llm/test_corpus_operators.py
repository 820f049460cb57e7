"""Corpus operators against brute-force versions, exact round trips and the stored tables."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dimloom.config import checkpoint_root
from dimloom.llm import bpe, chat, contamination, language, near_duplicates, pages, personal_data, quality_model, quality_rules, repeated_lines

DOCS = "doc_id bigint, text string, lang string, band string, id string"


def words(text):
    return re.findall("[^ \t-\r]+", text or "")


def made_up(n, seed, size=12):
    """Random words, made up for the test."""
    pick = np.random.default_rng(seed).integers(0, 5000, n * size).reshape(n, size)
    return [" ".join(f"w{i}" for i in row) for row in pick]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, empty, null and long texts, made up for the test."""
    long = made_up(1, 1, 80)[0]
    near = long.replace(long.split()[40], "changed", 1)
    texts = [long, near, long.upper(), long, None, "", " \n\t", "one two", "ONE  two", "x" * 200_000]
    texts += [f"{a}\n{long}\n{b}" for a, b in zip(made_up(6, 2), made_up(6, 3))] + made_up(20, 4)
    texts += ["again and again we say " * 12, "| # $ " * 40, "line one here\n" * 30]
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, "b", "i") for i, t in enumerate(texts)], DOCS).coalesce(2)


def test_near_duplicates_match_all_pairs(docs):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    sets = {}
    for i, text in texts.items():
        own = words((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(own[j : j + 5]) for j in range(max(len(own) - 4, 1))} if own else set()
    root = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in texts}


def test_repeated_passages_stay_once(docs):
    out = {r["doc_id"]: r for r in repeated_lines.cleaned_texts(docs).collect()}
    passage = out[0]["text"]
    assert out[0]["n_removed_lines"] == 0 and out[3]["text"] == ""
    shared = [i for i, r in out.items() if passage in (r["text"] or "")]
    assert shared == [0] and out[4]["text"] is None
    assert all(len(out[i]["text"].split("\n")) == 2 for i in range(10, 16))
    kept = repeated_lines.keep_new_lines(docs)
    assert kept.columns == docs.columns and 3 not in [r["doc_id"] for r in kept.collect()]


def test_repeated_passages_go_to_their_last_line(spark):
    long, short = made_up(1, 6, 60)[0], made_up(4, 7, 5)
    passage = "\n".join([short[0], long, "", *short[1:]])
    # The second text is an exact copy; the third has the passage between lines of its own.
    texts = [passage, passage, f"own start\n{passage}\nown end", "\n".join(short)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    out = {r["doc_id"]: r["text"] for r in repeated_lines.cleaned_texts(rows).collect()}
    assert out == {0: passage, 1: "", 2: "own start\nown end", 3: texts[3]}
    assert [r["doc_id"] for r in repeated_lines.keep_new_lines(rows).orderBy("doc_id").collect()] == [0, 2, 3]


def test_quality_measurements_match_plain_python(docs):
    for r in quality_rules.document_verdicts(docs).join(docs.select("doc_id", "text"), "doc_id").collect():
        own = words(r["text"])
        seen = Counter(tuple(own[i : i + 5]) for i in range(len(own) - 4))
        repeated = {i + k for i in range(len(own) - 4) if seen[tuple(own[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in (r["text"] or "").split("\n") if words(line)]
        want = (len(own), sum(map(len, own)), len(re.findall("[#*$%&|<>]", r["text"] or "")), len(lines) - len(set(lines)), len(repeated))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (want[0] < 10 or 100 * want[4] > 20 * want[0])


def test_ablations_count_each_rule(docs):
    ledger = quality_rules.rule_ledger(docs)
    few = quality_rules.ablations(ledger).where("rule = 'few_words'").first()
    assert few["failing"] == ledger.where("n_words < 10").count()


def test_encoding_equals_the_library(spark):
    path = bpe.vocabulary_path()
    library = Tokenizer.from_file(path)
    # Odd characters, control strings and long words, made up for the test.
    texts = ["", "The quick brown fox's DEN!!", "a<|endoftext|>b", "Σας İstanbul ½ é", "日本語 😀", "ab" * 5000, None, "  "]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for r in bpe.tokenized(rows).collect():
        want = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["ids"] == want and r["decoded"] == library.decode(want, skip_special_tokens=False)


def test_conversations_read_back(spark):
    # Chat turns made up for the test, with control strings inside.
    said = {(1, 0): ("user", r"<|end|> <\|text|>"), (1, 1): ("assistant", " é <|turn|>😀<"), (1, 2): ("assistant", "|x "), (2, 0): (None, None)}
    rows = [(c, t, role, text) for (c, t), (role, text) in said.items()]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    got = {r["conv_id"]: r for r in chat.conversation_digests(table).collect()}
    learned = " é <|turn|>😀<|x "
    spoken = "".join(f"{role}\n{text}\n" for (c, _), (role, text) in said.items() if c == 1)
    assert (got[1]["n_turns"], got[1]["loss_chars"]) == (3, len(learned))
    assert got[1]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    assert got[1]["turns_sha256"] == hashlib.sha256(spoken.encode()).hexdigest()
    assert got[2]["loss_chars"] == 0


def test_conversations_are_formatted_few_at_a_time():
    batch = pa.record_batch({"conv_id": list(range(2 * chat.PORTION + 1))})
    portions = list(chat._portions(iter([batch])))
    assert [p.num_rows for p in portions] == [chat.PORTION, chat.PORTION, 1]
    assert pa.Table.from_batches(portions) == pa.Table.from_batches([batch])


def test_conversation_tokens_match_the_library():
    # Chat turns made up for the test; the last text exceeds the stack of the fast encoder's word pattern.
    turns = [("user", "It's 42 <|endoftext|>  \n\té"), ("assistant", "漢字 <|end|> ok "), ("assistant", " " * 1_000_001 + "x")]
    path = chat.vocabulary_path()
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    library.add_tokens([chat.TURN, chat.TEXT, chat.END])
    for shown in (turns[:2], turns):
        text, spans = chat.render(shown)
        ids = chat.encoder(path).encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        mask = chat.loss_mask(*chat.encoder(path).offsets(ids), spans)
        assert chat.learned_text(ids, mask, path) == "".join(said for role, said in shown if role == "assistant")


def test_personal_data_spans(spark):
    # Addresses and numbers made up for the test; the card number is a well-known test number.
    texts = ["a@b.c.d_e@f.gh", "1.2.3.4 300.1.1.1", "😀 4111 1111 1111 1111, 4111-1111-1111-1112", "+1 (743) 555-3824", None, "", "9" * 3000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = [r["spans"] for r in personal_data.span_digests(rows).orderBy("doc_id").collect()]
    assert got == ["email:0:7,email:7:14", "ip:0:7", "card:2:21", "phone:0:17", "", "", ""]


def test_leaks_allow_few_edits(spark, docs):
    item = made_up(1, 9, 30)[0]
    changed = item.split()
    changed[3], changed[17] = "other", "words"
    texts = [f"before {item}, after", "so " + " ".join(changed).upper(), " ".join(item.split()[:12]), None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    tests = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (None, "")], "item_id bigint, text string")
    found = contamination.contaminated_documents(rows, tests).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(0, 7, 0), (1, 7, 2)]
    assert contamination.contaminated_documents(docs, tests.limit(0)).count() == 0


def test_edit_distance_matches_the_plain_recurrence():
    draw = np.random.default_rng(5)
    for _ in range(200):
        pattern, text = draw.integers(0, 4, draw.integers(1, 9)).tolist(), draw.integers(0, 4, draw.integers(0, 15)).tolist()
        row = [0] * (len(text) + 1)
        for i, a in enumerate(pattern, 1):
            last, row = row, [i]
            for j, b in enumerate(text, 1):
                row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (a != b)))
        assert contamination.edit_distance_within(pattern, text) == min(row)


def test_article_text_without_surroundings():
    page = (
        '<html><head><title>T</title></head><body><nav><a>menu</a></nav><article><h1>Head</h1><p>Some <b>bo</b>ld &amp; text'
        '<aside>more</aside></p><div class="comments">nice words here</div></article><footer>end</footer><p cut'
    )
    assert pages.main_text(page, {}) == "Head Some bold & text"
    assert pages.main_text("", {}) == "" and pages.main_text("<script>x", {}) == ""


def test_languages_of_held_out_documents(spark, sf_small):
    rows = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    got = language.document_languages(rows).join(rows.select("doc_id", "lang"), "doc_id").where("held_out")
    assert got.where("lang_pred = lang").count() >= 0.97 * got.count()


def test_quality_model_separates_labelled_documents(spark, sf_small):
    rows, labels = (spark.read.parquet(os.path.join(sf_small, f"{t}.parquet")) for t in ("documents", "labels"))
    got = quality_model.document_quality(rows, labels).join(labels, "doc_id")
    groups = got.groupBy("quality", "toxic").agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    kept = {(r["quality"], r["toxic"]): r["kept"] for r in groups.collect()}
    assert kept[1, 0] >= 0.97 and kept[0, 0] <= 0.2 and kept[1, 1] <= 0.8
    assert got.select("lang", "threshold").distinct().count() == got.select("threshold").distinct().count() == 4


def test_senseless_word_order_is_rejected(spark):
    # Sentences made up for the test: each word allows three next ones.  The last texts have the same words shuffled.
    # All words begin and end alike, so that spelling across a space tells nothing.
    draw = np.random.default_rng(8)
    names = ["k" + "".join(draw.choice(list("abcdefghij"), 5)) + "kkk" for _ in range(200)]
    follow, texts = draw.integers(0, 200, (200, 3)), []
    for _ in range(260):
        at = [0]
        while len(at) < 120:
            at.append(follow[at[-1], draw.integers(3)])
        texts.append(" ".join(names[i] for i in at))
    texts += [" ".join(draw.permutation(text.split())) for text in texts[200:230]]
    rows = spark.createDataFrame([(i, text, "en") for i, text in enumerate(texts)], "doc_id bigint, text string, lang string")
    labels = spark.range(200).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    got = quality_model.document_quality(rows, labels).collect()
    kept = [r["doc_id"] for r in got if r["kept"]]
    assert sum(r["doc_id"] >= 260 and r["perplexity"] <= r["threshold"] for r in got) >= 15
    assert sum(200 <= i < 260 for i in kept) >= 55 and max(kept) < 260


def test_rare_words_count_like_frequent_ones(spark, docs, monkeypatch):
    rows = docs.select("text", F.xxhash64("text").alias("version"), F.when(F.col("doc_id") % 2 == 0, True).alias("_trusted"))

    def gains():
        return {r["version"]: r["gain"] for r in quality_model.word_order_gains(rows).collect() if r["gain"]}

    want = gains()
    monkeypatch.setattr(quality_model, "FREQUENT", 3)
    monkeypatch.setattr(quality_model, "MAP_BITS", 8)
    assert want and gains() == pytest.approx(want)


def test_word_pairs_do_not_stay_on_disk(spark):
    def stored():
        root = checkpoint_root(spark).removeprefix("file:")
        return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(root) for name in names)

    texts = [(i, text, "en") for i, text in enumerate(made_up(200, 9, 300))]
    rows = spark.createDataFrame(texts, "doc_id bigint, text string, lang string")
    labels = rows.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    before = stored()
    assert quality_model.document_quality(rows, labels).count() == 200
    # The 60,000 pairs take at least 16 bytes each.
    assert stored() - before < 500_000


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    for job in (near_duplicates.near_duplicates, repeated_lines.cleaned_texts, quality_rules.document_verdicts, personal_data.span_digests, bpe.token_digests, language.document_languages):
        assert job(none).count() == 0
    labels = none.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    assert quality_model.document_quality(none, labels).count() == 0
    assert quality_model.document_quality(docs, labels).where("kept").count() == docs.where("length(text) > 0").count()


def test_ngram_probabilities_add_up():
    draw = np.random.default_rng(3)
    levels = []
    for order in range(1, quality_model.ORDER + 1):
        contexts = np.unique(draw.integers(0, 64 ** (order - 1), 20))
        ngrams = contexts * 64 + 5
        levels.append((ngrams, np.full(len(ngrams), 0.7), contexts, np.full(len(contexts), 0.3)))
    sums = np.exp(quality_model.KneserNey(levels).logs().astype(float)).reshape(-1, 64).sum(axis=1)
    assert np.allclose(sums, 1, atol=1e-3)


def test_tokens_decode_in_blocks(monkeypatch):
    monkeypatch.setattr(bpe, "DECODED_TOKENS", 2)
    one = bpe.encoder(bpe.vocabulary_path())
    ids = [np.frombuffer(p, "<i4").tolist() for p in one.encode(["a b c", "", "dog"])]
    assert one.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == ["a</w> b</w> c</w>", "", "dog</w>"]

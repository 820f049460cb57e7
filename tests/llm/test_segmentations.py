"""Word probabilities against the sum over all listed segmentations."""

import os

import numpy as np
import sentencepiece

from dimloom.llm import language


def test_word_scores_sum_all_segmentations(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], language.VOCABULARY)
    pieces = language.PieceTable(path)
    draw = np.random.default_rng(2)
    table = draw.random((pieces.size + 1, 3)) / 1000
    table[-1] = 0
    model = language.LanguageModel(path, ["a", "b", "c"], table)
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=path)
    known = {vocabulary.id_to_piece(i).lstrip("▁").encode().lower() for i in range(vocabulary.get_piece_size())}
    words = [w.encode() for w in ["a", "international", "responsibilities", "straße", "información", "ok", "漢字漢"]]

    def listed(word):
        """Adds up every segmentation, one after another."""
        total = np.zeros(3)
        for cuts in range(1 << (len(word) - 1)):
            ends = [i + 1 for i in range(len(word) - 1) if cuts >> i & 1] + [len(word)]
            parts = [word[a:b] for a, b in zip([0, *ends], ends)]
            if all(len(p) == 1 or p in known for p in parts):
                total += np.prod([table[number(p)] for p in parts], axis=0)
        return np.log(total)

    def number(piece):
        data = np.frombuffer(piece, np.uint8)
        return pieces.find(language.hash_spans(data, np.array([0]), np.array([len(piece)])))[0]

    ends = np.cumsum([len(w) for w in words])
    data, starts = np.frombuffer(b"".join(words), np.uint8), np.concatenate([[0], ends[:-1]])
    want = np.stack([listed(w) for w in words])
    assert np.allclose(model.word_scores(data, starts, ends), want)
    for steps in (1, 3, 1000):  # the way of long words, over few and many bytes at once
        monkeypatch.setattr(language, "MAX_WORD_BYTES", 0)
        monkeypatch.setattr(language, "LONG_STEPS", steps)
        assert np.allclose(model.word_scores(data, starts, ends), want)
    long = np.frombuffer(b"international" * 2000, np.uint8)
    monkeypatch.setattr(language, "LONG_STEPS", 1000)
    assert np.isfinite(model.word_scores(long, np.array([0]), np.array([len(long)]))).all()

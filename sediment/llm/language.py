"""Language identification from averaged subword embeddings.

Every run of three or four bytes of the lower-cased text is hashed to an
embedding.  A document is the average of its embeddings, and a linear softmax
layer turns that into one probability per language.  Embeddings and softmax
are trained together by stochastic gradient descent, on groups of documents in
parallel.  Because the layer is linear, a trained model is one row of language
scores per hash slot; the models of all groups are averaged, and predicting is
a table lookup and a mean.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sediment.llm.folds import mean_model

UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
_SLOT_BITS = 15
_SIZES = (3, 4)
_CHUNK = 1 << 20


def subword_slots(text: str):
    """Arrays of the hash slots of all subwords of one text, a bounded stretch
    of the text at a time."""
    data = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-8", "replace"), np.uint8)
    for start in range(0, len(data), _CHUNK):
        part = data[start:start + _CHUNK + max(_SIZES) - 1].astype(np.uint32)
        for size in _SIZES:
            n = min(_CHUNK, len(part) - size + 1)
            if n <= 0:
                continue
            mixed = np.full(n, size, np.uint32)
            for k in range(size):
                mixed = (mixed ^ part[k:k + n]) * np.uint32(0x9E3779B1)
            yield mixed >> np.uint32(32 - _SLOT_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their scores per hash slot, and the calibrated rejection."""

    languages: tuple[str, ...]
    table: np.ndarray = field(repr=False)
    bias: np.ndarray = field(repr=False)
    least_confidence: float = 0.0

    def logits(self, text: str) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for slots in subword_slots(text):
            total += np.bincount(slots, minlength=1 << _SLOT_BITS) @ self.table
            n += len(slots)
        return total / max(n, 1) + self.bias

    def predict_one(self, text: str | None) -> tuple[str, float]:
        """Language and calibrated probability of one whole text."""
        if not self.languages or text is None or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        chances = _softmax(self.logits(text))
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])

    def predict(self, text_col: Column) -> Column:
        """Struct (lang, score, accepted) for every whole text.

        A NULL text, or one without a letter, is ``und`` with score 0 and is
        not accepted.  Other texts are accepted from the calibrated confidence
        upward.
        """
        model = self

        @F.arrow_udf("struct<lang:string,score:double,accepted:boolean>")
        def judged(texts: pa.Array) -> pa.Array:
            found = [model.predict_one(t.as_py()) for t in texts]
            lang = pa.array([f[0] for f in found], pa.string())
            score = np.array([f[1] for f in found], dtype=np.float64)
            accepted = (score >= model.least_confidence) & (score > 0)
            return pa.StructArray.from_arrays(
                [lang, pa.array(score), pa.array(accepted)], ["lang", "score", "accepted"])

        return judged(text_col)


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def _document(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct slots of a text and the share of its subwords in each."""
    counts = np.zeros(1 << _SLOT_BITS, np.int64)
    for found in subword_slots(text):
        counts += np.bincount(found, minlength=1 << _SLOT_BITS)
    slots = np.flatnonzero(counts)
    return slots, (counts[slots] / counts.sum()).astype(np.float32)


def train(texts: list[str], languages: list[str], width: int = 12, epochs: int = 8, enough: int = 16_000,
          rate: float = 20.0, floor: float = 0.4, seed: int = 5, names: list[str] | None = None) -> LanguageModel:
    """Fit embeddings and softmax on labelled texts, then calibrate.

    Each text is also shown as a short excerpt, so short documents are learned
    too.  All are shown ``epochs`` times, or twice at least if that takes more
    than ``enough`` steps.  A fifth of the texts is kept out of training.  On
    it, the softmax is sharpened or softened to its best likelihood.  Texts are
    rejected if their probability is then below ``floor``.  Errors on single
    labels set no bound, as some labels are wrong themselves and would reject
    texts that are clear.  ``names`` lists the languages to tell apart, if the
    texts may lack some.
    """
    names = tuple(names or sorted(set(languages)))
    if not names:
        return LanguageModel((), np.zeros((1 << _SLOT_BITS, 0)), np.zeros(0))
    draw = np.random.default_rng(seed)
    label = {name: k for k, name in enumerate(names)}
    examples, kept_out = [], []
    for k, (text, lang) in enumerate(zip(texts, languages)):
        words = text.split()
        begin = int(draw.integers(max(1, len(words) - 3)))
        excerpt = " ".join(words[begin:begin + int(draw.integers(2, 12))])
        if k % 5 == 4 and len(texts) >= 50:
            kept_out += [(*_document(text), label[lang])] if _LETTER.search(text) else []
        else:
            examples += [(*_document(t), label[lang]) for t in (text, excerpt) if _LETTER.search(t)]
    emb = draw.normal(0, 0.1, (1 << _SLOT_BITS, width)).astype(np.float32)
    out, bias = draw.normal(0, 0.1, (width, len(names))), np.zeros(len(names))
    epochs = min(epochs, max(2, enough // max(1, len(examples))))
    steps, done = epochs * max(1, len(examples)), 0
    for _ in range(epochs):
        for k in draw.permutation(len(examples)):
            slots, share, truth = examples[k]
            pace = 1 - done / steps
            done += 1
            rows = emb[slots]
            mean = share @ rows
            error = _softmax(mean @ out + bias)
            error[truth] -= 1
            emb[slots] = rows - np.outer(share, (pace * rate * (out @ error)).astype(np.float32))
            out -= pace * 0.5 * np.outer(mean, error)
            bias -= pace * 0.01 * error
    table, sharpness = emb @ out, 1.0
    if kept_out:
        logits = np.array([share @ table[slots] + bias for slots, share, _ in kept_out])
        truth = np.array([t for *_, t in kept_out])
        own = np.arange(len(truth))
        sharpness = max(np.geomspace(0.25, 8, 21),
                        key=lambda s: np.log(_softmax(logits * s)[own, truth] + 1e-12).sum())
    return LanguageModel(names, table * sharpness, bias * sharpness, floor)


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        lang_col: str = "lang", floor: float = 0.4) -> LanguageModel:
    """Learn from every document that has a text and a language, however long."""

    def scores(rows: pa.Table, names: list[str]) -> np.ndarray:
        model = train(rows[text_col].to_pylist(), rows["label"].to_pylist(), names=names)
        return np.append(model.table, model.bias)

    names, weights = mean_model(labelled, id_col, [text_col], lang_col, scores)
    if weights is None:
        return train([], [])
    table = weights.reshape(-1, len(names))
    return LanguageModel(tuple(names), table[:-1], table[-1], floor)

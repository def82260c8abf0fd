"""Quality of documents by attention over their passages, learned from labels of whole documents.

A document is a bag of passages. Each passage is encoded by how its text is
made up; a gated attention network weighs the passages, and a logistic unit
scores their weighted mean. Only the document's label is known, so training
finds out by itself which passages give a document away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE_WORDS = 64
# Labelled documents that the network is trained on.
TRAINING_DOCUMENTS = 8000
# Kinds of bytes whose shares describe a passage; all others form one more kind.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\t\r\v\f", ".", ",;:", "!?", "'\"()[]{}", "-_/\\", "#", "*", "$%&", "|", "<>=", "@^~`+"]
HIDDEN, GATES = 16, 8
FEATURES = len(KINDS) + 1 + 4

_kind = np.full(256, len(KINDS), np.int64)
for _i, _letters in enumerate(KINDS):
    _kind[list(_letters.encode())] = _i


def encode(text: str | None) -> np.ndarray:
    """One row of features for every passage of 64 words; a text without words has one passage."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    out = []
    for start in range(0, max(1, len(words)), PASSAGE_WORDS):
        part = words[start : start + PASSAGE_WORDS]
        data = np.frombuffer(b" ".join(part), np.uint8)
        shares = np.bincount(_kind[data], minlength=len(KINDS) + 1) / max(1, len(data))
        n = max(1, len(part))
        out.append([*np.sqrt(shares), len(set(part)) / n, min(len(data) / n / 10, 5), len(part) / PASSAGE_WORDS, np.log1p(len(words)) / 10])
    return np.array(out, np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionNetwork:
    """Gated attention over bags of passages (Ilse, Tomczak and Welling 2018)."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        shapes = {"encoder": (FEATURES + 1, HIDDEN), "what": (HIDDEN, GATES), "gate": (HIDDEN, GATES), "weigh": (GATES, 1), "score": (HIDDEN + 1, 1)}
        self.weights = {name: draw.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()}
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)

    def _forward(self, passages: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        w, n = self.weights, np.diff(np.append(starts, len(passages)))
        x = np.column_stack([(passages - self.mean) / self.scale, np.ones(len(passages))])
        h = np.tanh(x @ w["encoder"])
        what, gate = np.tanh(h @ w["what"]), _sigmoid(h @ w["gate"])
        raw = (what * gate @ w["weigh"])[:, 0]
        share = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), n))
        share /= np.repeat(np.add.reduceat(share, starts), n)
        bag = np.column_stack([np.add.reduceat(share[:, None] * h, starts), np.ones(len(starts))])
        return {"n": n, "x": x, "h": h, "what": what, "gate": gate, "share": share, "bag": bag, "p": _sigmoid(bag @ w["score"])[:, 0]}

    def _gradients(self, f: dict[str, np.ndarray], starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, off = self.weights, (f["p"] - labels)[:, None] / len(labels)
        to_bag = np.repeat(off @ w["score"][:-1].T, f["n"], axis=0)
        to_share = (to_bag * f["h"]).sum(1)
        to_raw = f["share"] * (to_share - np.repeat(np.add.reduceat(f["share"] * to_share, starts), f["n"]))
        to_both = to_raw[:, None] * w["weigh"].T
        to_what, to_gate = to_both * f["gate"] * (1 - f["what"] ** 2), to_both * f["what"] * f["gate"] * (1 - f["gate"])
        to_h = to_bag * f["share"][:, None] + to_what @ w["what"].T + to_gate @ w["gate"].T
        return {
            "encoder": f["x"].T @ (to_h * (1 - f["h"] ** 2)),
            "what": f["h"].T @ to_what,
            "gate": f["h"].T @ to_gate,
            "weigh": (f["what"] * f["gate"]).T @ to_raw[:, None],
            "score": f["bag"].T @ off,
        }

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 30, batch: int = 64, rate: float = 0.01, decay: float = 1e-4, seed: int = 0) -> AttentionNetwork:
        """Train by Adam on small batches of documents."""
        passages = np.concatenate(bags)
        self.mean, self.scale = passages.mean(0), passages.std(0) + 1e-3
        draw, step = np.random.default_rng(seed), 0
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for epoch in range(epochs):
            order = draw.permutation(len(bags))
            for at in range(0, len(order), batch):
                picked = order[at : at + batch]
                starts = np.cumsum([0, *(len(bags[i]) for i in picked[:-1])])
                gradients = self._gradients(self._forward(np.concatenate([bags[i] for i in picked]), starts), starts, labels[picked])
                step += 1
                for name, g in gradients.items():
                    g = g + decay * self.weights[name]
                    first[name] += 0.1 * (g - first[name])
                    second[name] += 0.001 * (g * g - second[name])
                    size = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                    self.weights[name] -= size * first[name] / (np.sqrt(second[name]) + 1e-8)
        return self

    def scores(self, bags: list[np.ndarray]) -> np.ndarray:
        """The probability of label 1 for each bag."""
        if not bags:
            return np.empty(0)
        return self._forward(np.concatenate(bags), np.cumsum([0, *(len(b) for b in bags[:-1])]))["p"]


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> AttentionNetwork:
    """Learn from up to ``most`` documents that ``labels`` (doc_id, label 0 or 1) names, picked by a hash of the id.

    Without any, every document scores about a half.
    """
    picked = labels.where("label is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    encoded = F.udf(lambda text: encode(text).tobytes(), "binary")
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", encoded("text").alias("bag"), "label").toPandas()
    rows = rows.sort_values(["doc_id", "label"])
    bags = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in rows["bag"]]
    return AttentionNetwork().fit(bags, rows["label"].to_numpy(float)) if bags else AttentionNetwork()


def score_quality(docs: DataFrame, network: AttentionNetwork) -> DataFrame:
    """``docs`` with ``score``, the probability of label 1. Null and empty texts are scored as one empty passage."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [network.scores([encode(t) for t in texts[i : i + 200]]) for i in range(0, len(texts), 200)]
            yield pd.Series(np.concatenate([np.empty(0), *parts]))

    return docs.withColumn("score", score("text"))

"""Toxicity scores from a small bidirectional gated recurrent network.

Each word enters with evidence from its characters and from the word itself: the log-odds of toxic
text for its most telling 3- to 6-byte pieces and for its whole form, looked up in hashed tables. The
network reads windows of ``WINDOW`` words that overlap by half, in both directions, pools each window
by attention, and a text scores as its most toxic window does. Texts are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.adam import Adam
from orderlens.llm.bytetext import flat_bytes, slices
from orderlens.llm.storage import hashed_share
from orderlens.llm.training import trained

WINDOW, STRIDE, HIDDEN, BITS = 32, 16, 8, 18
PIECES = (3, 4, 5, 6)
INPUTS = len(PIECES) + 1
#: Labelled texts that a model learns from at most, of either label.
MAX_TOXIC, MAX_CLEAN = 2000, 3000
STEPS, BATCH = 250, 256

#: Letters, digits and bytes of longer characters as themselves, A-Z lowered, all else a space.
FOLD = np.array([c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)


@dataclass
class ToxicityModel:
    tables: np.ndarray  # (INPUTS, 2**BITS) log-odds
    net: dict[str, np.ndarray]
    scale: float
    shift: float


def _hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed pieces by byte (one row for each length), where words start, each word's own hash, each word's text."""
    raw, ends = flat_bytes(texts, b" ")
    b = np.concatenate([FOLD[raw], np.full(PIECES[-1], 32, np.uint8)])
    n = len(raw)
    space = b == 32
    word = np.cumsum(space, dtype=np.int32)
    starts = np.flatnonzero(space[:n] & ~space[1 : n + 1])
    wide = b.astype(np.uint32)
    h = wide[:n] * np.uint32(0x01000193) + wide[1 : n + 1]
    pieces = np.zeros((len(PIECES), n), np.uint32)
    for row, size in enumerate(PIECES):
        h = h * np.uint32(0x01000193) + wide[size - 1 : n + size - 1]
        mixed = (h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        pieces[row] = np.where(word[:n] == word[size - 2 : n + size - 2], (mixed >> np.uint32(32 - BITS)) | np.uint32(1), 0)
        if row == 0:
            own = np.where(pieces[0] > 0, mixed ^ (mixed >> np.uint32(13)), 0).astype(np.uint32)
    if len(starts):
        whole = np.add.reduceat(own, starts, dtype=np.uint32) * np.uint32(0x9E3779B1)
    else:
        whole = np.zeros(0, np.uint32)
    return pieces, starts, (whole >> np.uint32(32 - BITS)) | np.uint32(1), np.searchsorted(ends, starts, "right") - 1


def _inputs(tables: np.ndarray, pieces: np.ndarray, starts: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """(words, INPUTS) evidence of each word."""
    x = np.empty((len(starts), INPUTS), np.float32)
    for row in range(len(PIECES)):
        x[:, row] = np.maximum.reduceat(tables[row][pieces[row]], starts) if len(starts) else 0
    x[:, -1] = tables[-1][whole]
    return x


def _windows(text_of: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word positions (windows, WINDOW), which of them are real, and each window's text."""
    words = np.bincount(text_of, minlength=n_texts)
    first = np.cumsum(words) - words
    count = np.where(words > 0, 1 + np.maximum(0, -(-(words - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(n_texts), count)
    k = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    at = (k * STRIDE)[:, None] + np.arange(WINDOW)
    real = at < words[text][:, None]
    return np.where(real, first[text][:, None] + at, 0), real, text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _read(net: dict, side: str, x: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Hidden states (steps, windows, HIDDEN) of one direction; x is (steps, windows, INPUTS)."""
    given = x @ net["in_" + side] + net["bias_" + side]
    h = np.zeros((x.shape[1], HIDDEN), np.float32)
    out = np.empty((*x.shape[:2], HIDDEN), np.float32)
    for t in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
        fed = h @ net["own_" + side]
        gates = _sigmoid(given[t, :, : 2 * HIDDEN] + fed[:, : 2 * HIDDEN])
        z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(given[t, :, 2 * HIDDEN :] + r * fed[:, 2 * HIDDEN :])
        if keep is not None:
            keep.append((t, h, z, r, new, fed[:, 2 * HIDDEN :]))
        h = new + z * (h - new)
        out[t] = h
    return out


def _pool(net: dict, h: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention weights (steps, windows), pooled states and logits of windows."""
    a = np.where(real, h @ net["look"], -1e9)
    a = np.exp(a - a.max(0))
    a /= a.sum(0)
    pooled = np.einsum("tn,tnh->nh", a, h)
    return a, pooled, pooled @ net["out"] + net["base"][0]


def _logits(net: dict, x: np.ndarray, at: np.ndarray, real: np.ndarray) -> np.ndarray:
    found = np.empty(len(at), np.float32)
    for i in range(0, len(at), 2048):
        live = real[i : i + 2048].T
        seen = x[at[i : i + 2048].T] * live[:, :, None]
        found[i : i + 2048] = _pool(net, np.concatenate([_read(net, "f", seen), _read(net, "b", seen)], 2), live)[2]
    return found


def _train(x: np.ndarray, real: np.ndarray, y: np.ndarray, seed: int) -> dict[str, np.ndarray]:
    """Fit the network to windows: x (windows, WINDOW, INPUTS), y 0 or 1. The work is the same for any number of them."""
    rng = np.random.default_rng(seed)
    shape = {f"{k}_{s}": d for s in "fb" for k, d in (("in", (INPUTS, 3 * HIDDEN)), ("own", (HIDDEN, 3 * HIDDEN)), ("bias", (3 * HIDDEN,)))}
    shape |= {"look": (2 * HIDDEN,), "out": (2 * HIDDEN,), "base": (1,)}
    net = {k: (rng.normal(0, 0.3, d) if len(d) > 1 or k in ("look", "out") else np.zeros(d)).astype(np.float32) for k, d in shape.items()}
    adam, sides = Adam(net, 0.01), [np.flatnonzero(y == v) for v in (0, 1)]
    for _ in range(STEPS):
        pick = np.concatenate([rng.choice(s, BATCH // 2) for s in sides])
        seen, live, goal = x[pick].transpose(1, 0, 2), real[pick].T, y[pick]
        kept: dict[str, list] = {"f": [], "b": []}
        h = np.concatenate([_read(net, s, seen, kept[s]) for s in "fb"], 2)
        a, pooled, logit = _pool(net, h, live)
        d = ((_sigmoid(logit) - goal) / len(goal)).astype(np.float32)
        grads = {"out": pooled.T @ d, "base": np.array([d.sum()], np.float32)}
        dpool = d[:, None] * net["out"]
        da = np.einsum("tnh,nh->tn", h, dpool)
        da = a * (da - (a * da).sum(0))
        grads["look"] = np.einsum("tn,tnh->h", da, h)
        dh = a[:, :, None] * dpool + da[:, :, None] * net["look"]
        for s, part in (("f", dh[:, :, :HIDDEN]), ("b", dh[:, :, HIDDEN:])):
            g = {k: np.zeros_like(net[f"{k}_{s}"]) for k in ("in", "own", "bias")}
            back = np.zeros_like(part[0])
            for t, before, z, r, new, fed in reversed(kept[s]):
                back = back + part[t]
                dnew = back * (1 - z) * (1 - new * new)
                dz, dr = back * (before - new) * z * (1 - z), dnew * fed * r * (1 - r)
                into, own = np.concatenate([dz, dr, dnew], 1), np.concatenate([dz, dr, dnew * r], 1)
                g["in"] += seen[t].T @ into
                g["bias"] += into.sum(0)
                g["own"] += before.T @ own
                back = back * z + own @ net["own_" + s].T
            grads |= {f"{k}_{s}": v for k, v in g.items()}
        adam.update(grads)
    return net


def _odds(counts: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Log-odds of toxic text by hashed form, drawn to 0 where few texts hold it. counts: (2, INPUTS, buckets)."""
    rate = texts[1] / texts.sum()
    seen = (counts[1] + 3 * rate) / (counts[0] + 3 * (1 - rate))
    odds = np.log(seen * (1 - rate) / rate).astype(np.float32)
    odds[:, 0] = 0
    return odds


def train_toxicity(texts: Sequence[str | None], toxic: Sequence[int], seed: int = 7) -> ToxicityModel | None:
    """Learn from labelled texts, in numpy. None if either label is missing.

    The network sees each text with tables counted on the other half of the texts, so it learns how far
    to trust them.
    """
    y = np.asarray(toxic, np.int64)
    if len(set(y.tolist())) < 2:
        return None
    half = np.arange(len(y)) % 2
    for v in (0, 1):  # both halves get a share of either label
        half[y == v] = np.arange((y == v).sum()) % 2
    counts = np.zeros((2, 2, INPUTS, 1 << BITS), np.float32)
    for i, t in enumerate(texts):
        pieces, _, whole, _ = _hashes([t])
        for row in range(INPUTS):
            counts[half[i], y[i], row, np.unique(whole if row == INPUTS - 1 else pieces[row])] += 1
    number = np.array([[((half == p) & (y == v)).sum() for v in (0, 1)] for p in (0, 1)], float)
    other = [_odds(counts[1 - p], number[1 - p]) if number[1 - p].min() else _odds(counts.sum(0), number.sum(0)) for p in (0, 1)]
    held, rng = [], np.random.default_rng(seed)
    for i, t in enumerate(texts):
        pieces, starts, whole, text_of = _hashes([t])
        if len(starts):
            x = _inputs(other[half[i]], pieces, starts, whole)
            at, real, _ = _windows(text_of, 1)
            strong = (np.maximum(x, 0).sum(1)[at] * real).max(1)
            held.append((i, x, at, real, int(strong.argmax()), int(rng.integers(len(at)))))
    pairs = [(x[at[k]] * real[k][:, None], real[k], y[i]) for i, x, at, real, best, any_ in held for k in ([best] if y[i] else {best, any_})]
    if len({p[2] for p in pairs}) < 2:
        return None
    net = _train(np.stack([p[0] for p in pairs]).astype(np.float32), np.stack([p[1] for p in pairs]), np.array([p[2] for p in pairs], np.float32), seed)
    top = np.array([_logits(net, x, at, real).max() for _, x, at, real, _, _ in held])
    scale, shift = _calibrate(top, y[[h[0] for h in held]])
    return ToxicityModel(_odds(counts.sum(0), number.sum(0)), net, scale, shift)


def _calibrate(top: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Scale and shift that make the strongest window's logit a text's; both labels weigh the same."""
    centre, spread = top.mean(), top.std() + 1e-6
    u = np.stack([(top - centre) / spread, np.ones(len(top))], 1)
    weight = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = _sigmoid(u @ w)
        slope = u.T @ (weight * (p - y)) + 0.01 * w * [1, 0]
        bend = (u * (weight * p * (1 - p))[:, None]).T @ u + 1e-4 * np.eye(2) + np.diag([0.01, 0])
        w -= np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(w[0] / spread), float(w[1] - w[0] * centre / spread)


def score_texts(model: ToxicityModel | None, texts: Sequence[str | None]) -> np.ndarray:
    """A score from 0 to 1 for each text; 0 for texts without words, and for all without a model."""
    scores = np.zeros(len(texts))
    if model is None:
        return scores
    for i, j in slices(texts, 400_000):
        pieces, starts, whole, text_of = _hashes(texts[i:j])
        if len(starts):
            at, real, text = _windows(text_of, j - i)
            logits = _logits(model.net, _inputs(model.tables, pieces, starts, whole), at, real)
            top = np.full(j - i, -np.inf)
            np.maximum.at(top, text, logits)
            scores[i:j] = np.where(np.isfinite(top), _sigmoid(model.scale * np.where(np.isfinite(top), top, 0) + model.shift), 0)
    return scores


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_toxic: int = MAX_TOXIC, max_clean: int = MAX_CLEAN) -> ToxicityModel | None:
    """Fit to labelled documents: about ``max_toxic`` toxic and ``max_clean`` clean ones at most, chosen by a hash of doc_id.

    ``labels`` has doc_id and toxic (0 or 1); other values and NULLs are left out, and of several labels
    of one document the highest holds.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    some = hashed_share(known.where("toxic = 1"), "doc_id", max_toxic).union(hashed_share(known.where("toxic = 0"), "doc_id", max_clean))
    rows = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").dropDuplicates(["doc_id"])

    def train(known: pd.DataFrame) -> ToxicityModel | None:
        known = known.sort_values("doc_id")
        return train_toxicity(known["text"].tolist(), known["toxic"].tolist())

    return trained(rows, train)


def toxicity_score(model: ToxicityModel | None, text: Column) -> Column:
    """The score of each text as a column; NULL counts as empty and scores 0."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(score_texts(model, batch.tolist()))

    return score(text)

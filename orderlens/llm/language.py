"""Language identification with a convolutional network over bytes.

Filters two, three and four bytes wide slide over windows of ``WINDOW`` bytes; the strongest response
of each filter in a window feeds a softmax over the languages. Windows cover a text from end to end
and a text's language has the highest mean probability over them. Learned in numpy from labelled text.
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

WINDOW, EMBED, FILTERS = 256, 8, 16
WIDTHS = (2, 3, 4)
#: Labelled texts of each language that a model learns from at most.
MAX_TEXTS = 600
#: Steps of training for each 200 languages begun, and windows of a step.
STEPS, BATCH = 300, 128
#: The language of a text without letters.
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    net: dict[str, np.ndarray]

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """What a filter gets from its first two bytes and from the two behind them, for all pairs of bytes."""
        e = self.net["bytes"]
        part = lambda w, k: e @ self.net[f"filter{w}"][k * EMBED : (k + 1) * EMBED]
        head = np.concatenate([(part(w, 0)[:, None] + part(w, 1)).reshape(65536, FILTERS) for w in WIDTHS], 1)
        third, fourth = part(3, 2), part(4, 2)[:, None] + part(4, 3)
        tail = np.concatenate([np.repeat(third, 256, 0), fourth.reshape(65536, FILTERS)], 1)
        return head, tail


def _windows(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows (n, WINDOW + 3) of all bytes of the texts, each window's text, and how many bytes are its own."""
    raw, ends = flat_bytes(texts)
    size = np.diff(ends)
    count = -(-size // WINDOW)
    text = np.repeat(np.arange(len(texts)), count)
    k = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    at = (k * WINDOW)[:, None] + np.arange(WINDOW + 3)
    real = at < size[text][:, None]
    held = np.append(raw, np.uint8(32))
    return held[np.where(real, ends[:-1][text][:, None] + at, len(raw))], text, np.minimum(size[text] - k * WINDOW, WINDOW)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def train_language(texts: Sequence[str | None], languages: Sequence[str], seed: int = 11) -> LanguageModel | None:
    """Learn from texts and their languages; None without any text that has bytes. The work grows with the number of languages, not of windows."""
    names = sorted(set(languages))
    windows, text, _ = _windows(texts)
    if not len(windows):
        return None
    y = np.array([names.index(x) for x in languages])[text]
    rng = np.random.default_rng(seed)
    net = {"bytes": rng.normal(0, 0.5, (256, EMBED)), "out": rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(names))), "base": np.zeros(len(names))}
    net |= {f"filter{w}": rng.normal(0, 0.3, (w * EMBED, FILTERS)) for w in WIDTHS}
    net = {k: v.astype(np.float32) for k, v in net.items()}
    adam, by = Adam(net, 0.01), [s for s in (np.flatnonzero(y == k) for k in range(len(names))) if len(s)]
    for _ in range(STEPS * -(-len(names) // 200)):
        pick = np.array([rng.choice(by[i]) for i in rng.integers(len(by), size=BATCH)])
        b = windows[pick]
        seen = net["bytes"][b]
        best, patches = [], []
        for w in WIDTHS:
            x = np.concatenate([seen[:, k : WINDOW + k] for k in range(w)], 2)
            r = x @ net[f"filter{w}"]
            at = r.argmax(1)
            best.append(np.take_along_axis(r, at[:, None], 1)[:, 0])
            patches.append((at, x[np.arange(BATCH)[:, None], at]))
        top = np.concatenate(best, 1)
        pooled = np.maximum(top, 0)
        d = _softmax(pooled @ net["out"] + net["base"])
        d[np.arange(BATCH), y[pick]] -= 1
        d /= BATCH
        grads = {"out": pooled.T @ d, "base": d.sum(0), "bytes": np.zeros_like(net["bytes"])}
        dtop = (d @ net["out"].T) * (top > 0)
        for i, w in enumerate(WIDTHS):
            at, x = patches[i]
            g = dtop[:, i * FILTERS : (i + 1) * FILTERS]
            grads[f"filter{w}"] = np.einsum("nfx,nf->xf", x, g)
            dx = (g[:, :, None] * net[f"filter{w}"].T).reshape(BATCH, FILTERS, w, EMBED)
            np.add.at(grads["bytes"], b[np.arange(BATCH)[:, None, None], at[:, :, None] + np.arange(w)], dx)
        adam.update(grads)
    return LanguageModel(names, net)


def identify(model: LanguageModel | None, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
    """The language and its probability for each text; ``und`` with 0 if it has no letters or there is no model."""
    found, sure = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    if model is None:
        return found, sure
    head, tail = model.tables()
    for i, j in slices(texts, 500_000):
        windows, text, own = _windows(texts[i:j])
        if not len(windows):
            continue
        pooled = np.empty((len(windows), len(WIDTHS) * FILTERS), np.float32)
        for k in range(0, len(windows), 32):
            b = windows[k : k + 32].astype(np.int32)
            pair = b[:, :-1] * 256 + b[:, 1:]
            r = head[pair[:, :WINDOW]]
            r[:, :, FILTERS:] += tail[pair[:, 2 : WINDOW + 2]]
            pooled[k : k + 32] = r.max(1)
        share = _softmax(np.maximum(pooled, 0) @ model.net["out"] + model.net["base"]) * own[:, None]
        total = np.stack([np.bincount(text, c, j - i) for c in share.T], 1)
        total /= np.maximum(total.sum(1, keepdims=True), 1e-9)
        for n, row in enumerate(total):
            if any(map(str.isalpha, texts[i + n] or "")):
                found[i + n], sure[i + n] = model.languages[row.argmax()], min(1.0, row.max())
    return found, sure


def fit_language(docs: DataFrame, max_texts: int = MAX_TEXTS) -> LanguageModel | None:
    """Fit to documents with a lang: about ``max_texts`` at most for each language, chosen by a hash of doc_id."""
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang")
    some = hashed_share(known, "doc_id", max_texts, by="lang")
    rows = docs.select("doc_id", "lang", "text").join(F.broadcast(some.distinct()), ["doc_id", "lang"]).dropDuplicates(["doc_id", "lang"])

    def train(known: pd.DataFrame) -> LanguageModel | None:
        known = known.sort_values(["doc_id", "lang"])
        return train_language(known["text"].tolist(), known["lang"].tolist())

    return trained(rows, train)


def language_of(model: LanguageModel | None, text: Column) -> Column:
    """A struct of each text's ``lang`` and ``score``; NULL counts as empty."""

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lang, score = identify(model, batch.tolist())
            yield pd.DataFrame({"lang": lang, "score": score})

    return predict(text)

"""Language probabilities against the same network written as plain loops over bytes."""

import numpy as np
import pytest

from orderlens.llm import language


def plain_probabilities(model, text):
    raw, net = text.encode(), model.net
    total = np.zeros(len(model.languages))
    for start in range(0, len(raw), language.WINDOW):
        # Filters reach up to three bytes into what follows the window; spaces follow the text's end.
        held = raw[start : start + language.WINDOW + 3].ljust(language.WINDOW + 3)
        pooled = []
        for width in language.WIDTHS:
            for f in range(language.FILTERS):
                weights = net[f"filter{width}"][:, f].reshape(width, -1)
                pooled.append(max(0, *(sum(net["bytes"][held[p + k]] @ weights[k] for k in range(width)) for p in range(language.WINDOW))))
        power = np.exp(np.array(pooled) @ net["out"] + net["base"])
        total += power / power.sum() * min(language.WINDOW, len(raw) - start)
    return total / total.sum()


def test_probabilities_match_plain_loops(monkeypatch):
    monkeypatch.setattr(language, "FILTERS", 3)
    draw = np.random.default_rng(2)
    net = {"bytes": draw.normal(size=(256, language.EMBED)), "out": draw.normal(size=(len(language.WIDTHS) * 3, 3)), "base": draw.normal(size=3)}
    net |= {f"filter{w}": draw.normal(0, 0.3, (w * language.EMBED, 3)) for w in language.WIDTHS}
    model = language.LanguageModel(["a", "b", "c"], net)
    texts = ["one", "é中 words", "several words " * 40]
    for text, name, sure in zip(texts, *language.identify(model, texts), strict=True):
        expected = plain_probabilities(model, text)
        assert name == model.languages[expected.argmax()] and sure == pytest.approx(expected.max(), abs=1e-4)

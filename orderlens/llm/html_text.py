"""The main text of web pages, by a linear-chain conditional random field over their blocks.

A page falls apart into leaf blocks, stretches of text between block-level tags. Each has features of the
tags and class names above it and of its text. The field weighs these and how labels follow each other;
Viterbi's path says which blocks are main text. It is trained on labelled pages that ``labelled_pages`` draws.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.llm.adam import Adam

BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " head header hgroup hr html label legend li main menu nav ol optgroup option p pre search section select summary table tbody td tfoot th thead title tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
HIDDEN = "script|style|noscript|template|textarea|svg|iframe|object|canvas"
#: What an opening tag closes if it is still open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
#: All between a tag's name and its '>'. Only right after '=' do quotes enclose a value; any other quote is a character like the rest.
ATTRIBUTES = r"""(?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+)*+"""
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/]){ATTRIBUTES}(?<=/)>|<({HIDDEN})(?=[\s/>]){ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)({ATTRIBUTES})>",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    features: frozenset[str]


def page_blocks(page: str | None) -> list[Block]:
    """The leaf blocks of a page in order, white space turned into single spaces; empty ones are left out."""
    blocks: list[Block] = []
    above: list[tuple[str, frozenset[str]]] = []
    parts: list[str] = []
    linked = in_link = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            tags = [t for t, _ in above]
            size = len(text)
            own = {f"in {t}" for t in tags} | {f"name {n}" for _, names in above for n in names} | {f"is {tags[-1] if tags else ''}"}
            own |= {f"length {min(4, size.bit_length() // 2)}", f"links {min(2, 3 * linked // (size + 1))}"}
            own |= {"ends as a sentence"} if text[-1] in ".!?…。" else set()
            blocks.append(Block(text, frozenset(own)))
        parts.clear()
        linked = 0

    at, page = 0, page or ""
    for m in MARKUP.finditer(page):
        if m.start() > at:
            parts.append(page[at : m.start()])
            linked += (m.start() - at) * bool(in_link)
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag not in BLOCKS:
            if tag == "a":
                in_link = not m[2]
            elif tag == "br":
                parts.append(" ")
            continue
        close()
        if m[2]:
            if any(t == tag for t, _ in above):
                while above.pop()[0] != tag:
                    pass
            in_link = 0
        elif tag not in VOID:
            while above and (above[-1][0] == "p" or above[-1][0] in CLOSES.get(tag, ())):
                above.pop()
            above.append((tag, frozenset(WORD.findall(" ".join(x for found in NAMES.findall(m[4]) for x in found).lower()))))
    parts.append(page[at:])
    close()
    return blocks


#: Names of main text, and of what surrounds it, in the pages that the field learns from.
MAIN = "content main article post entry story body text page blog news single prose".split()
#: Names that only say how a page is laid out, on main text and its surroundings alike.
LAYOUT = "container wrapper row col column grid inner outer box block section left right center wrap md lg".split()
AROUND = {
    "nav": "nav menu navigation breadcrumb navbar topnav links toc pagination pager",
    "header": "header masthead banner top branding logo",
    "footer": "footer bottom copyright legal colophon",
    "aside": "sidebar aside related widget recommended popular trending tags rail",
    "section": "comments comment reply replies discussion respond disqus thread",
    "form": "form search newsletter subscribe signup login contact",
    "div": "ad ads advert advertisement sponsored promo banner cookie consent notice gdpr popup modal alert share social toolbar",
}


def labelled_pages(n: int, seed: int = 1) -> list[list[tuple[Block, int]]]:
    """Blocks and labels (1: main text) of n pages laid out at random, with invented words."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("aeioubcdfghlmnprst") for _ in range(draw.randint(2, 9)))
    text = lambda low, high: " ".join(word() for _ in range(draw.randint(low, high))).capitalize() + draw.choice(["", ".", ".", ".", "!"])
    mark = "\ue000"

    def around(kinds: Sequence[str]) -> str:
        kind = draw.choice(kinds)
        tag = draw.choice([kind, "div", "div"])
        name = f' {draw.choice(["class", "id", "class"])}="{draw.choice(AROUND[kind].split())}"' if tag == "div" or draw.random() < 0.5 else ""
        link = lambda: f'<a href="/{word()}">{text(1, 3)}</a>'
        rows = {
            "nav": lambda: "<ul>" + "".join(f"<li>{link()}</li>" for _ in range(draw.randint(2, 8))) + "</ul>",
            "form": lambda: f"<label>{text(1, 4)}</label><input><button>{text(1, 2)}</button>",
            "section": lambda: "".join(f"<{t}>{text(2, 60)}</{t}>" for t in draw.choices(["p", "li", "div", "h3"], k=draw.randint(1, 5))),
        }.get(kind, lambda: draw.choice([text(1, 30), f"<p>{text(1, 40)}</p>", f"<h3>{text(1, 4)}</h3><ul><li>{link()}</li><li>{link()}</li></ul>"]))
        return laid_out(f"<{tag}{name}>{rows()}</{tag}>", 0.2)

    def laid_out(part: str, share: float) -> str:
        """The part within elements that have no name or one of the layout, in about ``share`` of all cases."""
        while draw.random() < share:
            name = draw.choice(["", f' class="{draw.choice(LAYOUT)}-{draw.randint(1, 12)}"', f' class="{draw.choice(LAYOUT)} {draw.choice(LAYOUT)}"'])
            part = f"<div{name}>{part}</div>"
        return part

    def main() -> str:
        parts = [f"<h1>{mark}{text(2, 12)}</h1>"] if draw.random() < 0.8 else []
        for _ in range(draw.randint(1, 9)):
            tag = draw.choices(["p", "h2", "li", "blockquote", "pre", "td", "figcaption", "div"], [12, 2, 2, 1, 1, 1, 1, 1])[0]
            inner = f"{mark}{text(1, 90)}" + (f' <a href="/">{text(1, 3)}</a> {text(1, 9)}' if draw.random() < 0.2 else "")
            parts.append({"li": f"<ul><li>{inner}</li></ul>", "td": f"<table><tr><td>{inner}</td></tr></table>"}.get(tag, f"<{tag}>{inner}</{tag}>"))
            if draw.random() < 0.12:
                parts.append(around(["aside", "div", "form", "nav", "section"]))
        # Many sites give their articles no telling name, so often only the text itself can tell.
        tag = draw.choice(["article", "main", "div", "div", "section"])
        name = f' class="{draw.choice(MAIN)}"' if draw.random() < 0.4 else ""
        whole = laid_out(f"<{tag}{name}>{''.join(parts)}</{tag}>", 0.4)
        return f"<main>{whole}</main>" if draw.random() < 0.2 else whole

    pages = []
    for _ in range(n):
        before = [around(["nav", "header", "div", "form"]) for _ in range(draw.randint(0, 4))]
        after = [around(["footer", "aside", "section", "div", "form", "nav"]) for _ in range(draw.randint(0, 5))]
        page = f"<html><head><title>{text(2, 9)}</title></head><body>{''.join(before)}{main()}{''.join(after)}</body></html>"
        pages.append([(Block(b.text.replace(mark, ""), b.features), int(mark in b.text)) for b in page_blocks(page)])
    return pages


@dataclass
class BlockField:
    weights: dict[str, np.ndarray]  # a feature's weight for labels 0 and 1
    follow: np.ndarray  # (2, 2) from label to label


def train_field(pages: list[list[tuple[Block, int]]], steps: int = 150) -> BlockField:
    """Fit weights by the likelihood of the pages' labels, all pages at once."""
    names = {f: i for i, f in enumerate(sorted({f for page in pages for b, _ in page for f in b.features}))}
    longest, n = max(map(len, pages)), len(pages)
    x, y, live = np.zeros((longest, n, len(names)), np.float32), np.zeros((longest, n), int), np.zeros((longest, n), bool)
    for p, page in enumerate(pages):
        for t, (block, label) in enumerate(page):
            x[t, p, [names[f] for f in block.features]] = 1
            y[t, p], live[t, p] = label, True
    net = {"weights": np.zeros((len(names), 2), np.float32), "follow": np.zeros((2, 2), np.float32)}
    adam, truth = Adam(net, 0.05), np.eye(2)[y] * live[:, :, None]
    pairs = np.einsum("tni,tnj->ij", truth[:-1], truth[1:])
    for _ in range(steps):
        score = x @ net["weights"]
        ahead, back = np.zeros((longest, n, 2)), np.zeros((longest, n, 2))
        ahead[0] = score[0]
        for t in range(1, longest):
            ahead[t] = score[t] + np.logaddexp(*(ahead[t - 1][:, i, None] + net["follow"][i] for i in (0, 1)))
        for t in range(longest - 2, -1, -1):
            onward = score[t + 1] + back[t + 1]
            back[t] = np.where(live[t + 1][:, None], np.logaddexp(*(net["follow"][:, j] + onward[:, j, None] for j in (0, 1))), 0)
        total = np.logaddexp(*(ahead + back)[0].T)
        share = np.exp(ahead + back - total[:, None]) * live[:, :, None]
        both = np.exp(ahead[:-1, :, :, None] + net["follow"] + (score[1:] + back[1:])[:, :, None] - total[:, None, None]) * live[1:, :, None, None]
        adam.update({
            "weights": (np.einsum("tnf,tni->fi", x, (share - truth).astype(np.float32)) / n + 0.002 * net["weights"]).astype(np.float32),
            "follow": ((both.sum((0, 1)) - pairs) / n + 0.002 * net["follow"]).astype(np.float32),
        })
    return BlockField({f: net["weights"][i] for f, i in names.items()}, net["follow"])


def best_labels(field: BlockField, blocks: list[Block]) -> list[int]:
    """The likeliest labels of a page's blocks as a whole (Viterbi's path)."""
    if not blocks:
        return []
    follow, none = field.follow.tolist(), (0.0, 0.0)
    best, came = (0.0, 0.0), []
    for t, block in enumerate(blocks):
        own = [field.weights.get(f, none) for f in block.features]
        score = [sum(float(w[k]) for w in own) for k in (0, 1)]
        if t:
            step = [0 if best[0] + follow[0][k] >= best[1] + follow[1][k] else 1 for k in (0, 1)]
            came.append(step)
            score = [score[k] + best[step[k]] + follow[step[k]][k] for k in (0, 1)]
        best = score
    labels = [int(best[1] > best[0])]
    for step in reversed(came):
        labels.append(step[labels[-1]])
    return labels[::-1]


def main_text(field: BlockField, page: str | None) -> str:
    """The blocks that are labelled as main text, joined by line breaks."""
    blocks = page_blocks(page)
    return "\n".join(b.text for b, keep in zip(blocks, best_labels(field, blocks), strict=True) if keep)


def extracted_text(page: Column, pages: int = 400) -> Column:
    """The main text of each page, with a field trained on ``pages`` labelled ones; empty for NULL and where there is none."""
    field = train_field(labelled_pages(pages))
    field.weights = {f: tuple(w.tolist()) for f, w in field.weights.items()}

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(field, p) for p in batch], dtype=object)

    return extract(page)

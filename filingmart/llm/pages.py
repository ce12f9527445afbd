"""Main text of web pages, by a conditional random field over their blocks of text.

A page is cut into blocks: the text between two tags that start or end a
paragraph, heading, list item, table cell or any other part of the layout.  A
linear chain over the blocks tells main text from menus, notices, adverts, forms and
comments.  It knows the tags around a block, the words in their ``class``, ``id`` and
``role``, and simple properties of its text, and is trained on pages whose main text
is known.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled pages that a model is fitted on at most.
TRAINING_PAGES = 2_000

#: Elements that start and end blocks of text.
LAYOUT = frozenset("""
    address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol option p pre section select summary
    table tbody td tfoot th thead tr ul""".split())
#: Elements that end when the next one of their kind starts.
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())

# Comments, elements without readable text, tags, and other markup.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*+)>"""
    r"|<[a-z!?/][^>]*>", re.S | re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _tag_features(tag: str, attributes: str) -> frozenset[str]:
    words = {word.lower().removesuffix("s") for value in NAMED.findall(attributes) for word in NAME_WORD.findall(value)}
    return frozenset([f"in {tag}", *(f"named {word}" for word in words)])


def _text_features(text: str, linked: int, tag: str) -> list[str]:
    words = text.count(" ") + 1
    return ["any", f"at {tag}", f"words {min(words, 100).bit_length()}", f"links {round(3 * min(1, linked / len(text)))}",
            f"sentence {text[-1] in '.!?…。:;'}", f"symbol {any(c in text for c in '©|»·→')}"]


def blocks(page: str) -> Iterator[tuple[str, list[str]]]:
    """Every block of text of a page, white space as single spaces, with what the model may know of it."""
    open_tags: list[tuple[str, frozenset[str]]] = []
    pieces: list[str] = []
    linked, in_link, end = 0, False, 0

    def block() -> Iterator[tuple[str, list[str]]]:
        text = " ".join("".join(pieces).split())
        if text:
            around = frozenset().union(*(features for _, features in open_tags))
            yield text, [*_text_features(text, linked, open_tags[-1][0] if open_tags else ""), *around]

    for found in MARKUP.finditer(page):
        if found.start() > end:
            piece = html.unescape(page[end:found.start()])
            pieces.append(piece)
            linked += len(piece) if in_link else 0
        end = found.end()
        if not found[3]:
            continue
        tag, closing = found[3].lower(), bool(found[2])
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            pieces.append(" ")
        if tag not in LAYOUT:
            continue
        yield from block()
        pieces, linked = [], 0
        names = [name for name, _ in open_tags]
        if closing:
            in_link = False
            if tag in names:
                del open_tags[len(names) - 1 - names[::-1].index(tag):]
        elif tag != "hr":
            if names and names[-1] == "p" or tag in CLOSED_BY_NEXT and names and names[-1] == tag:
                open_tags.pop()
            open_tags.append((tag, _tag_features(tag, found[4])))
    pieces.append(html.unescape(page[end:]))
    yield from block()


@dataclass
class BlockModel:
    """Weights of main text against other text, and of each label after each other one."""

    weights: dict[str, float]
    steps: list[list[float]]

    def main_blocks(self, page: str) -> list[str]:
        """The blocks of main text, from the most likely labels of the whole page."""
        texts, before = [], []
        other, main = 0.0, 0.0
        (stay, enter), (leave, go_on) = self.steps
        for text, features in blocks(page):
            score = sum(self.weights.get(feature, 0.0) for feature in features)
            before.append((leave + main > stay + other, go_on + main > enter + other) if texts else (False, False))
            other, main = ((max(stay + other, leave + main), max(enter + other, go_on + main) + score)
                           if texts else (0.0, score))
            texts.append(text)
        kept, label = [], main > other
        for text, came_from in zip(reversed(texts), reversed(before)):
            if label:
                kept.append(text)
            label = came_from[label]
        return kept[::-1]


def labelled_blocks(page: str, text: str) -> tuple[list[list[str]], list[bool]]:
    """Features of a page's blocks, and which of them are the lines of its main text."""
    lines = iter(text.split("\n"))
    line, features, labels = next(lines), [], []
    for found, known in blocks(page):
        features.append(known)
        labels.append(found == line)
        if found == line:
            line = next(lines, None)
    return features, labels


def fit(pages: Iterable[tuple[str, str]], steps: int = 300, rate: float = 0.1, decay: float = 1e-4) -> BlockModel:
    """Fit the chain to pages and their main texts by gradient ascent on the likelihood of all labels."""
    chains = [chain for chain in (labelled_blocks(*page) for page in pages) if chain[0]]
    if not chains:
        raise ValueError("no labelled page has any text")
    index: dict[str, int] = {}
    length = max(len(labels) for _, labels in chains)
    truth, real = np.zeros((2, len(chains), length), bool)
    cells, columns = [], []
    for i, (features, labels) in enumerate(chains):
        truth[i, :len(labels)], real[i, :len(labels)] = labels, True
        for t, names in enumerate(features):
            cells += [i * length + t] * len(names)
            columns += [index.setdefault(name, len(index)) for name in names]
    cells, columns = np.array(cells), np.array(columns)

    values = np.zeros(len(index) + 4)
    mean, square = np.zeros((2, len(values)))
    pairs = real[:, 1:]
    seen = np.array([[(pairs & (truth[:, :-1] == a) & (truth[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    for step in range(1, steps + 1):
        moves = values[-4:].reshape(2, 2)
        score = np.zeros((len(chains), length, 2))
        score[..., 1] = np.bincount(cells, values[columns], len(chains) * length).reshape(len(chains), length)
        ahead, behind = np.zeros((2, *score.shape))
        ahead[:, 0] = score[:, 0]
        for t in range(1, length):
            ahead[:, t] = np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1) + score[:, t]
            back = length - t - 1
            rest = np.logaddexp.reduce((behind[:, back + 1] + score[:, back + 1])[:, None] + moves, axis=2)
            behind[:, back] = np.where(real[:, back + 1, None], rest, 0)
        total = np.logaddexp.reduce(ahead[:, 0] + behind[:, 0], axis=1)
        likely = np.exp(ahead + behind - total[:, None, None])[..., 1]
        both = np.exp(ahead[:, :-1, :, None] + moves + (score + behind)[:, 1:, None] - total[:, None, None, None])
        slope = np.append(np.bincount(columns, np.where(real, truth - likely, 0).ravel()[cells], len(index)),
                          (seen - both[pairs].sum(0)).ravel()) / len(chains) - decay * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        values += rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return BlockModel({name: float(values[i]) for name, i in index.items()}, values[-4:].reshape(2, 2).tolist())


def fit_pages(labelled: DataFrame, at_most: int = TRAINING_PAGES) -> BlockModel:
    """Fit a model to a table of pages (``html``) and their main texts (``text``, a line for each block).

    Of a larger table about ``at_most`` pages are used, chosen by a hash of what they hold.
    """
    known = labelled.where("html IS NOT NULL AND text IS NOT NULL").select("html", "text")
    share = min(1.0, at_most / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("html", "text"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return fit(sample.orderBy("html", "text").toPandas().itertuples(index=False))


def main_text(pages: DataFrame, model: BlockModel) -> DataFrame:
    """``(page_id, url, text, n_chars)`` of every page: its main text, a line for each block.

    Character references are decoded.  A null, empty or textless page has an empty text;
    repeated pages stay repeated, and other columns are ignored.
    """
    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = ["\n".join(model.main_blocks(page or "")) for page in batch["html"]]
            yield batch[["page_id", "url"]].assign(text=texts, n_chars=[len(text) for text in texts])

    key = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(extracted, f"page_id {key}, url string, text string, n_chars bigint")

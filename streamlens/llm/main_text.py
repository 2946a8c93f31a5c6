"""Main text of web pages: a linear-chain conditional random field over blocks.

A page becomes the sequence of its text blocks.  Each block is described by the
tags and class names above it and by how its text looks; neighbouring blocks
tend to have the same label.  The field is trained on labelled pages and the
most likely labelling of a page is found with the Viterbi algorithm.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import words as w
from streamlens.llm.example_pages import example_pages
from streamlens.sources.tables import read_table

# Elements without a closing tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose text is never shown as page text.
HIDDEN = frozenset("script style title noscript template svg iframe object".split())
# Elements whose text flows on within its block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split())
# Elements that end an open element of the same family, up to the given ancestor.
ENDS = {"li": ("li", "ul ol menu"), "tr": ("tr", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table"),
        "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select")}


class Block(NamedTuple):
    text: str
    features: frozenset[str]


class _Blocks(HTMLParser):
    """Collects the text blocks of one page in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, frozenset[str]]] = [("", frozenset())]
        self.counts: dict[str, int] = {}
        self.text: list[str] = []
        self.linked = 0

    def _cut(self, size: int) -> None:
        for tag, _ in self.open[size:]:
            self.counts[tag] -= 1
        del self.open[size:]

    def _end_open(self, tags: Iterable[str], within: Iterable[str]) -> None:
        if not any(self.counts.get(tag) for tag in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                self._cut(i)
                return
            if self.open[i][0] in within:
                return

    def finish_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            words = text.count(" ") + 1
            linked = min(self.linked / len(text), 1)
            look = {f"words {words.bit_length()}", f"linked {round(4 * linked)}", f"ends {text[-1] in '.!?:;…'}",
                    f"tag {next((t for t, _ in reversed(self.open) if t not in INLINE), '')}", "any"}
            if text[0] in "©®" or "©" in text:
                look.add("copyright")
            self.blocks.append(Block(text, self.open[-1][1] | look))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.finish_block()
            self._end_open(("p",), ())
            if tag in ENDS:
                self._end_open(*(part.split() for part in ENDS[tag]))
        if tag not in VOID:
            names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role", "itemprop"))
            own = {f"in {tag}", *(f"named {x}" for x in re.findall("[a-z]{2,}", re.sub("([a-z])([A-Z])", r"\1 \2", names).lower()))}
            above = self.open[-1][1]
            self.open.append((tag, above if own <= above else above | own))
            self.counts[tag] = self.counts.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.finish_block()
        if self.counts.get(tag):
            i = len(self.open) - 1
            while self.open[i][0] != tag:
                i -= 1
            self._cut(i)

    def handle_data(self, data: str) -> None:
        if not any(self.counts.get(tag) for tag in HIDDEN):
            self.text.append(data)
            if self.counts.get("a"):
                self.linked += len(data.strip())


def page_blocks(html: str) -> list[Block]:
    """Text blocks of a page, white space reduced to single spaces."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.finish_block()
    return parser.blocks


class Field(NamedTuple):
    """Weight of each feature for the main text, and of staying or changing between blocks."""

    weights: dict[str, float]
    change: np.ndarray


def train(pages: Iterable[tuple[str, list[str]]], steps: int = 150, rate: float = 0.1, decay: float = 1e-3) -> Field:
    """Fit the field to (html, main text blocks) pairs by gradient ascent on the likelihood."""
    sequences = []
    for html, main in pages:
        blocks, wanted = page_blocks(html), {" ".join(x.split()) for x in main}
        if blocks:
            sequences.append(([b.features for b in blocks], [int(b.text in wanted) for b in blocks]))
    names = {name: i for i, name in enumerate(sorted({x for f, _ in sequences for own in f for x in own}))}
    longest = max(len(y) for _, y in sequences)
    x = np.zeros((longest, len(sequences), len(names)), np.float32)
    y = np.zeros((longest, len(sequences)), int)
    alive = np.zeros((longest, len(sequences)), bool)
    for n, (features, labels) in enumerate(sequences):
        for t, own in enumerate(features):
            x[t, n, [names[f] for f in own]] = 1
            y[t, n], alive[t, n] = labels[t], True
    both = alive[1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:-1][both], y[1:][both]), 1)
    weights, change = np.zeros(len(names)), np.zeros((2, 2))
    scale = np.zeros(len(names) + 4)
    for _ in range(steps):
        score = np.stack([np.zeros(y.shape), x @ weights], 2)
        forward, backward = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            step = np.logaddexp.reduce(forward[t - 1][:, :, None] + change, axis=1) + score[t]
            forward[t] = np.where(alive[t][:, None], step, forward[t - 1])
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(change + (score[t + 1] + backward[t + 1])[:, None, :], axis=2)
            backward[t] = np.where(alive[t + 1][:, None], step, 0)
        total = np.logaddexp.reduce(forward[-1], axis=1)
        main = np.exp(forward[:, :, 1] + backward[:, :, 1] - total) * alive
        pairs = np.exp(forward[:-1][:, :, :, None] + change + (score[1:] + backward[1:])[:, :, None, :] - total[:, None, None])
        gradient = np.concatenate([np.tensordot(y * alive - main, x, 2) - decay * len(sequences) * weights,
                                   (seen - (pairs * both[:, :, None, None]).sum((0, 1))).ravel()])
        scale += gradient ** 2
        update = rate * 3 * gradient / (np.sqrt(scale) + 1e-9)
        weights, change = weights + update[:-4], change + update[-4:].reshape(2, 2)
    return Field({name: float(weights[i]) for name, i in names.items()}, change)


def label(field: Field, blocks: list[Block]) -> list[bool]:
    """Most likely labelling: which blocks belong to the main text."""
    (stay_out, enter), (leave, stay_in) = field.change.tolist()
    out, inside = 0.0, 0.0
    back: list[tuple[bool, bool]] = []
    for t, block in enumerate(blocks):
        own = sum(field.weights.get(name, 0.0) for name in sorted(block.features))
        if t:
            from_in = (inside + leave > out + stay_out, inside + stay_in >= out + enter)
            out, inside = max(out + stay_out, inside + leave), max(out + enter, inside + stay_in) + own
            back.append(from_in)
        else:
            inside = own
    state = inside > out
    labels = [state]
    for from_in in reversed(back):
        state = from_in[state]
        labels.append(state)
    return labels[::-1][:len(blocks)]


def main_text(field: Field, html: str | None) -> str:
    """Blocks of the main text in page order, an empty line between them."""
    blocks = page_blocks(html or "")
    return "\n\n".join(block.text for block, chosen in zip(blocks, label(field, blocks)) if chosen)


@functools.cache
def default_field() -> Field:
    """The field trained on the example pages."""
    return train(example_pages())


def extract_main_text(pages: DataFrame, field: Field | None = None) -> DataFrame:
    """Main text of every page: ``page_id, url, text``, one row per input row.

    Reads ``page_id, url, html``.  A null page, and one without main text, has
    the empty text.  ``field`` defaults to the one trained on example pages.
    """
    field = field or default_field()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches, "html"):
            texts = [main_text(field, html) for html in part.column("html").to_pylist()]
            yield pa.record_batch([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                  ["page_id", "url", "text"])

    columns = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"))
    return columns.mapInArrow(extract, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every stored page with its length."""
    found = extract_main_text(read_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))

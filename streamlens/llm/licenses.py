"""Licence notices and identifier tags in texts.

An Aho-Corasick automaton finds all phrases in one pass over the words of a
text: names of licences, sentences that open well-known licence texts, and the
tag that introduces a licence expression.  Expressions, and names that a
sentence joins with "or" or "and", are evaluated by a shunting-yard parser: a
choice counts as its freest licence, a combination as its strictest one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import words as w
from streamlens.sources.tables import read_table

# The names that every scan counts, with their labels.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Further names and opening sentences.  Within a longer phrase a shorter one does not count.
NOTICES = {
    "permission is hereby granted free of charge": "mit",
    "apache software license": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons zero": "cc0",
    "creative commons attribution": "cc-by",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
}
TAG = "spdx license identifier"
# What a licence asks for, from the freest to the strictest; unknown ones are restricted.
TERMS = ["permissive", "weak copyleft", "copyleft", "restricted"]
PERMISSIVE = {"mit", "apache", "bsd", "isc", "cc0", "cc-by", "zlib", "unlicense", "0bsd"}
WEAK_COPYLEFT = {"lgpl", "mpl", "epl"}
COPYLEFT = {"gpl", "agpl", "cc-by-sa"}
# How surely a text is licensed by a tag, by a name after "under", and by a bare name.
TAG_WEIGHT, GRANT_WEIGHT, NAME_WEIGHT = 0.95, 0.9, 0.5

_STRENGTH = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)")
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_REST_OF_LINE = re.compile(rb"[^\n]*")
# Lower case; all bytes that belong to no word become blanks.
_PLAIN = bytes(b + 32 if 0x41 <= b <= 0x5A else b if chr(b).isalnum() or b > 0x7F else 0x20 for b in range(128)) + bytes(range(128, 256))


def label_of(identifier: str) -> str:
    """Family of a licence identifier: its name without version and suffixes."""
    return re.sub(r"-v?\d.*$", "", identifier.lower()).rstrip("+")


def terms_of(label: str) -> int:
    """Place of a licence family in ``TERMS``."""
    return 0 if label in PERMISSIVE else 1 if label in WEAK_COPYLEFT else 2 if label in COPYLEFT else 3


def evaluate(tokens: list[str]) -> int | None:
    """Place in ``TERMS`` of an expression of labels, ``or and with`` and brackets.

    ``with`` adds an exception to a licence, which weakens a copyleft.  Returns
    None for what is no expression.
    """
    values: list[int] = []
    waiting: list[str] = []
    operand = True

    def reduce(least: int) -> None:
        while waiting and waiting[-1] != "(" and _STRENGTH[waiting[-1]] >= least:
            operator, right, left = waiting.pop(), values.pop(), values.pop()
            values.append(min(left, right) if operator == "or" else max(left, right) if operator == "and"
                          else 1 if left == 2 else left)

    for token in tokens:
        if operand != (token == "(" or token not in _STRENGTH and token != ")"):
            return None
        if token == "(":
            waiting.append(token)
        elif token == ")":
            reduce(0)
            if not waiting:
                return None
            waiting.pop()
        elif token in _STRENGTH:
            reduce(_STRENGTH[token])
            waiting.append(token)
            operand = True
        else:
            values.append(terms_of(token))
            operand = False
    if operand:
        return None
    reduce(0)
    return values[0] if not waiting else None


def read_expression(text: str) -> list[str]:
    """Tokens of the expression at the start of ``text``; it ends where no operator follows."""
    tokens: list[str] = []
    at, opened, operand = 0, 0, True
    while found := _TOKEN.match(text, at):
        raw = found[1]
        token = raw.rstrip(".-") or raw
        operator = token.lower() in _STRENGTH
        if operand != (token == "(" or not operator and token != ")") or token == ")" and not opened:
            break
        opened += (token == "(") - (token == ")")
        tokens.append(token if token in "()" else token.lower() if operator else label_of(token))
        operand = operator or token == "("
        at = found.end()
        if token != raw:
            break
    while tokens and tokens[-1] in _STRENGTH:
        tokens.pop()
    return tokens


def phrase_finder() -> ahocorasick.Automaton:
    """Automaton over words in lower case with one blank around each."""
    finder = ahocorasick.Automaton()
    for phrase in [*NAMES, *NOTICES, TAG]:
        finder.add_word(f" {phrase} ", (phrase, phrase.count(" ") + 1))
    finder.make_automaton()
    return finder


def scan(text: str, finder: ahocorasick.Automaton) -> tuple:
    """Values of one row of :func:`scan_licenses`, without its id."""
    data = text.encode()
    words = data.translate(_PLAIN).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    places, at, last = [], 0, -1
    for end, (phrase, size) in finder.iter(line):
        last += line.count(" ", at, end)
        at = end
        places.append((last - size + 1, last + 1, phrase))
    base = [(start, NAMES[phrase]) for start, _, phrase in places if phrase in NAMES]
    base_labels = {label for _, label in base}
    labels, unsure, terms = set(base_labels), 1.0, []
    expression: list[str] = []
    reach, word_ends = 0, []
    # From left to right, the longer phrase first; what lies within it is passed over.
    for start, end, phrase in sorted(places, key=lambda x: (x[0], -x[1])):
        if end <= reach:
            continue
        before = words[reach:start] if expression else []
        reach = end
        if phrase == TAG:
            word_ends = word_ends or [m.end() for m in _WORD.finditer(data)]
            rest = _REST_OF_LINE.match(data, word_ends[end - 1])[0].decode(errors="ignore")
            tokens = read_expression(rest.lstrip(": \t"))
            value = evaluate(tokens)
            if value is not None:
                terms.append(value)
                labels.update(t for i, t in enumerate(tokens) if t not in _STRENGTH and t not in "()" and tokens[i - 1:i] != ["with"])
                unsure *= 1 - TAG_WEIGHT
            continue
        label = NAMES.get(phrase) or NOTICES[phrase]
        labels.add(label)
        unsure *= 1 - (GRANT_WEIGHT if b"under" in words[max(start - 4, 0):start] else NAME_WEIGHT)
        joint = next((x.decode() for x in before if x in (b"or", b"and")), None) if len(before) <= 6 else None
        if expression and not joint:
            terms.append(evaluate(expression))
            expression = []
        expression += [joint, label] if joint else [label]
    if expression:
        terms.append(evaluate(expression))
    starts = [start for start, _ in base]
    return (len(words), len(base), min(starts, default=None), max(starts, default=None), ",".join(sorted(base_labels)),
            ",".join(sorted(labels)), TERMS[max(terms)] if terms else None, 1 - unsure)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences that each text names.

    Reads ``doc_id`` and ``text`` (null: empty) and returns one row per input
    row: ``n_words``; ``n_base, first_word, last_word, base_labels`` for the
    places of the names in ``NAMES`` (positions in words; null without any);
    ``labels`` with all licences found; ``terms``, the strictest of ``TERMS``
    that the text asks for; and ``score``, how surely it is licensed.  Words
    are ASCII letters and digits and all other characters beyond ASCII,
    without ASCII case.
    """
    schema = ("doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
              "base_labels string, labels string, terms string, score double")
    kinds = [pa.int64()] * 4 + [pa.string()] * 3 + [pa.float64()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = phrase_finder()
        for part in w.slices(batches):
            rows = [scan(text or "", finder) for text in part.column("text").to_pylist()]
            yield pa.record_batch([part.column("doc_id"), *(pa.array(x, kind) for x, kind in zip(zip(*rows), kinds))],
                                  [c.split()[0] for c in schema.split(", ")])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(read, schema)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all stored documents."""
    return scan_licenses(read_table(spark, folder, "documents"))

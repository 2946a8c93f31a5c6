"""Collocations against a plain count of all phrases."""

import re
from collections import Counter, defaultdict

import pytest

from streamlens.llm.collocations import collocations


def plain(rows, least, longest, covered, first):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                for i in range(len(words) - k + 1):
                    counts[lang][tuple(words[i:i + k])] += 1
    out = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        kept = []
        for phrase, a in candidates.items():
            inside = any(len(q) > len(phrase) and 100 * b >= covered * a and
                         any(q[i:i + len(phrase)] == phrase for i in range(len(q))) for q, b in candidates.items())
            if not inside:
                score, _, left, right = min((1_000_000 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k,
                                             found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase)))
                kept.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:first], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


ODD = [(None, "New York, New York new york"), ("en", None), ("en", ""), ("", "a b a b a b"), ("en", " \t."),
       ("de", "Über über ÜBER\x0bÜber\xa0x über über"), ("en", "a\x00b a\x00b a\x00b a\x00b"), ("de", "x y z " * 500)]


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_equals_a_plain_count(spark, longest):
    import random

    rnd = random.Random(longest)
    vocabulary = ["the", "New", "york", "times", "of", "Zürich", "a", "b-c", "10"]
    rows = [(rnd.choice(["en", "de", None]), "".join(rnd.choice(vocabulary) + rnd.choice("     \t,.\n") for _ in range(60)))
            for _ in range(60)] + ODD
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n int").repartition(4)
    found = collocations(docs, least=3, longest=longest, covered_percent=50, first=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain(rows, 3, longest, 50, 40)


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0

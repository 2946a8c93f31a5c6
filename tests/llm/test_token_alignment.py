"""Token alignment against whole-text tokenising and a search over all token pairs."""

import os
import random
from collections import Counter
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from streamlens.llm.token_alignment import Tokenizers, align, align_tokens

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Texts made up for the test.
TEXTS = ["The cat sat.", None, "", " ", "  two  blanks \n and\ttabs ", "café über à la carte", "▁ underline", "a  b 　c",
         "<s> </s> <|endoftext|> <0x41> <unk>", "日本語 \U0001f600 emoji\r\n\r\nend", "don't we'll 12 345 -- ..", "nul\x00 \x1c x\x85 y",
         "word " * 300, "incomprehensibilities antidisestablishmentarianism", "The cat sat.", "x\n \n  y", "﻿mark ​ zero", "é ﬁ ½"]


def plain(texts):
    """The contract's own words, text by text, without cuts or jumps."""
    both = Tokenizers(*PATHS)
    found = []
    for text in texts:
        a = both.a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = both.b.encode(text) if text else []
        body = (" " + (text or "")).encode()
        if b"".join(both.bytes_a[i] for i in a) != body or b"".join(both.bytes_b[i] for i in b) != body:
            a, b = [], []
        spans = []
        for ids, known in ((a, both.bytes_a), (b, both.bytes_b)):
            ends = [sum(len(known[i]) for i in ids[:k + 1]) for k in range(len(ids))]
            spans.append([(end - len(known[i]), end, i) for i, end in zip(ids, ends)])
        links = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e]
        common = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = ["|".join(",".join(str(i) for _, e, i in side if low < e <= high) for side in spans)
                  for low, high in zip([0, *common], common)]
        found.append((len(a), len(b), groups, links))
    counts = Counter(pair for *_, links in found for pair in set(links))
    highest = Counter()
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    return [(a, b, len(groups), len(links), sum(counts[x] == highest[x[0]] for x in links), sum(counts[x] for x in links),
             sha256(";".join(groups).encode()).hexdigest() if groups else "", ";".join(groups)) for a, b, groups, links in found]


def test_equals_plain_alignment(spark):
    rnd = random.Random(5)
    signs = ["a", "cat", "é", " ", "  ", "\n", "é", " ", "sat", "ting", ".", "'s", "世", "\t", "1", " "]
    texts = TEXTS + ["".join(rnd.choice(signs) for _ in range(rnd.randint(1, 60))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id int, text string, row int").repartition(3)
    found = {r[0]: tuple(r)[1:] for r in align_tokens(docs, *PATHS, with_groups=True).collect()}
    expected = plain(texts)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert found[i] == expected[i], repr(text)


def test_no_rows(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id bigint, text string"), *PATHS).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_groups_and_links(a, b):
    a, b = sorted(a | {61}), sorted(b | {61})
    found = align(a, b)
    assert [a[i - 1] for i in found.groups_a] == [b[i - 1] for i in found.groups_b] == sorted(set(a) & set(b))
    spans = lambda ends: list(zip([0, *ends], ends))
    assert list(zip(found.links_a, found.links_b)) == [
        (i, j) for i, (s, e) in enumerate(spans(a)) for j, (t, f) in enumerate(spans(b)) if s < f and t < e]

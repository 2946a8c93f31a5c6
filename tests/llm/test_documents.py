"""Training-data operators against brute-force versions on small built rows."""

import collections
import hashlib
import math
import os
import random
import time
import zlib

import numpy as np
import pytest

import corpus_pipeline
from streamlens.llm import (decontamination, language_id, language_model, line_templates, near_duplicates, packing,
                            quality, repeated_passages, words)
from tests.conftest import data_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, class_id int, low string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _text(rng, n):
    return " ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(rng.randint(0, 40))
                    for _ in range(n))


def _rows():
    """Made-up documents: copies, near copies, shared passages and odd texts."""
    rng = random.Random(3)
    base, passage = _text(rng, 150).split(), _text(rng, 70)
    texts = [" ".join(base)] * 4
    for _ in range(25):
        near = list(base)
        for _ in range(rng.randint(1, 14)):
            near[rng.randrange(len(near))] = rng.choice(["new", "other", "words"])
        texts.append(" ".join(near))
    texts += [f"{_text(rng, rng.randint(0, 90))} {passage} {_text(rng, 20)}" for _ in range(8)]
    texts += [_text(rng, rng.randint(1, 120)) for _ in range(30)]
    texts += [None, "", " \n\t ", "one", "ONE", "one", "123 !", "naïve Über İstanbul <|endoftext|> 東京 x", _text(rng, 9000)]
    return [(i * 3, t, "xx" if i % 2 else None, None, None, 1, "z") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _components(rows, size, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        grams = zip(*(words[i:] for i in range(size))) if len(words) >= size else [tuple(words)] if words else []
        sets[doc_id] = set(grams)
    label = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if b < a and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {d: new if x == old else x for d, x in label.items()}
    return {(d, len(sets[d]), label[d], label[d] == d) for d in sets}


@pytest.mark.parametrize("size,listed", [(2, 12), (5, 12), (2, 2)])
def test_near_duplicates_equal_all_pairs(docs, rows, size, listed, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LISTED_MEMBERS", listed)
    found = near_duplicates.near_duplicates(docs, shingle_words=size)
    assert {tuple(r) for r in found.collect()} == _components(rows, size, 80)


def test_near_duplicates_of_nothing(empty):
    assert near_duplicates.near_duplicates(empty).collect() == []


def test_few_texts_without_candidates_reach_the_join(spark):
    docs = spark.range(-20_000, 20_000).selectExpr("id as doc_id", "'' as text")
    wanted = docs.where("doc_id % 10 = 0").select("doc_id")
    found = {r["doc_id"] for r in near_duplicates._marked(docs, wanted).collect()}
    assert found >= set(range(-20_000, 20_000, 10)) and len(found) < 4_100
    assert near_duplicates._marked(docs, wanted.limit(0)).collect() == []


def test_repeated_passages_equal_brute_force(docs, rows, empty):
    first = {}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i:i + 50]), doc_id)
    expected = set()
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - 49):
            if first[tuple(words[i:i + 50])] < doc_id:
                gone.update(range(i, i + 50))
        kept = b" ".join(x for i, x in enumerate(words) if i not in gone).decode()
        expected.add((doc_id, len(words), len(gone), kept))
    assert any(n for _, _, n, _ in expected)
    assert {tuple(r) for r in repeated_passages.drop_repeated_passages(docs).collect()} == expected
    assert repeated_passages.drop_repeated_passages(empty).collect() == []


def test_difference_cover_has_every_shift():
    period, cover = repeated_passages.PERIOD, repeated_passages.COVER
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_language_model_baseline_is_exact(docs, rows, empty, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 50)
    learned = docs.where("doc_id % 2 = 0")
    counts = language_model.count(learned)
    got = {r["doc_id"]: r for r in language_model.score_texts(docs, counts, language_model.build(counts)).collect()}
    tokens = {d: [*(t or "").encode().lower().split(), None] for d, t, *_ in rows}
    seen = collections.Counter(x for d, own in tokens.items() if d % 2 == 0 for x in own)
    total = sum(seen.values())
    assert (counts.tokens, counts.vocabulary) == (total, len(seen))
    for doc_id, own in tokens.items():
        base = sum(math.log10((seen[x] + 1) / (total + len(seen) + 1)) for x in own)
        row = got[doc_id]
        assert (row["n_tokens"], row["n_known"]) == (len(own), sum(seen[x] > 0 for x in own))
        assert row["base_score"] == pytest.approx(base)
        assert row["score"] < 0
    nothing = language_model.count(empty)
    assert language_model.score_texts(docs, nothing, language_model.build(nothing)).count() == len(rows)


def test_language_model_filter_grows_with_the_pairs(spark):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=400)) for _ in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts * 2)), "doc_id bigint, text string")
    counts = language_model.count(docs)
    scores = []
    for size in (1 << 26, 1 << 13):
        model = language_model.build(counts, size)
        scores.append({r["doc_id"]: r["score"] for r in language_model.score_texts(docs, counts, model).collect()})
    # Both filters know every pair; they differ in rare false hits only.
    assert len(model.parts) > 3
    assert scores[1] == pytest.approx(scores[0], rel=0.01)


def test_language_model_knows_pairs_seen_once(spark):
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(200)]
    rng.shuffle(words)
    learned = " ".join(words)
    rng.shuffle(words)
    docs = spark.createDataFrame([(1, learned), (2, " ".join(words))], "doc_id bigint, text string")
    counts = language_model.count(docs.where("doc_id = 1"))
    score = {r["doc_id"]: r["score"] for r in language_model.score_texts(docs, counts, language_model.build(counts)).collect()}
    # The same words in the learned order are far likelier than in another one.
    assert score[1] > score[2] + 100


def test_language_model_chances_of_all_next_words_add_up_to_one(spark):
    rng = np.random.default_rng(13)
    # Few words are very frequent and most are rare, as in real text.
    ranks = np.minimum(rng.zipf(1.3, (400, 500)), 60_000)
    docs = spark.createDataFrame([(i, " ".join(f"w{x}" for x in row)) for i, row in enumerate(ranks)], "doc_id bigint, text string")
    counts = language_model.count(docs)
    model = language_model.build(counts)
    found = counts.words.orderBy("n", "gram").toPandas()
    vocabulary, n = found["gram"].to_numpy().view(np.uint64), found["n"].to_numpy()
    for history in (0, 1, 2, len(n) // 2, len(n) - 300, len(n) - 30, len(n) - 2, len(n) - 1):
        # The history stands before every word in turn.
        tokens = np.stack([np.full(len(n), history), np.arange(len(n))], axis=1).ravel()
        second = np.arange(1, len(tokens), 2)
        chances = language_model.chances(model, model.parts, vocabulary, tokens,
                                         words.windows(vocabulary[tokens], second - 1, 2), second)[second]
        unknown = model.unknown * model.rest[int(np.log2(n[history]))]
        assert 0.5 < chances.sum() + unknown <= 1.01
    # Counts are rounded down to powers of two, which is all that a word alone may be off by.
    alone = language_model.chances(model, model.parts, vocabulary, np.arange(len(n)), vocabulary[:0], np.arange(0))
    ratio = alone / ((n - language_model.DISCOUNT) / counts.tokens)
    assert np.mean((ratio > 0.3) & (ratio < 2.5)) > 0.99


def test_packing_loses_no_token(docs, rows, empty):
    tokenizer = packing.WordTokenizer(TOKENIZER).whole
    ids = {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for d, t, *_ in rows}
    pieces = packing.pack_documents(docs, TOKENIZER, with_ids=True).collect()
    together, windows = collections.defaultdict(list), collections.defaultdict(list)
    for r in sorted(pieces, key=lambda r: (r["start"], r["offset"])):
        assert r["start"] == len(together[r["doc_id"]]) and r["length"] == len(r["ids"])
        assert r["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r["ids"]))
        together[r["doc_id"]] += r["ids"]
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
    assert together == ids
    for window in windows.values():
        end = 0
        for offset, length in sorted(window):
            assert offset == end
            end += length
        assert end <= 2048
    assert packing.pack_documents(empty, TOKENIZER).collect() == []


def test_benchmark_passages_with_substitutions(spark, docs, rows, empty):
    words = rows[40][1].split()[:40] if len(rows[40][1].split()) > 40 else rows[30][1].split()[:40]
    changed = [x if i % 11 else "changed" for i, x in enumerate(words)]
    items = spark.createDataFrame([(1, " ".join(words)), (2, "not in any document " * 5), (3, None), (4, "short")],
                                  "item_id bigint, text string")
    leaked = spark.createDataFrame([(1, "Before " + ", ".join(changed).upper() + " after"), (2, None), (3, "clean text " * 20), (None, "")],
                                   "doc_id bigint, text string")
    found = decontamination.benchmark_overlaps(leaked, items).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(1, 1)]
    assert found[0]["length"] >= 36
    assert decontamination.benchmark_overlaps(empty, items).collect() == []
    assert decontamination.benchmark_overlaps(docs, items.limit(0)).collect() == []


def test_benchmark_passages_equal_brute_force(spark):
    rng = random.Random(14)
    # Few different words, and runs of one word, so that texts agree at many shifts.
    prose = lambda n: [x for _ in range(n) for x in [rng.choice("abcd")] * rng.choice([1, 1, 2, 12])]
    items = {i: prose(8) for i in range(6)} | {6: ["ha"] * 30}
    texts = {i: prose(10) for i in range(20)}
    for i in range(20, 32):
        passage = [x if rng.random() > 0.08 else "other" for x in items[i % 7]]
        texts[i] = prose(3) + passage + prose(3)
    texts[32] = ["ha"] * 200

    def equal_words(ours, theirs):
        most = 0
        for shift in range(-len(theirs) + 1, len(ours)):
            pairs = [(ours[i], theirs[i - shift]) for i in range(max(shift, 0), min(shift + len(theirs), len(ours)))]
            seeded = any(all(a == b for (a, b), c in zip(pairs[i:i + 9], mask) if c == "1")
                         for i in range(len(pairs) - 8) for mask in decontamination.MASKS)
            start, end = decontamination.best_stretch(np.array([a == b for a, b in pairs]))
            if seeded and end - start >= min(13, len(theirs)):
                most = max(most, sum(a == b for a, b in pairs[start:end]))
        return most

    expected = {(d, i, n) for d, ours in texts.items() for i, theirs in items.items() if (n := equal_words(ours, theirs))}
    frame = lambda rows, key: spark.createDataFrame([(i, " ".join(x)) for i, x in rows], f"{key} bigint, text string")
    found = decontamination.benchmark_overlaps(frame(texts.items(), "doc_id"), frame([*items.items(), (7, items[6])], "item_id"))
    got = {(r["doc_id"], r["item_id"], r["equal_words"]) for r in found.collect()}
    assert got == expected | {(d, 7, n) for d, i, n in expected if i == 6}


def test_benchmark_search_of_one_repeated_word_is_quick():
    column = lambda *texts: decontamination.pa.array(texts)
    items = decontamination._index(decontamination.pa.table({"text": column("ha " * 300), "text_key": [5]}))
    began = time.monotonic()
    found = list(decontamination._overlaps(items, decontamination.plain_words(column("ha " * 20_000)), 13))
    assert [x[1:] for x in found] == [(0, 0, 300, 300)]
    assert time.monotonic() - began < 5


def test_recurring_lines_go_and_copies_stay(spark, empty):
    rng = random.Random(8)
    prose = lambda n: " ".join(rng.choice(["al", "be", "ga", "de"]) + rng.choice(["ta", "mo", "ri", "su"]) for _ in range(n))
    # Made-up notices with a changing date and name among lines of their own.
    texts = [f"{prose(9)}\nPosted on 2024-01-{i:02d} by the editors of this page name{i} all rights reserved\n{prose(12)}"
             for i in range(30)]
    copy = "\n".join(prose(15) for _ in range(5))
    rows = [(i, t, i) for i, t in enumerate([*texts, *[copy] * 40, None, "", "\n\n"])] + [(None, "kept", 0)]
    got = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string, line int")).collect()
    found = {r["doc_id"]: r["text"] for r in got}
    assert len(got) == len(rows) and got[0].asDict().keys() == {"doc_id", "text", "line"}
    for doc_id, text, _ in rows:
        lines = text.split("\n") if doc_id is not None and doc_id < 30 else None
        assert found[doc_id] == ("\n".join([lines[0], lines[2]]) if lines else text)
    assert line_templates.drop_recurring_lines(empty).collect() == []


def test_every_line_of_a_fixed_block_goes(spark):
    rng = random.Random(9)
    # Made-up pages that end in the same three lines, and near copies of one page without them.
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))
    footer = ["Contact the editors of this site", "All rights reserved by the owners", "Back to the first page"]
    pages = [f"{prose(12)}\n{prose(15)}" for _ in range(12)]
    base = "\n".join(prose(20) for _ in range(6))
    copies = [f"{base}\n{prose(3)}" for _ in range(30)]
    rows = list(enumerate(["\n".join([page, *footer]) for page in pages] + copies))
    found = dict(line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect())
    assert [found[i] for i in range(len(rows))] == pages + copies


def test_short_lines_recur_like_others(spark):
    rng = random.Random(10)
    # Made-up pages with a two-word and a one-word line among lines of their own.
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))
    parts = [(prose(12), prose(2), prose(15)) for _ in range(12)]
    rows = [(i, f"{a}\nRead more\n{b}\nShare\n{c}") for i, (a, b, c) in enumerate(parts)]
    found = dict(line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect())
    assert [found[i] for i in range(len(rows))] == ["\n".join(x) for x in parts]


def test_numbers_and_headings_stay_and_short_notices_go(spark):
    rng = random.Random(11)
    # Made-up pages with rows of numbers, numbered headings and short notices with a changing name or page.
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))
    word = lambda: "".join(rng.choices("ijklm", k=5))
    pages = [(f"Chapter {i}", prose(12), f"{i} {i + 1}.5 {i * 7}", prose(15)) for i in range(14)]
    rows = [(i, "\n".join([a, f"Posted by {word()} in News", b, c, f"Page {i} of 20", d]), i, "x") for i, (a, b, c, d) in enumerate(pages)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, key int, lines string")
    found = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(docs).collect()}
    assert [found[i] for i in range(len(rows))] == ["\n".join(x) for x in pages]


def test_recurring_templates_equal_a_plain_count(spark):
    rng = random.Random(12)
    texts = ["\n".join(" ".join(rng.choices(["the", "cat", "sat", "7", "down"], k=rng.randint(1, 3))) for _ in range(4)) +
             "\n" + " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(30)) for _ in range(60)]
    # Lines this short have no variable section: the line with its numbers left open is the only template.
    template = lambda line: tuple("#" if x == "7" else x for x in line.split())
    telling = lambda t: "#" not in t or len(t) - t.count("#") >= 2
    standing = collections.Counter(t for text in texts for t in {template(x) for x in text.split("\n")[:4]} if telling(t))
    expected = {i: {k for k, x in enumerate(text.split("\n")[:4]) if standing[template(x)] >= 12} for i, text in enumerate(texts)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: set(r["lines"]) for r in line_templates.recurring_lines(docs, 12).collect()}
    assert found == {i: lines for i, lines in expected.items() if lines} and found


def test_templates_recur_by_the_size_of_the_corpus(spark):
    # Twelve made-up pages with one notice: alone, and among enough empty documents to make a large corpus.
    pages = spark.range(12).selectExpr("id as doc_id", "concat('All rights reserved by us\n', sha2(string(id), 256)) as text")
    others = spark.range(100, 50_100).selectExpr("id as doc_id", "'' as text")
    for docs in (pages, pages.union(others)):
        assert {r["doc_id"]: r["lines"] for r in line_templates.recurring_lines(docs).collect()} == {i: [0] for i in range(12)}


def test_language_on_held_out_documents(spark, docs, empty):
    found = language_id.document_languages(spark, data_dir("sf0.01"))
    truth = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").where("held_out and lang is not null").collect()
    assert len(rows) > 200
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.98 * len(rows)
    odd = language_id.identify_language(docs, language_id.train(docs)).collect()
    assert {r["lang_pred"] for r in odd} == {"xx", "und"}
    assert {r["lang_pred"] for r in language_id.identify_language(docs, language_id.train(empty)).collect()} == {"und"}


def test_small_languages_are_learned_beside_large_ones(spark):
    rng = random.Random(13)
    # Two made-up languages, one with three documents only.
    speak = lambda parts, n: " ".join("".join(rng.choices(parts, k=3)) for _ in range(n))
    large, small = ["al", "be", "ga", "de", "ep"], ["zu", "xo", "wy", "qi", "ja"]
    rows = [(i, speak(large, 80), "large") for i in range(300)] + [(i, speak(small, 80), "small") for i in range(300, 303)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    asked = spark.createDataFrame([(1, speak(large, 20)), (2, speak(small, 20))], "doc_id bigint, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in language_id.identify_language(asked, model).collect()} == {1: "large", 2: "small"}


def test_language_stage_keeps_texts_of_known_languages(spark):
    schema = "doc_id bigint, text string, lang string"
    known = [(i, "the cat sat on the mat and the dog ran to the old tree", "en") for i in range(5)]
    odd = [(10, "the dog sat", None), (11, None, "en"), (12, "12 -- 34", None), (13, "\u65e5\u672c\u8a9e" * 20, None)]
    kept = lambda rows: {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, schema), "").collect()}
    assert kept(known + odd) == {0, 1, 2, 3, 4, 10}
    # Without labelled documents there is no language to reject.
    assert kept(odd) == {10, 13}


def test_quality_on_held_out_documents(spark, docs, empty, rows):
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet").select("doc_id", "quality")
    found = quality.document_quality(spark, data_dir("sf0.1")).join(labels, "doc_id").where("held_out").collect()
    assert len(found) > 500
    for label in (0, 1):
        own = [r["predicted"] == label for r in found if r["quality"] == label]
        assert sum(own) >= 0.9 * len(own)
    assert quality.train(empty, docs) is None
    assert quality.score_quality(docs, None).count() == len(rows)


def test_pipeline_stages_take_odd_rows(spark, docs, empty, tmp_path):
    spark.createDataFrame([(1, "nothing of this is in them " * 4)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    for frame in (docs, empty):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            result = stage(spark, frame, str(tmp_path))
            assert result.columns == frame.columns
            assert result.count() <= frame.count()


def test_digest_matches_kept_words(spark):
    row = repeated_passages.documents_without_repeats(spark, data_dir("sf0.001")).where("n_words = 0 or n_removed = n_words").first()
    if row:
        assert row["kept_sha256"] == hashlib.sha256(b"").hexdigest()


def test_remembered_words_give_the_ids_of_the_whole_tokenizer():
    # Made-up text with control characters, special tokens and many scripts.
    texts = ["It's a\x1cb IT'LL x_y 12ab, don't!", "İstanbul \xdf ẞ \xad \xa0x \x00 \x7f\x85",
             "a<b <|endoftext|> caf\xe9 café", "ΟΔΟΣ 你好 　 ﻿", "", " \n "]
    tokenizer = packing.WordTokenizer(TOKENIZER)
    for text in texts * 2:
        expected = tokenizer.whole.encode(text, add_special_tokens=False).ids
        assert memoryview(tokenizer.ids(text)).cast("I").tolist() == expected

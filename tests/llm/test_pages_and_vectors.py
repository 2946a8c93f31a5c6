"""Main text of pages and exact nearest vectors."""

import math
import random

from streamlens.llm import main_text, vector_search
from streamlens.llm.example_pages import example_pages


def test_field_labels_unseen_pages():
    field = main_text.default_field()
    right = total = 0
    for html, main in example_pages(100, seed=77):
        blocks = main_text.page_blocks(html)
        right += sum((b.text in main) == chosen for b, chosen in zip(blocks, main_text.label(field, blocks)))
        total += len(blocks)
    assert right >= 0.98 * total


def test_pages_with_odd_markup(spark):
    story = "<article><h1>A &amp; B</h1><p>First  part<br>goes\non.<p>Second &lt;part&gt; with <b>bold</b> words.</article>"
    pages = [
        (1, "u", f"<title>x</title><script>var a='<p>no</p>'</script><nav><a href=/>Home</a></nav>{story}<footer>&copy; us</footer>"),
        (2, None, None), (3, "u", ""), (4, "u", "<div " * 50), (None, "u", "</p></b><!-- open"), (1, "u", "<nav><a href=/>Home</a></nav>"),
    ]
    frame = spark.createDataFrame([(*p, 5) for p in pages], "page_id bigint, url string, html string, text int")
    found = [r["text"] for r in main_text.extract_main_text(frame.coalesce(1)).collect()]
    assert found[0] == "A & B\n\nFirst part goes on.\n\nSecond <part> with bold words."
    assert found[1:3] == ["", ""] and found[5] == "" and len(found) == len(pages)
    assert main_text.extract_main_text(frame.limit(0)).collect() == []


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 60)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 7)
    rng = random.Random(1)
    rows = [(i, [rng.choice([-0.5, 0.25, rng.uniform(-1, 1)]) for _ in range(6)]) for i in range(400)]
    rows += [(400 + i, rows[0][1]) for i in range(20)] + [rows[5], (900, [1.0, 2.0]), (950, [2.0, 1.0])]
    odd = [(1000, None), (1001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1050, [float("nan")] * 6), (1100, [float("inf")] * 6), (None, [0.0] * 6)]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    exact = {i: [math.floor(256 * x) for x in r] for i, r in
             ((r["vec_id"], r["embedding"]) for r in frame.where("vec_id < 1000").collect())}
    expected = set()
    for query, own in exact.items():
        if query % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in exact.items() if i != query and len(v) == len(own))
            expected |= {(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:5])}
    found = vector_search.nearest_vectors(frame, frame.where("vec_id % 50 = 0")).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert vector_search.nearest_vectors(frame.limit(0), frame).collect() == []

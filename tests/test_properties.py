"""Property checks of tokenising against Python's own single-space split."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from streamlens.operators import words

ALPHABET = st.sampled_from(list("aAbB \t\r\u00a0\u00e1\u0301\u00f1,."))
LINES = st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=25)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=LINES)
def test_tokens_and_counts_match_python_split(spark, values):
    rows = [(i, dt.datetime(2026, 3, 2), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "line_id bigint, stamped_at timestamp, value string")
    toks = words.line_tokens(df).collect()
    by_line = {}
    for r in toks:
        by_line.setdefault(r.line_id, {})[r.position] = r.word
    for i, v in enumerate(values):
        parts = by_line[i]
        assert [parts[p] for p in sorted(parts)] == v.split(" ")
    counts = {r.word: r["count"] for r in words.word_counts(df).collect()}
    assert counts == Counter(t for v in values for t in v.split(" "))
    longer = {(r.word, r.ingested_at) for r in words.stamped_long_words(df).collect()}
    assert {w for w, _ in longer} == {t for v in values for t in v.split(" ") if len(t) > 3}

"""Licence scans against plain searches and hand-evaluated expressions."""

import re

import pytest

from streamlens.llm.licenses import NAMES, TERMS, evaluate, label_of, phrase_finder, read_expression, scan, scan_licenses


def plain(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for name, label in NAMES.items() for i in range(len(words))
              if words[i:i + len(name.split())] == name.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


# Texts made up for the test.
TEXTS = ["Released under the MIT License.", "mit-license MIT\n\nLicense mit license", None, "", " ... ", "smit license",
         "GNU Lesser General Public License or the Apache License, Version 2.0", "MIT Licensé, mit license\x7fx",
         "the MIT License MIT license apache license " * 3000, "ÄMIT license; general public\x00license",
         "# SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND BSD-3-Clause -->\nmore text",
         "Licensed under CC BY-NC 4.0."]


def test_equals_a_plain_search(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, labels string")
    found = {r["doc_id"]: r for r in scan_licenses(docs.repartition(3)).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert tuple(found[i])[1:6] == plain(text), text
        assert set(filter(None, found[i]["base_labels"].split(","))) <= set(found[i]["labels"].split(","))
        assert 0 <= found[i]["score"] <= 1


@pytest.mark.parametrize("expression, terms", [
    ("MIT", "permissive"),
    ("GPL-3.0-only OR MIT", "permissive"),
    ("GPL-3.0-only AND MIT", "copyleft"),
    ("MIT OR GPL-2.0 AND Other-1.0", "permissive"),
    ("(MIT OR GPL-2.0) AND CC-BY-NC-4.0", "restricted"),
    ("GPL-2.0-or-later WITH Classpath-exception-2.0 AND MIT", "weak copyleft"),
    ("((Apache-2.0))", "permissive"),
    ("MPL-2.0 or later text that is no licence", "weak copyleft"),
])
def test_expressions(expression, terms):
    assert TERMS[evaluate(read_expression(expression))] == terms


@pytest.mark.parametrize("tokens", [[], ["or"], ["mit", "or"], ["(", "mit"], ["mit", ")"], ["mit", "gpl"], ["(", ")"]])
def test_no_expressions(tokens):
    assert evaluate(tokens) is None


def test_labels_and_terms():
    found = lambda text: scan(text, phrase_finder())[5:7]
    assert found("SPDX-License-Identifier: GPL-2.0 WITH Classpath-exception-2.0") == ("gpl", "weak copyleft")
    assert found(TEXTS[6]) == ("apache,gpl,lgpl", "permissive")
    assert found("Licensed under CC BY-NC 4.0.") == ("cc-by-nc", "restricted")
    assert found("SPDX-License-Identifier: ") == ("", None)
    assert found("The MIT License. This other part is under the GNU General Public License.") == ("gpl,mit", "copyleft")
    assert [label_of(x) for x in ("CC-BY-SA-4.0", "BSD-3-Clause", "Apache-2.0", "LGPL-2.1+", "CC0-1.0")] == [
        "cc-by-sa", "bsd", "apache", "lgpl", "cc0"]

import re

from documents import documents
from pyspark.sql import functions as F

from docforge.llm import license_scan
from docforge.llm.license_scan import Automaton, scan
from docforge.llm.license_templates import PHRASES, TEMPLATES

COMPILED = [Automaton(*t) for t in TEMPLATES]


def test_optional_and_replaceable_regions():
    notice = Automaton("x", "<<optional>>this<<end>> software by <<any 2>> is <<optional>>quite<<end>> free")
    accepted = lambda text: notice.longest(text.encode().split(), 0)
    assert accepted("software by is free") == 4 and accepted("this software by jane doe is quite free now") == 8
    assert accepted("software by jane is free") == 5
    assert accepted("software by one two three is free") == 0 and accepted("software is free") == 0


def test_every_template_accepts_its_own_wording():
    for label, template in TEMPLATES:
        text = re.sub(r"<<any \d+>>", "x", re.sub(r"<<(optional|end)>>", "", template))
        assert any(n["label"] == label or n["words"] >= len(text.split()) for n in scan(text, PHRASES, COMPILED)["notices"]), template


def test_phrases_notices_and_changed_wording():
    found = scan("Intro. Released under the MIT\nLicense. See the Apache-License!", PHRASES, COMPILED)
    assert found["n_words"] == 10 and found["phrases"] == [{"label": "mit", "word": 4}, {"label": "apache", "word": 8}]
    assert found["notices"] == [{"label": "mit", "word": 1, "words": 5}]
    assert [n["label"] for n in scan("Licensed under CC BY-NC 4.0.", PHRASES, COMPILED)["notices"]] == ["cc-by-nc"]
    changed = "Redistribution and use in source and binary forms, with or without changes, are permitted"
    assert scan(changed, PHRASES, COMPILED)["notices"] == []


def test_altered_terms_are_refused():
    whole = {label: re.sub(r"<<any \d+>>", "x", re.sub(r"<<(optional|end)>>", "", t)) for label, t in TEMPLATES if "BE LIABLE" in t}
    labels = lambda text: [n["label"] for n in scan(text, PHRASES, COMPILED)["notices"]]
    assert {label: labels(text) for label, text in whole.items()} == {"mit": ["mit"], "bsd": ["bsd"], "isc": ["isc"]}
    evil = whole["mit"].replace("THE x IS", "The Software shall be used for Good, not Evil. THE x IS")
    assert evil != whole["mit"] and labels(evil) == []
    paid = whole["bsd"].replace("Redistributions in binary form must", "Redistributions in binary form must be paid for and must")
    assert paid != whole["bsd"] and labels(paid) == []
    assert labels(whole["isc"].replace("DISCLAIMS ALL", "DISCLAIMS SOME")) == []


def test_creative_commons_variants():
    for text, label in {"CC BY 4.0": "cc-by", "CC BY-NC-SA 4.0": "cc-by-nc-sa", "a CC BY-NC-ND license": "cc-by-nc-nd",
                        "a Creative Commons Attribution-ShareAlike License": "cc-by-sa",
                        "a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License": "cc-by-nc-nd"}.items():
        assert [n["label"] for n in scan(f"Licensed under {text}.", PHRASES, COMPILED)["notices"]] == [label], text


def test_places_match_a_plain_search_on_odd_rows(spark, data_dir):
    rows = [(1, None), (2, ""), (3, "mit license mit license"), (3, "mit license mit license"), (4, "xmit license é.mit License"), (5, "mit license " * 30_000)]
    docs = documents(spark, rows, extra=True)
    docs = docs.select("doc_id", "text").unionByName(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text"))
    for text, m in docs.select("text", license_scan.license_matches(F.col("text")).alias("m")).collect():
        lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = {(label, i) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()}
        assert m.n_words == len(words) and {(p.label, p.word) for p in m.phrases} == places and len(m.phrases) == len(places)


def test_denials_and_mentions_are_no_notices():
    labels = lambda text: [n["label"] for n in scan(text, PHRASES, COMPILED)["notices"]]
    for text in ("This code is not licensed under the MIT License.", "Projects under the MIT License are popular.",
                 "It isn't released under the MIT License", "no longer licensed under the GNU General Public License"):
        assert labels(text) == [], text
    assert labels("This code is licensed under the MIT License") == ["mit"]
    assert labels("released under the GNU Affero General Public License, version 3") == ["agpl"]
    assert labels("licensed under the GNU Lesser General Public License") == ["lgpl"]
    assert labels("Licensed under the Apache License, Version 2.0, with the Commons Clause") == ["apache", "commons-clause"]


def test_columns_of_documents(spark):
    rows = [(1, "Released under the MIT License. See the Apache License."), (2, "Mit license"), (3, None), (4, "licensed under the GNU Affero General Public License"),
            (4, "licensed under the GNU Affero General Public License")]
    docs = documents(spark, rows, extra=True)
    found = [tuple(r)[:8] for r in license_scan.scan_licenses(docs).orderBy("doc_id").collect()]
    agpl = (4, 8, 1, 5, 5, "gpl", "agpl,gpl", 1.0)
    assert found == [(1, 9, 2, 3, 7, "apache,mit", "apache,mit", 1.0), (2, 2, 1, 0, 0, "mit", "mit", 0.5), (3, 0, 0, None, None, "", "", 0.0), agpl, agpl]
    assert license_scan.scan_licenses(docs.limit(0)).collect() == []

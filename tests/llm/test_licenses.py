"""Licence texts that are whole, shortened, changed or told apart from their other versions."""

import random
import re

from faultline.llm import licenses
from faultline.llm.license_texts import NOTICES, PHRASES

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.labels for r in sorted(licenses.scan(docs).collect())]


def test_every_template_is_found_under_its_own_label(spark):
    texts = [f"Copyright (c) 2020 by its authors.\n{text}\nAll the rest is code." for _, _, text in NOTICES]
    found = labels(spark, texts)
    for (label, _, _), got in zip(NOTICES, found, strict=True):
        assert label in got.split(","), (label, got)
    versions = [got for (label, _, _), got in zip(NOTICES, found, strict=True) if label.startswith(("bsd", "mit"))]
    assert versions == ["mit", "mit", "mit-0", "bsd", "bsd-2", "bsd-3", "bsd-4"]


def test_shortened_and_changed_texts_keep_their_label(spark):
    """Made up for the test: licence texts without their last third, and with every 15th word outside the key phrases replaced."""
    bsd = {label: text for label, _, text in NOTICES if label.startswith("bsd-")}
    for label, text in bsd.items():
        assert labels(spark, [text[: len(text) * 2 // 3]]) == [label]
    isc = next(text for label, _, text in NOTICES if label == "isc").split()
    begin = " ".join(isc).index("distribute this software")
    changed = [w if i % 15 or begin <= len(" ".join(isc[:i])) < begin + 90 else "one two" for i, w in enumerate(isc)]
    assert labels(spark, [" ".join(changed), " ".join(isc[:12])]) == ["isc", ""]


def test_several_licences_in_one_file(spark):
    by_label = {label: text for label, _, text in NOTICES}
    both = by_label["bsd-2"] + "\nThe other part:\n" + by_label["bsd-3"] + "\nAnd under the MIT license."
    assert labels(spark, [both, both * 40]) == ["bsd-2,bsd-3,mit"] * 2


def test_places_of_phrases_match_a_plain_search(spark):
    """Made up for the test: random words of the phrases, so that parts, overlaps and repeats are frequent."""
    rng = random.Random(5)
    words = sorted({w for p in PHRASES.values() for w in p.split()}) + ["é", "x1"]
    pieces = words + list(PHRASES.values()) * 2
    texts = [rng.choice([" ", ". ", "-"]).join(rng.choice(pieces).upper() for _ in range(rng.randrange(40))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate([*texts, None, ""])), "doc_id long, text string")
    for r in licenses.scan(docs).collect():
        text = texts[r.doc_id] if r.doc_id < len(texts) else ""
        own = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        at = {k: [i for i in range(len(own)) if own[i : i + len(p.split())] == p.split()] for k, p in PHRASES.items()}
        every = sorted(i for found in at.values() for i in found)
        assert (r.n_words, r.n_base) == (len(own), len(every))
        assert (r.first_word, r.last_word) == ((every[0], every[-1]) if every else (None, None))
        assert r.base_labels == ",".join(sorted(k for k, found in at.items() if found))

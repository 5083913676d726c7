"""Text operators against plain brute-force versions, on small rows with odd ones among them."""

import random
import re

import xxhash
from pyspark.sql import Row
import pytest
from pyspark.sql import functions as F

from platelens.llm.decontaminate import benchmark_hits, is_contaminated
from platelens.llm.licences import NAMES, scan_licences, usual_model
from platelens.llm.private import LABELERS, candidates, find_private, mask_private
from platelens.llm.quality import quality_model
from platelens.llm.simhash import keep_one_of_each, near_duplicates

WORDS = "amber birch cedar delta ember frost grove haven inlet jetty knoll larch maple north ocean pearl".split()
# Made up for the tests: no real person, number or credential.
PRIVATE = [
    "write to a.b@mail.example.com or a@b.com_x@d.e.f", "hosts 10.0.0.1.2.3.4.5 and 999.1.1.1 and 1.2.3.256",
    "card 4111 1111 1111 1111, not 4111 1111 1111 1112 or 1234", "é😀 call +1 (017) 555-7713 or +49 30 1234567",
    "password = 'Zx81Zx81Zx81Zx81'", "", None, "1" * 3000, "+1" * 500, "1.2.3.4 " * 50,
]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def plain_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [words[i:i + 4] for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(1)
    texts = [sentence(rng, rng.randrange(1, 400)) for _ in range(60)]
    texts += [t.upper() for t in texts[:10]] + [f"{t} extra" for t in texts[:40]] + [None, "", " \n", "one", "É é", "one"]
    prints = [plain_simhash(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        component = [min(component[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4)
                     for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, component_id int")
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (prints[i], component[i]) for i in range(len(texts))}
    kept = keep_one_of_each(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(component))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_other_texts_under_one_id_are_kept(spark):
    rng = random.Random(2)
    a, b, c, d = (sentence(rng, 200) for _ in range(4))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, d), (3, d), (4, d), (None, a), (5, None), (5, None)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, kept)) == sorted(str(Row(doc_id=i, text=t)) for i, t in [
        (1, a), (2, b), (3, c), (3, d), (None, a), (5, None)])


def plain_hits(text: str | None, items: dict[int, str]) -> tuple[int, int, list[str]]:
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, named = cut(text), set(), set()
    for item_id, item in items.items():
        item = cut(item)
        size = min(13, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                named.add(str(item_id))
    return len(words), len(hit), sorted(named)


def test_benchmark_passages_match_every_window(spark):
    rng = random.Random(2)
    items = {i: sentence(rng, n) for i, n in enumerate([40, 13, 14, 12, 3, 1, 25, 25])} | {20: "!?", 21: ""}
    items[5], items[7] = "Überall", items[6]
    texts = [f"{sentence(rng, 9)} {item}, {sentence(rng, rng.randrange(60))}" for item in items.values()]
    texts += [" ".join(items[0].split()[i:i + 14]).title() for i in range(0, 20, 5)]
    texts += [None, "", "überall ÜBERALL", sentence(rng, 3000), " ".join([items[2]] * 30), "x" * 50_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([*items.items(), (30, None), (None, "amber")], "item_id long, text string")
    found = benchmark_hits(docs, benchmark).withColumn("bad", is_contaminated(F.col("benchmark_hits")))
    for r in found.collect():
        n_words, n_hit, named = plain_hits(texts[r.doc_id], items)
        assert tuple(r.benchmark_hits) == (n_words, n_hit, named), texts[r.doc_id]
        assert r.bad == (n_hit > 0 and 20 * n_hit >= n_words)
    assert benchmark_hits(docs, benchmark.limit(0)).where("benchmark_hits.n_hit > 0").count() == 0
    assert benchmark_hits(docs.limit(0), benchmark).count() == 0
    named_alike = docs.withColumn("_items", F.lit(1)).withColumn("_doc", F.lit(2))
    assert benchmark_hits(named_alike, benchmark).columns == [*named_alike.columns, "benchmark_hits"]


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_private(text: str) -> list[tuple[str, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(k, m.start(), m.end()) for k, (p, ok) in kinds.items() for m in re.finditer(p, text) if ok(m[0])]


def test_private_data_has_every_exact_format(spark):
    docs = spark.createDataFrame(list(enumerate(PRIVATE)), "doc_id long, text string")
    for r in find_private(docs).collect():
        spans = [(s.kind, s.start, s.end) for s in r.spans]
        assert set(plain_private(PRIVATE[r.doc_id] or "")) <= set(spans), PRIVATE[r.doc_id]
    masked = {r.doc_id: r.text for r in mask_private(docs).collect()}
    assert masked[0] == "write to [EMAIL] or [EMAIL][EMAIL]"
    assert "4111 1111 1111 1111" not in masked[2] and "1234" in masked[2]
    assert "555" not in masked[3] and "Zx81" not in masked[4]
    assert (masked[5], masked[6]) == ("", None)
    assert mask_private(docs.limit(0)).count() == 0


def test_lists_of_known_values_vote(spark):
    # Made up for the test: no real person, number or credential.
    texts = {"a@b.com": 1, "a@b.de": 1, "a@b.nosuch": -1, "4111 1111 1111 1111": 1, "1111 1111 1111 1117": -1,
             "+49 30 1234567": 1, "+999 30 1234567": -1, "10.0.0.1": 0, "token=ghp_Zx81Zx81Zx81": 1, "token=Zx81Zx81Zx81": 0}
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    at = LABELERS.index("known")
    got = {r.text: r.spans[0].votes[at] for r in docs.select("text", candidates(F.col("text")).alias("spans")).collect()}
    assert got == texts


def test_quality_is_learned_for_documents_not_seen(spark):
    rng = random.Random(3)
    good = [f"{sentence(rng, rng.randrange(20, 200)).capitalize()}." for _ in range(300)]
    junk = ["".join(rng.choice("#$%&*<>0123456789 ") for _ in range(rng.randrange(20, 900))) for _ in range(300)]
    texts = [t for pair in zip(good, junk, strict=True) for t in pair] + [None, "", "x" * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = quality_model(docs, labels)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", model.score_text(F.col("text")).alias("score")).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == (i % 2 == 0) for i in range(400, 600)) > 190
    untaught = quality_model(docs, labels.limit(0)).score_text(F.lit("any"))
    assert docs.select(untaught.alias("score")).first().score == 0.5


def test_private_data_of_long_lists_is_placed_and_masked(spark):
    """Made-up addresses, more than fit one piece, with characters beyond ASCII between them."""
    text = " é ".join(f"user{i}@example.com" for i in range(1001))
    docs = spark.createDataFrame([(1, text), (2, text + " end")], "doc_id long, text string")
    for r in find_private(docs).collect():
        assert [(s.kind, s.start, s.end) for s in r.spans if s.kind == "email"] == plain_private(text)
    masked = {r.doc_id: r.text for r in mask_private(docs).collect()}
    assert masked == {1: " é ".join(["[EMAIL]"] * 1001), 2: " é ".join(["[EMAIL]"] * 1001) + " end"}


def test_licence_notices_are_told_from_other_paragraphs(spark):
    rng = random.Random(4)
    texts = [f"{sentence(rng, 40)}\n{sentence(rng, 20)}" for _ in range(100)]
    texts[0] += "\nReleased under the MIT License."
    texts[1] = "Licensed under the Apache License, Version 2.0\n" + texts[1]
    texts[2] += "\nLicensed under CC BY-NC 4.0."
    texts[3] += "\nThe driver showed a licence and was given permission to park."
    texts += [None, "", "licence " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.licences for r in scan_licences(docs).collect()}
    assert {i: x for i, x in found.items() if x} == {0: ["mit"], 1: ["apache"], 2: ["cc-by-nc"]}
    assert len(found) == len(texts)



def test_licence_notices_may_run_over_several_lines(spark):
    rng = random.Random(4)
    notices = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
               'of this software and associated documentation files (the "Software"), to deal',
        "bsd": "Redistribution and use in source and binary forms, with or without\n"
               "modification, are permitted provided that the following conditions are met:",
        "gpl": "# This program is free software: you can redistribute it and/or modify\n"
               "# it under the terms of the GNU General Public License as published by\n"
               "# the Free Software Foundation, either version 3 of the License, or",
        "lgpl": "modify it under the terms of the GNU Lesser General Public\n"
                "License as published by the Free Software Foundation; you can redistribute it and/or",
    }
    docs = spark.createDataFrame([(name, f"{sentence(rng, 40)}\n\n{text}\n\n{sentence(rng, 20)}")
                                  for name, text in notices.items()], "doc_id string, text string")
    found = {r.doc_id: (r.licences, [n.paragraph for n in r.notices]) for r in scan_licences(docs).collect()}
    assert found == {"mit": (["mit"], [2]), "bsd": (["bsd"], [2]), "gpl": (["gpl"], [3]), "lgpl": (["lgpl"], [2])}


def test_every_licence_of_a_line_is_named(spark):
    rng = random.Random(4)
    far = sentence(rng, 150)
    texts = {
        "Licensed under the Apache License, Version 2.0 or the MIT License, at your option.": ["apache", "mit"],
        "Licensed under the MIT and Apache 2.0 licenses.": ["apache", "mit"],
        "Released under the MIT License or the GNU General Public License, version 3.": ["gpl", "mit"],
        f"{far} Released under the MIT License. {far} Licensed under CC BY-NC 4.0. {far}": ["cc-by-nc", "mit"],
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
        "Licensed under the GNU Lesser General Public License, version 3": ["lgpl"],
    }
    docs = spark.createDataFrame([(text, text) for text in texts], "doc_id string, text string")
    found = scan_licences(docs).collect()
    assert {r.doc_id: r.licences for r in found} == texts
    assert all({n.paragraph for n in r.notices} == {0} for r in found)


def test_families_denials_and_other_licences_are_told_apart(spark):
    texts = {
        "It is licensed under the GNU Affero General Public License, version 3.": ["agpl"],
        "This work is licensed under CC BY-NC-ND 4.0.": ["cc-by-nc-nd"],
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": ["cc-by-nc-sa"],
        "This file is not licensed under the MIT License.": [],
        "The code was never released under the GNU General Public License.": [],
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted": ["isc"],
        "This program and the accompanying materials are made available under the\nterms of the Eclipse Public License 2.0": ["epl"],
        "Licensed under the Foobar Community License, version 2.": ["unknown"],
        "They met under the bridge. He was released under strict conditions.": [],
    }
    docs = spark.createDataFrame([(text, text) for text in [*texts, *texts]], "doc_id string, text string")
    found = scan_licences(docs).collect()
    assert len(found) == 2 * len(texts) and {r.doc_id: r.licences for r in found} == texts
    assert scan_licences(docs.limit(0)).count() == 0


def test_licences_are_found_in_phrases_that_were_not_learned():
    """Made-up sentences around every name of every family."""
    model, rng = usual_model(), random.Random(8)
    right = wrong = missed = 0
    for family, names in NAMES.items():
        for name in names:
            for phrase in ("{} You may copy it under the terms of the {} only. {}", "{} All code here is offered under {}, as stated above. {}",
                           "{} We do not license it under the {} any more. {}"):
                text = phrase.format(sentence(rng, 30), name, sentence(rng, 30))
                got = {f for _, f, _ in model.notices(text.lower().encode())}
                want = set() if "do not" in phrase else {family}
                right, wrong, missed = right + len(got & want), wrong + len(got - want), missed + len(want - got)
    assert right / (right + wrong) >= 0.9 and right / (right + missed) >= 0.85, (right, wrong, missed)


@pytest.mark.xfail(strict=True, reason="a licence's bare name close to the word 'under' is taken for a notice")
def test_bare_names_near_under_are_no_notice():
    assert usual_model().notices(b"the apache helicopter landed under heavy fire.") == []

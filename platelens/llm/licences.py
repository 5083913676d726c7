"""Find licence notices: a trained classifier judges every stretch with licence wording, and templates confirm its families.

Logistic regressions over sparse word n-grams, one per licence family and one
for licences that are not listed, learn from notices put together from usual phrases, the
families' names and their own wording. Denied licences and loose licence words
are learned as no notice at all.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from platelens.llm.tables import read_corpus

# Names of each licence family, as notices write them.
NAMES = {
    "agpl": ["GNU Affero General Public License", "Affero General Public License", "GNU AGPL", "AGPL", "AGPLv3"],
    "apache": ["Apache License", "Apache Software License", "Apache 2.0", "Apache"],
    "artistic": ["Artistic License"],
    "boost": ["Boost Software License"],
    "bsd": ["BSD License", "BSD-style license", "BSD 2-Clause", "BSD 3-Clause", "BSD"],
    "cc0": ["CC0", "Creative Commons Zero", "CC0 1.0 Universal"],
    "cc-by": ["CC BY", "Creative Commons Attribution"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial", "Creative Commons Attribution Non-Commercial"],
    "cc-by-nc-nd": ["CC BY-NC-ND", "Creative Commons Attribution-NonCommercial-NoDerivatives",
                    "Creative Commons Attribution-NonCommercial-NoDerivs"],
    "cc-by-nc-sa": ["CC BY-NC-SA", "Creative Commons Attribution-NonCommercial-ShareAlike"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives", "Creative Commons Attribution-NoDerivs"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike", "Creative Commons Attribution Share-Alike"],
    "cddl": ["Common Development and Distribution License", "CDDL"],
    "epl": ["Eclipse Public License", "EPL 2.0"],
    "eupl": ["European Union Public Licence", "EUPL"],
    "gfdl": ["GNU Free Documentation License", "GFDL"],
    "gpl": ["GNU General Public License", "GNU Public License", "General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3"],
    "isc": ["ISC License", "ISC"],
    "lgpl": ["GNU Lesser General Public License", "GNU Library General Public License", "Lesser General Public License",
             "GNU LGPL", "LGPL"],
    "mit": ["MIT License", "MIT", "Expat License"],
    "mpl": ["Mozilla Public License", "MPL 2.0"],
    "ofl": ["SIL Open Font License", "Open Font License"],
    "unlicense": ["The Unlicense"],
    "zlib": ["zlib License"],
}
# How notices begin that do not name their licence.
WORDING = {
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted"],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
    "zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications"],
}
UNKNOWN = "unknown"
# Phrases around a licence's name; a licence that none of the families names is known by the phrase alone.
GRANTS = ["licensed under {}", "released under {}", "is licensed under a {}", "distributed under the terms of {}",
          "published under {}", "available under {}", "made available under the terms of {}", "subject to the terms of {}",
          "provided under {}", "you may use it under {}", "we license this under {}", "shared under the terms of {}", "under {}",
          "redistribute it and/or modify it under the terms of {} as published by the Free Software Foundation",
          "modify it under the terms of {} as published by", "governed by a {}", "covered by {}"]
HEADINGS = ["{}", "license: {}", "SPDX-License-Identifier: {}", "see {} for details"]
DENIALS = ["not {}", "do not {}", "does not {}", "not be {}", "not currently {}", "not to be {}", "never {}", "no longer {}", "is not {}", "was not {}", "isn't {}", "neither {}", "cannot be {}"]
MENTIONS = ["people at {} gave a talk", "the history of {}", "he went to {} and was given permission to park", "{} needs no license",
            "the driver showed a license near {}"]
ENDINGS = ["", " license", " version 2.0", " version 3", " 4.0 international license", " or any later version", " at your option"]
# No notice lacks all of these.
CUES = (b"licen", b"redistribution", b"permission", b"public domain", b"spdx", b"under", b"governed by", b"covered by")

# Words to each side of a notice's middle that are judged with it, within its sentence.
REACH_WORDS = 16
# Words judged at a time, so that memory does not grow with a sentence.
BLOCK_WORDS = 4096
TEMPLATE_OVERLAP = 0.8
VARIANTS = 4
# The fit ends once no weight moves by more than this.
TOLERANCE = 4e-3
GRAM_WORDS = 2
# How strongly weights are held near 0, which favours single words over longer runs.
SHRINK = 2e-5

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
PLURAL = re.compile(rb"\blicen[cs]es?\b")
# Ends of sentences and paragraphs; "v. 2.0" is none.
BREAK = re.compile(rb"[.!?;](?=\s+[^\s0-9])|\n[^\S\n]*\n")


def words_of(text: bytes) -> list[bytes]:
    return WORD.findall(PLURAL.sub(b"license", text.lower()))


def _joined(text: str) -> bytes:
    return b" ".join(words_of(text.encode()))


def grams(words: list[bytes]) -> list[list[bytes]]:
    """For each word the runs of up to ``GRAM_WORDS`` words that end with it."""
    return [[b" ".join(words[max(0, i - n):i + 1]) for n in range(min(i + 1, GRAM_WORDS))] for i in range(len(words))]


def training_notices(rng: np.random.Generator) -> list[tuple[list[bytes], set[str]]]:
    """Sentences and the families that they put something under, none for denials and mere mentions."""
    pick = lambda options: options[rng.integers(len(options))]
    other = [b"x%d" % i for i in range(50)]  # words that no notice holds
    strange = lambda n: [bytes(w) for w in rng.choice(other, n)]
    out = []

    def add(text: str, families: set[str]) -> None:
        out.append((strange(rng.integers(0, 12)) + words_of(text.encode()) + strange(rng.integers(0, 12)), families))

    for family, names in NAMES.items():
        for name in names:
            the = lambda: pick(["", "the "]) + name + pick(ENDINGS)
            for phrase in GRANTS + (HEADINGS * 3 if " " in name else HEADINGS[1:3]):
                for _ in range(VARIANTS):
                    add(phrase.format(the()), {family})
            for phrase in GRANTS * 2:
                add(pick(DENIALS).format(phrase).format(the()), set())
                for first, last in ((the(), pick(ENDINGS)), (name, " licenses")):
                    second = pick(list(NAMES))
                    pair = [first, pick(["or", "and"]), pick(["", "the "]) + pick(NAMES[second]) + last]
                    add(phrase.format(" ".join(pair)), {family, second})
            for phrase in MENTIONS + ["{}", "the {}", "the {} moved under cover", "{} stood under a tree"] * (" " not in name):
                for _ in range(VARIANTS):
                    add(phrase.format(name), set())
    for family, texts in WORDING.items():
        for text in texts * 10 * VARIANTS:
            add(" ".join(w for w in text.split() if rng.random() > 0.05), {family})
    for phrase in [p for p in GRANTS if p != "under {}"] * 5 * VARIANTS:
        named = b" ".join(strange(rng.integers(1, 4))).decode()
        add(phrase.format(f"the {named} license{pick(ENDINGS[2:])}"), {UNKNOWN})
        add(pick(DENIALS).format(phrase).format(f"the {named} license"), set())
        add(phrase.format(named), set())
    loose = sorted({w for words, _ in out for w in words if w not in other})
    out += [([bytes(w) for w in rng.choice(loose, rng.integers(1, 12))], set()) for _ in range(500)]
    return out + [([], set())] * 20


class LicenceModel:
    """One logistic regression per licence family, with a probability from which on each is believed."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.families = [*NAMES, UNKNOWN]
        rows = training_notices(rng)
        found = [{g for at in grams(words) for g in at} for words, _ in rows]
        seen: dict[bytes, int] = {}
        for each in found:
            for gram in each:
                seen[gram] = seen.get(gram, 0) + 1
        # Row 0 stands for everything that was not learned.
        kept = sorted(g for g, n in seen.items() if n > 2 and not re.search(rb"\bx[0-9]", g))
        self.vocabulary = {gram: i + 1 for i, gram in enumerate(kept)}
        x = np.zeros((len(rows), len(kept) + 1), np.float32)
        for row, each in zip(x, found, strict=True):
            row[[self.vocabulary[g] for g in each if g in self.vocabulary]] = 1
        want = np.array([[f in families for f in self.families] for _, families in rows], np.float32)
        held = rng.random(len(rows)) < 0.2
        self.weights, self.bias = self._fit(x[~held], want[~held])
        chance = self._sigmoid(x[held] @ self.weights + self.bias)
        # Calibrated on held-out notices: believed from where errors of both kinds are fewest.
        steps = np.linspace(0.5, 0.9, 17)
        errors = [((chance >= step) != (want[held] > 0)).sum(0) for step in steps]
        self.least = steps[np.argmin(errors, axis=0)]
        named = {_joined(name): family for family, names in NAMES.items() for name in names}
        named |= {_joined(phrase.split("{}")[0]): UNKNOWN for phrase in GRANTS if phrase != "under {}"}
        self.named = named
        # Longer names first, so that a name within another is not taken for it.
        self.pattern = re.compile(b"(?<![^ ])(?:" + b"|".join(sorted(named, key=len, reverse=True)) + b")(?![^ ])")
        self.wording = [(family, set(words_of(text.encode()))) for family, texts in WORDING.items() for text in texts]

    @staticmethod
    def _sigmoid(z: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def _fit(self, x: np.ndarray, want: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Steps scaled by each weight's past gradients, until they have become small."""
        weights, bias = np.zeros((x.shape[1], want.shape[1]), np.float32), np.full(want.shape[1], -2.0, np.float32)
        past, past_bias, moved = np.full_like(weights, 1e-8), np.full_like(bias, 1e-8), np.inf
        while moved > TOLERANCE:
            error = (self._sigmoid(x @ weights + bias) - want) / len(x)
            slope, slope_bias = x.T @ error + SHRINK * weights, error.sum(0)
            past, past_bias = past + slope ** 2, past_bias + slope_bias ** 2
            step = 0.5 * slope / np.sqrt(past)
            weights, bias, moved = weights - step, bias - 0.5 * slope_bias / np.sqrt(past_bias), float(np.abs(step).max())
        weights[0] = 0
        return weights, bias

    def chance(self, words: list[bytes], middle: int) -> np.ndarray:
        """Probability of each family around a word, from the n-grams within reach, each counted once."""
        near = words[max(0, middle - REACH_WORDS):middle + REACH_WORDS + 1]
        at = sorted({self.vocabulary.get(g, 0) for each in grams(near) for g in each})
        return self._sigmoid(self.weights[at].sum(0) + self.bias)

    def _templates(self, words: list[bytes]) -> list[tuple[int, int, str]]:
        """Start, end and family of every name and usual wording."""
        joined, found, at, seen = b" ".join(words), [], 0, 0
        for match in self.pattern.finditer(joined):
            at, seen = at + joined.count(b" ", seen, match.start()), match.start()
            found.append((at, at + match[0].count(b" ") + 1, self.named[match[0]]))
        for family, wanted in self.wording:
            hits = [i for i, word in enumerate(words) if word in wanted]
            start = 0
            while start < len(hits):
                near = [i for i in hits[start:start + 2 * len(wanted)] if i < hits[start] + 1.5 * len(wanted)]
                if len({words[i] for i in near}) >= TEMPLATE_OVERLAP * len(wanted):
                    found.append((near[0], near[-1] + 1, family))
                    start += len(near)
                else:
                    start += 1
        return found

    def judge(self, words: list[bytes]) -> list[tuple[int, str, float]]:
        """Place, family and probability of the notices in one sentence."""
        found = []
        for start, end, family in self._templates(words):
            which = self.families.index(family)
            chance = float(self.chance(words, (start + end) // 2)[which])
            if chance >= self.least[which]:
                found.append((start, family, chance))
        known = [x for x in found if x[1] != UNKNOWN]
        return known or found[:1]

    def notices(self, text: bytes) -> list[tuple[int, str, float]]:
        """Line, family and probability of every licence notice; the line is the one in which its name or wording begins."""
        best: dict[tuple[int, str], float] = {}
        ends = [m.end() for m in BREAK.finditer(text)] + [len(text)]
        start = line = 0
        for end in ends:
            sentence = text[start:end].lower()
            if any(cue in sentence for cue in CUES) or len(sentence) < 60:
                words, lines = [], []
                for i, part in enumerate(PLURAL.sub(b"license", sentence).split(b"\n")):
                    found = WORD.findall(part)
                    words += found
                    lines += [line + i] * len(found)
                for at in range(0, len(words), BLOCK_WORDS):
                    first = max(0, at - 2 * REACH_WORDS)
                    for place, family, chance in self.judge(words[first:at + BLOCK_WORDS]):
                        key = lines[first + place], family
                        best[key] = max(chance, best.get(key, 0.0))
            line += sentence.count(b"\n")
            start = end
        return [(line, family, chance) for (line, family), chance in best.items()]


@cache
def usual_model() -> LicenceModel:
    """The model for the families above. It learns from no documents, so one fit serves all scans of a process."""
    return LicenceModel()


def licence_notices(text: Column, model: LicenceModel) -> Column:
    """``paragraph, family, probability`` of every licence notice in a text.

    Notices may run over several lines; ``paragraph`` is the line, from 0, in which the licence is named.
    """
    kind = StructType([StructField("paragraph", IntegerType()), StructField("family", StringType()),
                       StructField("probability", DoubleType())])

    @F.arrow_udf(ArrayType(kind))
    def find(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.cast(pa.binary()).to_pylist():
            low = (text or b"").lower()
            found = model.notices(low) if any(cue in low for cue in CUES) else []
            out.append([{"paragraph": i, "family": name, "probability": chance} for i, name, chance in found])
        return pa.array(out, pa.list_(pa.struct([("paragraph", pa.int32()), ("family", pa.string()),
                                                 ("probability", pa.float64())])))

    return find(text)


def scan_licences(documents: DataFrame, model: LicenceModel | None = None) -> DataFrame:
    """``doc_id, licences, notices``: the licence families that each document is put under, and where.

    A licence that none of the families names is ``unknown``. One row per row of ``documents``, repeated rows
    included; null and empty texts have no notices, and an empty table gives no rows.
    """
    return (documents.select("doc_id", licence_notices(F.col("text"), model or usual_model()).alias("notices"))
            .select("doc_id", F.array_sort(F.array_distinct("notices.family")).alias("licences"), "notices"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document of ``folder``."""
    return scan_licences(read_corpus(spark, folder, "documents").select("doc_id", "text"))

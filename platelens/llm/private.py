"""Find and mask personal data and credentials with labelers that vote on candidate spans.

Patterns propose candidates. Simple labelers vote on each: does its format
check out, do telling words stand before it, does it stand alone, is its shape
usual, is it varied enough, is it in a list of known values. Expectation-maximisation over the counts of all
vote patterns estimates how reliable each labeler is for each kind, and a
logistic regression learns from the outcome. Spans whose format checks out are
always kept; the classifier decides about the rest.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platelens.functions.joins import materialize
from platelens.llm.columns import once
from platelens.llm.tables import read_corpus

# Kinds in the order in which spans are listed. The possessive quantifiers (++) match the same as plain ones
# here, without going back over long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?i)(?<![a-z])(?:token|secret|passw(?:or)?d|api[_-]?key|access[_-]?key)\x20?[=:]\x20?[\x22']?[A-Za-z0-9+/_=-]{8,}+[\x22']?",
}
BASE_KINDS = ("email", "ip", "card", "phone")
# What a text must hold for the pattern to be worth running.
NEEDS = {"email": "@", "phone": "+"}
CUES = {
    "email": "mail|contact|write", "ip": r"\bip\b|host|server|address", "card": "card|visa|credit|pay",
    "phone": "phone|tel|call|mobile|fax", "secret": "token|secret|passw|key",
}
# Domains of countries and the usual general ones.
DOMAINS = """
ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bw by bz ca cc cd cf cg
ch ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr ga gd ge gf gg gh gi
gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in io iq ir is it je jm jo jp ke kg kh ki km kn kp kr kw
ky kz la lb lc li lk lr ls lt lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz na nc ne nf ng
ni nl no np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sk sl sm sn
so sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to tr tt tv tw tz ua ug uk us uy uz va vc ve vg vi vn vu wf ws
ye yt za zm zw com org net edu gov mil int info biz name pro aero coop museum jobs mobi travel tel cat asia post app dev
cloud online site shop store tech blog page xyz club email
""".split()
# Known values, by kind: domains, card issuers, country calling codes and how well-known services begin their keys.
KNOWN = {
    "email": rf"(?i)\.(?:{'|'.join(DOMAINS)})$",
    "card": r"^(?:4|5[0-8]|2(?:22[1-9]|2[3-9][0-9]|[3-6][0-9]{2}|7[01][0-9]|720|20[0-4])|3(?:0[0-59]|[4-9])|6)",
    "phone": r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|21[1-368]|2[2-4][0-9]|25[0-8]|26[0-9]|29[01789]"
             r"|35[0-9]|37[0-8]|38[0-35-79]|42[013]|50[0-9]|59[0-9]|67[02-9]|68[0-35-9]|69[0-2]|80[08]|85[02356]|87[08]"
             r"|88[0-368]|96[0-8]|97[0-79]|99[2-68])",
    "secret": r"[=:]\x20?[\x22']?(?:AKIA|ASIA|AIza|eyJ|gh[opsu]_|github_pat_|glpat-|sk[-_]|xox[abp]-)",
}
CONTEXT_CHARS = 30
PIECE = 200
LABELERS = ("format", "cue", "alone", "shape", "varied", "known")
ROUNDS = 50
SPANS = "array<struct<kind:string,start:int,end:int,votes:array<int>>>"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _n_digits(text: Column) -> Column:
    return F.length(F.regexp_replace(text, "[^0-9]", ""))


def _luhn(digits: Column) -> Column:
    """The checksum of card numbers: from the right, every second digit counts double, as the sum of its digits."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _checks_out(kind: str, text: Column) -> Column:
    """Whether a match has the kind's exact format."""
    digits = F.regexp_replace(text, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": text.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
        "card": F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False),
        "phone": F.length(digits).between(9, 15),
        "secret": text.rlike("[0-9]") & text.rlike("[A-Za-z]"),
    }[kind]


def _known(kind: str, value: Column) -> Column:
    """The vote of the lists. Few services mark their keys, so that one not listed says nothing."""
    if kind not in KNOWN:
        return F.lit(0)
    value = F.regexp_replace(value, "[^0-9]", "") if kind in ("card", "phone") else value
    return F.when(value.rlike(KNOWN[kind]), 1).otherwise(0 if kind == "secret" else -1)


def _votes(kind: str, value: Column, before: Column, after: Column) -> Column:
    """Each labeler's vote on a match between two texts: 1 for, -1 against, 0 without an opinion."""
    before = F.right(before, F.lit(CONTEXT_CHARS))
    usual = {
        "email": value.rlike(r"\.[A-Za-z]{2,}$"), "ip": ~value.rlike(r"(?:^|\.)0[0-9]"),
        "card": value.rlike(r"^(?:[0-9]{13,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})$"), "phone": value.rlike(r"[\x20().-]"),
        "secret": F.length(value) >= 24,
    }[kind]
    vote = lambda yes, no=-1: F.when(yes, 1).otherwise(no)
    alone = ~before.rlike(r"[\p{L}\p{N}]$") & ~after.rlike(r"^[\p{L}\p{N}]")
    varied = F.size(F.array_distinct(F.split(value, ""))) > 4
    said = F.lower(value if kind == "secret" else before).rlike(CUES[kind])
    return F.array(vote(_checks_out(kind, value)), vote(said, 0), vote(alone), vote(usual), vote(varied),
                   _known(kind, value))


def _pieces(items: Column) -> Column:
    """An array in pieces of ``PIECE`` items. Growing an array copies it, so long ones are built piece by piece."""
    return once(items, lambda a: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(a) - 1, F.lit(0)), F.lit(PIECE)), lambda at: F.slice(a, at + 1, PIECE)))


def _candidates_of(kind: str, text: Column) -> Column:
    pattern, none = PATTERNS[kind], F.array().cast(SPANS)

    def judge(found: Column, gaps: Column) -> Column:
        pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda value, before: F.struct(
            value.alias("value"), before.alias("before")))
        return F.zip_with(pairs, F.slice(gaps, 2, F.size(found)), lambda pair, after: F.struct(
            F.length(pair["before"]).alias("gap"), F.length(pair["value"]).alias("length"),
            # Numbers of another length are no card candidates at all.
            F.when(_n_digits(pair["value"]).between(13, 19) if kind == "card" else F.lit(True),
                   _votes(kind, pair["value"], pair["before"], after)).alias("votes")))

    def place(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + match["length"]
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), match["votes"].alias("votes"))
        return F.struct(end.alias("at"), F.when(match["votes"].isNull(), state["spans"]).otherwise(
            F.concat(state["spans"], F.array(span))).alias("spans"))

    def piece(state: Column, matches: Column) -> Column:
        placed = F.aggregate(matches, F.struct(state["at"].alias("at"), none.alias("spans")), place)
        return once(placed, lambda p: F.struct(p["at"].alias("at"), F.concat(state["pieces"], F.array(p["spans"])).alias("pieces")))

    def spans(found: Column) -> Column:
        judged = once(F.split(text, pattern, -1), lambda gaps: _pieces(judge(found, gaps)))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("pieces"))
        return F.when(F.size(found) > 0, F.aggregate(judged, start, piece, lambda s: F.flatten(s["pieces"]))).otherwise(none)

    all_spans = once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans)
    return F.when(F.contains(text, F.lit(NEEDS[kind])), all_spans).otherwise(none) if kind in NEEDS else all_spans


def candidates(text: Column) -> Column:
    """``kind, start, end, votes`` of all matches of all patterns, by kind as listed and then by start."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(*[_candidates_of(kind, text) for kind in PATTERNS])


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression over votes; ``accepts`` gives the decision as a column expression."""

    bias: float
    weights: tuple[tuple[float, float, float], ...]

    def accepts(self, span: Column) -> Column:
        total = F.lit(self.bias)
        for i, by_vote in enumerate(self.weights):
            total += F.element_at(F.array(*map(F.lit, by_vote)), span["votes"][i] + 2)
        # A base kind whose format checks out is never given up.
        return (span["kind"].isin(*BASE_KINDS) & (span["votes"][0] == 1)) | (total > 0)


def estimate_labels(counts: dict[tuple[str, tuple[int, ...]], int]) -> dict[tuple[str, tuple[int, ...]], float]:
    """For each kind and vote pattern the probability that its spans are real, by expectation-maximisation.

    It starts from the format labeler and takes votes as independent given the truth.
    """
    real = {key: 0.95 if key[1][0] == 1 else 0.05 for key in counts}
    for _ in range(ROUNDS):
        size, seen = defaultdict(lambda: 2.0), defaultdict(lambda: 1.0)
        for (kind, votes), n in counts.items():
            for truth, share in ((1, real[kind, votes]), (0, 1 - real[kind, votes])):
                size[kind, truth] += n * share
                for i, vote in enumerate(votes):
                    seen[kind, truth, i, vote] += n * share
        for kind, votes in counts:
            odds = {truth: math.log(size[kind, truth]) + sum(
                math.log(seen[kind, truth, i, vote] / (size[kind, truth] + 1)) for i, vote in enumerate(votes))
                for truth in (0, 1)}
            real[kind, votes] = 1 / (1 + math.exp(min(500.0, odds[0] - odds[1])))
    return real


def fit_classifier(counts: dict[tuple[str, tuple[int, ...]], int]) -> SpanClassifier:
    """Learn from estimated labels, every kind and pattern weighted by the logarithm of its count."""
    real = estimate_labels(counts)
    bias, weights = 0.0, [[0.0, 0.0, 0.0] for _ in LABELERS]
    # The format labeler's own cases, so that a corpus without failures still teaches what one means.
    rows = [(votes, real[kind, votes], 1 + math.log(n)) for (kind, votes), n in counts.items()]
    rows += [((sign, 0, 1, 1, 1, 0), float(sign > 0), 1.0) for sign in (1, -1)]
    whole = sum(weight for *_, weight in rows)
    for _ in range(2000):
        step, steps = 0.0, [[0.0, 0.0, 0.0] for _ in LABELERS]
        for votes, label, weight in rows:
            z = bias + sum(w[v + 1] for w, v in zip(weights, votes, strict=True))
            error = (1 / (1 + math.exp(-z)) - label) * weight / whole
            step += error
            for s, v in zip(steps, votes, strict=True):
                s[v + 1] += error
        bias -= step
        weights = [[w - s - 1e-4 * w for w, s in zip(ws, ss, strict=True)] for ws, ss in zip(weights, steps, strict=True)]
    return SpanClassifier(bias, tuple(map(tuple, weights)))


def count_votes(spans: DataFrame) -> dict[tuple[str, tuple[int, ...]], int]:
    """How often each kind has each vote pattern, from an array column ``spans``.

    There are at most 3 to the power of the labelers' number patterns per kind.
    """
    each = spans.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.votes").count()
    return {(r["kind"], tuple(r["votes"])): r["count"] for r in each.collect()}


def find_private(documents: DataFrame) -> DataFrame:
    """``doc_id, spans`` with the kind, start and end of personal data and credentials, one row per document.

    Labelers and classifier learn from all of ``documents``. Positions count
    characters from 0, the end exclusive; spans are sorted by kind in the order
    of ``PATTERNS`` and by start. Null and empty texts have none; repeated rows
    are treated alike; an empty table gives no rows.
    """
    found = materialize(documents.select("doc_id", candidates(F.col("text")).alias("spans")))
    model = fit_classifier(count_votes(found))
    return found.select("doc_id", F.filter("spans", model.accepts).alias("spans"))


def mask(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def masked(part: Column, offset: Column, some: Column) -> Column:
        """``at, parts`` after these spans, of which ``part`` holds the text from ``offset`` on."""
        step = lambda state, s: F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(s["start"] >= state["at"], F.concat(state["parts"], F.array(
                F.substring(part, state["at"] - offset + 1, s["start"] - state["at"]),
                F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))))).otherwise(state["parts"]).alias("parts"))
        return F.aggregate(some, F.struct(offset.alias("at"), F.array().cast("array<string>").alias("parts")), step)

    def piece(state: Column, some: Column) -> Column:
        # Finding a position reads the text up to it, so each piece of spans gets its own part of the text.
        part = F.substring(text, state["at"] + 1, F.greatest(F.array_max(some["end"]) - state["at"], F.lit(0)))
        done = once(part, lambda p: masked(p, state["at"], some))
        return once(done, lambda d: F.struct(
            d["at"].alias("at"), F.concat(state["parts"], F.array(F.array_join(d["parts"], ""))).alias("parts")))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    whole = F.aggregate(_pieces(ordered), begin, piece, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def mask_private(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data and credentials masked in ``text``; all rows and columns are kept."""
    model = fit_classifier(count_votes(documents.select(candidates(F.col("text")).alias("spans"))))
    return documents.withColumn("text", mask(F.col("text"), F.filter(candidates(F.col("text")), model.accepts)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document of ``folder``, with counts and a digest of those with an exact format."""
    found = find_private(read_corpus(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS) & (s["votes"][0] == 1))
    n = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.withColumn("base", base).select(
        "doc_id", *map(n, BASE_KINDS), F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"))

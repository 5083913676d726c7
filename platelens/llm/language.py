"""Which language a text is in: first its family, then one of the family's languages.

Each decision between two families, or between two related languages, is a
linear support vector machine over the shares of short byte sequences in the
text. As these are linear, a text's score is the average weight of its
sequences, so whole texts of any length are scored piece by piece.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from platelens.functions.joins import deal_groups, materialize, small_table
from platelens.llm.tables import read_corpus

# Families of languages that are easily confused with each other. Any other language is a family of its own.
FAMILIES = {
    "Germanic": ["af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv"],
    "Romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "Slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
}
UNKNOWN = "und"
# Texts per language that the machines are fitted on, about; they are chosen by the hash of their id.
TRAINING_TEXTS = 1_500
# Numbers that byte sequences are hashed to.
FEATURES = 1 << 11
# Bytes that are scored at once.
PIECE = 1 << 20
# The shares are small, and machines are fitted best on numbers around 1.
STRETCH = 100.0
# Weight of the squared weights against the error, and the part of the first slope at which a fit has settled.
RIDGE, TOLERANCE = 1e-3, 1e-3


def sequences(text: np.ndarray) -> np.ndarray:
    """For every byte of a text (uint8): the hash of it with the two before it, and with the one before it."""
    x = text.astype(np.uint32)
    before, second = np.zeros_like(x), np.zeros_like(x)
    before[1:], second[2:] = x[:-1], x[:-2]
    two = x * np.uint32(0x9E3779B1) + before * np.uint32(0x85EBCA77)
    both = np.stack([two, two + second * np.uint32(0xC2B2AE3D) + np.uint32(1)])
    return (both ^ (both >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - FEATURES.bit_length() + 1)


def letters_only(text: Column) -> Column:
    """A text's words in lower case, one blank around each; anything but letters parts words."""
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}]+", " "), F.lit(" "))


def has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8"), dtype=np.uint8)


@F.arrow_udf(ArrayType(FloatType()))
def sequence_shares(texts: pa.Array) -> pa.Array:
    """The share of every hashed sequence in a text."""
    out = []
    for text in texts.to_pylist():
        counts = sum(np.bincount(sequences(piece).ravel(), minlength=FEATURES) for piece in _pieces(_bytes(text)))
        out.append((counts * (STRETCH / counts.sum())).astype(np.float32))
    return pa.array(out, pa.list_(pa.float32()))


def _pieces(text: np.ndarray) -> list[np.ndarray]:
    return [text[i:i + PIECE] for i in range(0, len(text), PIECE)]


def fit_machine(x: np.ndarray, positive: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and intercept of a linear support vector machine with squared hinge loss, both sides weighing alike.

    Accelerated gradient steps run until the slope has all but vanished.
    """
    middle = x.mean(axis=0)
    x = np.column_stack([x - middle, np.ones(len(x), dtype=x.dtype)])
    y = np.where(positive, 1.0, -1.0).astype(x.dtype)
    share = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum()).astype(x.dtype)
    ridge = np.full(x.shape[1], RIDGE, dtype=x.dtype)
    ridge[-1] = 0
    direction = np.ones(x.shape[1], dtype=x.dtype)
    for _ in range(20):  # towards the steepest direction of the loss
        direction = x.T @ (share * (x @ (direction / np.linalg.norm(direction))))
    step = 1 / (RIDGE + 2.5 * np.linalg.norm(direction))

    w = ahead = np.zeros_like(ridge)
    first, pace = None, 1.0
    while True:
        short = np.maximum(1 - y * (x @ ahead), 0)
        slope = ridge * ahead - 2 * (x.T @ (share * y * short))
        size = np.linalg.norm(slope)
        first = first or size
        if size <= TOLERANCE * first:
            return ahead[:-1].astype(float), float(ahead[-1] - ahead[:-1] @ middle)
        new = ahead - step * slope
        if slope @ (new - w) > 0:  # running uphill: start the pace anew
            pace = 1.0
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        w, ahead, pace = new, new + (pace - 1) / faster * (new - w), faster


class LanguageModel:
    """Pairwise machines between families and within each family.

    ``machines`` maps two classes to the weights and the intercept of the machine
    whose positive side is the second one.
    """

    def __init__(self, families: dict[str, list[str]], machines: dict[tuple[str, str], tuple[np.ndarray, float]]):
        self.families, self.machines = families, machines

    def _decide(self, classes: list[str], margins: dict[tuple[str, str], np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
        """The class with most won duels per text (then the largest sum of margins) and how clear its closest duel was."""
        places = {c: i for i, c in enumerate(classes)}
        wins, total, least = np.zeros((3, size, len(classes)))
        least += np.inf
        for pair in combinations(classes, 2):
            for name, m in zip(pair, (-margins[pair], margins[pair]), strict=True):
                i = places[name]
                wins[:, i] += m > 0
                total[:, i] += m
                least[:, i] = np.minimum(least[:, i], m)
        best = np.lexsort((total, wins), axis=1)[:, -1]
        return best, 1 / (1 + np.exp(-2 * least[np.arange(size), best]))

    def predict(self, text: Column) -> Column:
        """``lang_pred`` and ``score`` (0 to 1) of a text as one struct; null without letters or without any learned language."""
        result = "struct<lang_pred:string,score:double>"
        if not self.families:
            return F.lit(None).cast(result)
        pairs = list(self.machines)
        weights = np.array([self.machines[p][0] for p in pairs], dtype=np.float32).reshape(len(pairs), FEATURES).T.copy()
        offsets = np.array([self.machines[p][1] for p in pairs], dtype=np.float64)
        families, decide = self.families, self._decide

        @F.arrow_udf(result)
        def predict(texts: pa.Array) -> pa.Array:
            size = len(texts)
            scores, missing = np.zeros((size, len(pairs))), texts.is_null()
            for row, text in enumerate(texts):
                if text.is_valid and pairs:
                    text = _bytes(text.as_py())
                    parts = [np.bincount(sequences(piece).ravel(), minlength=FEATURES) @ weights for piece in _pieces(text)]
                    scores[row] = np.sum(parts, axis=0) * (STRETCH / (2 * len(text)))
            margins = dict(zip(pairs, (scores + offsets).T, strict=True))
            names = list(families)
            family, sure = decide(names, margins, size)
            language = np.empty(size, dtype=object)
            for i, name in enumerate(names):
                at = np.flatnonzero(family == i)
                best, clear = decide(families[name], {p: m[at] for p, m in margins.items()}, len(at))
                language[at] = np.array(families[name], dtype=object)[best]
                sure[at] *= clear
            return pa.StructArray.from_arrays([pa.array(language, pa.string()), pa.array(sure)], ["lang_pred", "score"],
                                              mask=missing)

        return predict(F.when(has_letters(text), letters_only(text)))


def fit_languages(examples: DataFrame, families: Mapping[str, list[str]] = FAMILIES) -> LanguageModel:
    """Learn from ``lang`` and ``text``; texts without letters are left out, and so are null languages.

    Every machine is fitted in a task of its own, from a sample of bounded size.
    With a single language there is nothing to tell apart, and every text is in it.
    """
    family_of = {lang: name for name, langs in families.items() for lang in langs}
    learned = materialize(examples.where(F.col("lang").isNotNull() & has_letters(F.col("text")))
                          .select("lang", sequence_shares(letters_only(F.col("text"))).alias("shares")))
    groups: dict[str, list[str]] = {}
    for r in learned.select("lang").distinct().orderBy("lang").collect():
        groups.setdefault(f"family {family_of.get(r.lang, r.lang)}", []).append(r.lang)

    duels = [(pair, groups[pair[0]], groups[pair[1]]) for pair in combinations(groups, 2)]
    duels += [(pair, pair[:1], pair[1:]) for langs in groups.values() for pair in combinations(langs, 2)]
    if not duels:
        return LanguageModel(groups, {})
    sides = learned.sparkSession.createDataFrame(
        [(i, lang, positive) for i, (_, *both) in enumerate(duels) for positive, langs in enumerate(both) for lang in langs],
        "machine int, lang string, positive int")

    def fit(rows: pa.Table) -> pa.Table:
        x = rows["shares"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(rows), FEATURES)
        weights, intercept = fit_machine(x, rows["positive"].to_numpy() == 1)
        return pa.table({"machine": rows["machine"][:1], "weights": pa.array([weights]), "intercept": [intercept]})

    fitted = (deal_groups(learned.join(F.broadcast(sides), "lang"), ["machine"]).groupBy("machine")
              .applyInArrow(fit, "machine int, weights array<double>, intercept double"))
    machines = {duels[r.machine][0]: (np.array(r.weights), r.intercept) for r in fitted.collect()}
    return LanguageModel(groups, machines)


def sample_per_language(documents: DataFrame, texts: int = TRAINING_TEXTS) -> DataFrame:
    """About ``texts`` documents of every language, all of those with fewer, chosen by the hash of their id."""
    shares = documents.groupBy("lang").agg(F.count("*").alias("n")).select("lang", (F.lit(float(texts)) / F.col("n")).alias("part"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return documents.join(small_table(shares), "lang").where(place < F.col("part")).select("lang", "text")


def is_held_out(doc_id: Column) -> Column:
    """Every third document by a checksum of its id is never learned from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document in ``folder``, one row per document.

    Null texts and texts without a letter are in no language: ``und``, with score
    0. Repeated rows are judged alike. An empty table gives no rows.
    """
    documents = read_corpus(spark, folder, "documents").select("doc_id", "lang", "text")
    model = fit_languages(sample_per_language(documents.where(~is_held_out(F.col("doc_id")) & F.col("lang").isNotNull())))
    judged = documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), model.predict(F.col("text")).alias("p"))
    return judged.select("doc_id", "held_out", F.coalesce("p.lang_pred", F.lit(UNKNOWN)).alias("lang_pred"),
                         F.coalesce("p.score", F.lit(0.0)).alias("score"))

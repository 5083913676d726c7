"""Languages are told apart on texts that the model has not seen."""

import random

from pyspark.sql import functions as F

from platelens.llm.language import document_languages, fit_languages

# Made-up texts: common words of each language in random order.
WORDS = {
    "de": "der die und nicht ich wir haben über straße schön zwischen werden auch eine können",
    "en": "the and not they we have over street beautiful between become also which could would",
    "es": "el los y no nosotros tenemos sobre calle hermosa entre también una pueden señor años",
    "fr": "le les et ne nous avons sur rue belle entre aussi une peuvent été être très",
    "fi": "ja ei me olemme yli katu kaunis välissä myös yksi voivat hyvää päivää kiitos talo",
}


def texts(seed, n):
    rng = random.Random(seed)
    return [(lang, " ".join(rng.choices(words.split(), k=rng.choice([12, 40, 300])))) for lang, words in WORDS.items()
            for _ in range(n)]


def test_languages_and_odd_texts(spark):
    schema = "lang string, text string"
    model = fit_languages(spark.createDataFrame(texts(1, 40) + [(None, "x y"), ("en", None), ("de", "123 !")], schema))
    assert sorted(model.families.values()) == [["de", "en"], ["es", "fr"], ["fi"]]
    assert len(model.machines) == 5  # three between families and one within each of two
    new = spark.createDataFrame(texts(2, 20), schema).select("lang", model.predict(F.col("text")).alias("p")).collect()
    assert sum(r.p.lang_pred == r.lang for r in new) >= 98 and all(0 <= r.p.score <= 1 for r in new)
    odd = spark.createDataFrame([(None,), ("",), ("12 ?!",), ("THE STREET " * 200_000,), ("é",)], "text string")
    got = [r.p for r in odd.select(model.predict(F.col("text")).alias("p")).collect()]
    assert got[:3] == [None] * 3 and got[3].lang_pred == "en" and got[4].lang_pred in WORDS
    one = fit_languages(spark.createDataFrame([("fr", "une rue")], schema))
    assert one.predict(F.col("text")) is not None
    assert [r.p.lang_pred if r.p else None for r in odd.select(one.predict(F.col("text")).alias("p")).collect()][2:4] == [None, "fr"]
    none = fit_languages(spark.createDataFrame([], schema))
    assert {r.p for r in odd.select(none.predict(F.col("text")).alias("p")).collect()} == {None}


def test_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.01")
    judged = document_languages(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held_out = judged.join(docs, "doc_id").where("held_out and lang is not null and lang_pred <> 'und'").collect()
    assert judged.count() == docs.count() and len(held_out) > 200
    assert sum(r.lang == r.lang_pred for r in held_out) / len(held_out) > 0.95

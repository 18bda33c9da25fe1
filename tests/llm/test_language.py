import random

from pyspark.sql import functions as F

from shoplens.llm.language import LanguageModel, identify_languages, learn_languages

#: A few common words of each language.
WORDS = {
    "en": "the and with that have this from they which there would about when their into what".split(),
    "de": "der und nicht eine auch werden sich über durch können wird noch schon wurde zwischen".split(),
    "fr": "les des une dans pour avec être cette même leur après deux aussi où été".split(),
    "es": "los una para con más también hasta año desde donde porque muy está ellos sobre".split(),
}


def test_held_out_texts_are_recognised(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(WORDS[lang], k=25)), lang) for i in range(400) for lang in [rng.choice([*WORDS])]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(docs.where("doc_id >= 200"), learn_languages(docs.where("doc_id < 200"))).collect()
    truth = {i: lang for i, _, lang in rows}
    assert sum(row.lang_pred == truth[row.doc_id] for row in found) >= 0.98 * len(found) == 0.98 * 200
    assert all(0 <= row.score <= 1 for row in found)


def test_copies_of_a_text_leave_room_for_other_languages(spark):
    rng = random.Random(6)
    texts = [(" ".join(rng.choices(WORDS["en"], k=25)), "en") for _ in range(500)]
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 20))
    copied = spark.createDataFrame(texts, "text string, lang string").orderBy(chance).first()
    others = [(" ".join(rng.choices(WORDS[lang], k=25)), lang) for lang in ("de", "fr") for _ in range(60)]
    docs = spark.createDataFrame([tuple(copied)] * 2000 + texts[:50] + others, "text string, lang string")
    model = learn_languages(docs, training_documents=60)
    right = [model.predict(" ".join(rng.choices(WORDS[lang], k=25)))[0] == lang for lang in ("en", "de", "fr") * 20]
    assert sum(right) >= 0.9 * len(right)


def test_texts_without_letters_and_without_training_are_undetermined(spark):
    rows = [(1, None, "en"), (2, "12 !?", "en"), (2, "", None), (None, "the way", "en"), (4, "x", None), (5, "½ ²", "en"), (6, "Ⅷ", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 AS score")
    found = identify_languages(docs, learn_languages(docs)).collect()
    assert sorted(row.lang_pred for row in found) == ["en", "en", "und", "und", "und", "und", "und"]
    assert {row.lang_pred for row in identify_languages(docs, LanguageModel()).collect()} == {"und"}
    assert learn_languages(docs.limit(0)) == LanguageModel()

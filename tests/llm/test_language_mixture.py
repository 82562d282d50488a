"""Language identification: accuracy on held-out texts made of small word lists, and mixed texts."""

import random

from pairlens.llm.language_mixture import identify, mixture, train

WORDS = {"en": "the house and water with good people under this small light which they have seen".split(),
         "de": "das haus und wasser mit guten leuten unter diesem kleinen licht welches sie gesehen haben".split(),
         "fr": "la maison et eau avec les bonnes gens sous cette petite lumière qui nous avons vue".split()}


def _text(rng, lang, words):
    return " ".join(rng.choices(WORDS[lang], k=words))


def test_held_out_accuracy_and_mixtures(spark):
    rng = random.Random(11)
    rows = [(i, _text(rng, lang, rng.randint(5, 80)), lang) for i, lang in enumerate(rng.choices(list(WORDS), k=300))]
    odd = [(1000, None, "en"), (1001, "", "en"), (1002, "12 34 !?", "de"), (1003, "text", None), (None, "the water", None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows + odd], "doc_id bigint, text string, lang string, languages string")
    model = train(docs.filter("doc_id % 3 <> 1"))
    assert model.languages == ["de", "en", "fr"]
    found = {r.row.doc_id: r.result.languages for r in identify(docs, model).collect()}
    held_out = [r for r in rows if r[0] % 3 == 1]
    assert sum(found[i][0].lang == lang for i, _, lang in held_out) >= 0.98 * len(held_out)
    assert found[1000] == found[1001] == found[1002] == []
    both = dict(mixture(_text(rng, "en", 300) + " " + _text(rng, "fr", 100), model))
    assert set(both) == {"en", "fr"} and abs(both["en"] - 0.75) < 0.1
    assert mixture("the house " * 200_000, model)[0][0] == "en"


def test_no_labels_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "the house", None)], "doc_id bigint, text string, lang string")
    model = train(docs)
    assert identify(docs, model).first().result.languages == []
    assert identify(docs.limit(0), model).count() == 0

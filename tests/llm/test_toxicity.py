import random

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.rows import fold
from ledgerline.llm.toxicity import ToxicityModel, fit, fit_on_labels, score

CLEAN = "the river runs through green valleys while people walk along quiet roads and talk about weather harvest music idle lines stone".split()
TOXIC = ["blorkface", "snarfling", "grumwit"]  # invented insults


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        words = rng.choices(CLEAN, k=30)
        if i % 5 == 0:
            words[rng.randrange(30)] = rng.choice(TOXIC)
            words[rng.randrange(30)] = rng.choice(TOXIC)
        rows.append((" ".join(words), int(i % 5 == 0)))
    rows += [(None, 1), ("a text", None)]
    return fit(spark.createDataFrame(rows, "text string, toxic int"))


def test_disguised_insults_are_found_and_clean_texts_left(spark, model):
    around = "people walk along {} and {} quiet roads"
    toxic = [around.format(a, b) for a, b in [
        ("blorkface", "grumwit"), ("bl0rkf4ce!", "GRUMWIT"), ("snaaaarfling", "gruuumwit"), ("s n a r f l i n g", "g.r.u.m.w.i.t"), ("$n4rfling,", "grumw1t."),
    ]]
    clean = ["", None, "the river runs", "people walk 12 roads, mail4 3x a b c d", "x" * 100_000, "a " * 50_000, "!!! $$$ 0 1 2 3 4 5", "the river runs"]
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(toxic + clean)], "id int, text string, Score string")
    found = {r.id: r.score for r in score(rows, model).collect()}
    assert [found[i] >= 0.5 for i in range(len(found))] == [True] * len(toxic) + [False] * len(clean)


def test_insults_in_longer_spaced_runs_and_other_alphabets(spark, model):
    # invented insults, disguised
    spaced = " ".join
    toxic = [
        "you are " + spaced("agrumwit") + " and a " + spaced("blorkface"), spaced("peoplewalkalongroadsgrumwitandtalkaboutweathersnarflingblorkface"),
        "people " + "grum" + "w" * 40 + "it and blork" + "f" * 50 + "ace",
    ]
    assert [model.score(t) >= 0.5 for t in toxic] == [True] * 3
    assert model.score(spaced("peoplewalkalongquietroadsandtalkaboutweatherharvestmusic")) < 0.5
    rows = [(f"река течет {'дурбулят хмырляк' if i % 5 == 0 else 'тихо вдаль'} среди полей {i}", int(i % 5 == 0)) for i in range(200)]
    cyrillic = fit(spark.createDataFrame(rows, "text string, toxic int"))
    assert cyrillic.score("река " + spaced("дурбулят") + " течет " + spaced("хмырляк")) >= 0.5 > cyrillic.score("река " + spaced("течет") + " вдаль")


def test_long_clean_texts_of_varied_words_stay_clean(model):
    weak = ToxicityModel(model.letters, {"road": 0.5}, -4.0)
    ends = [a + b for a in "abcdefghijklm" for b in "nopqrstuvwxyz"]
    assert weak.score(" ".join(f"road{e} {e}river" for e in ends)) < 0.5
    assert model.score(" ".join(f"{w}{e}" for e in ends for w in CLEAN)) < 0.5


def test_no_examples(spark):
    none = fit(spark.createDataFrame([], "text string, toxic int"))
    assert none.score("any text") < 0.5


def test_every_labelled_text_is_learnt_from(spark):
    # 40 invented insults, each in 30 texts of 25,000
    rare = [f"zorb{a}{b}at" for a in "bdfgklmn" for b in "aeiou"]
    toxic = [(f"river roads {w} {i}", 1) for w in rare for i in range(30)]
    clean = [(f"river talk {i}", 0) for i in range(25_000 - len(toxic))]
    docs = spark.createDataFrame(toxic + clean, "text string, toxic int")
    labels = docs.select(F.monotonically_increasing_id().alias("doc_id"), "*")
    taught = labels.filter(fold("doc_id", 5) != 0).count()
    for model, texts in ((fit(docs), 25_000), (fit_on_labels(labels, labels.drop("text")), taught)):
        assert model.letters.words["river"] == texts
        assert all(model.score(f"river roads {w}") >= 0.5 for w in rare) and model.score("river talk") < 0.1

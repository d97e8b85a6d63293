import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowsentry.llm.language import fit_language_model, identify_language
from flowsentry.llm.quality import fit_quality_model, score_quality
from flowsentry.llm.toxicity import _word_starts, fit_toxicity_model, shared_counts, toxicity

# Made-up languages and insults for the tests.
WORDS = {"aa": "lamo tari seno kuva rilo mena".split(), "bb": "grunz schta zwolk pfrand krolz".split()}
INSULTS = "snarfle blorgh".split()


def text(lang, rng, extra=()):
    words = rng.choices(WORDS[lang], k=40)
    for word in extra:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def test_language_is_recognised_on_held_out_rows(spark):
    rng = random.Random(1)
    rows = [(i, text(lang, rng), lang) for i in range(80) for lang in ("aa", "bb")]
    df = spark.createDataFrame([(i, *r[1:]) for i, r in enumerate(rows)], "id long, text string, lang string")
    model = fit_language_model(df.where("id < 100"), "id", "text", "lang")
    right = identify_language(df.where("id >= 100"), model, "text").where("lang = lang_pred and lang_score between 0.5 and 1").count()
    assert right == 60


def test_language_of_odd_rows(spark):
    df = spark.createDataFrame([(1, None, "aa", 5), (2, "", "aa", 5), (3, "12 !? 34", None, 5), (4, "lamo tari " * 20000, "aa", 5), (4, "lamo tari " * 20000, "aa", 5)], "id long, text string, lang string, lang_pred int")
    model = fit_language_model(df, "id", "text", "lang")
    found = {(r.id, r.lang_pred, r.lang_score) for r in identify_language(df, model, "text").collect()}
    assert {x for x in found if x[0] < 4} == {(i, "und", 0.0) for i in (1, 2, 3)}
    assert {x[1] for x in found if x[0] == 4} == {"aa"}
    nothing = df.limit(0)
    assert identify_language(nothing, fit_language_model(nothing, "id", "text", "lang"), "text").count() == 0


def test_quality_follows_the_text_and_then_the_site(spark):
    rng = random.Random(2)
    good, bad = (lambda: text("aa", rng)), (lambda: text("aa", rng).replace(" ", "### "))
    rows = [(i, good() if i % 2 else bad(), i % 2, "mixed", "x") for i in range(120)]
    rows += [(200 + i, bad(), None, "spam", "x") for i in range(60)] + [(300 + i, good(), None, "news", "x") for i in range(60)]
    # The same doubtful text on a bad and on a good site.
    doubtful = good()[:100] + bad()[:100]
    rows += [(400, doubtful, None, "spam", "x"), (401, doubtful, None, "news", "x"), (402, None, None, None, None), (403, "", None, None, None)]
    df = spark.createDataFrame(rows, "id long, text string, good int, site string, host string")
    scored = score_quality(df, fit_quality_model(df, "id", "text", "good"), "text", F.col("site"), F.col("host"))
    found = {r.id: r for r in scored.collect()}
    assert len(found) == len(rows)
    assert all((found[i].quality >= 0.5) == bool(i % 2) for i in range(120))
    assert found[400].quality < found[401].quality
    assert found[402].quality == found[403].quality == 0.0
    assert found[401].host == "x"


def test_quality_without_rows_or_labels(spark):
    df = spark.createDataFrame([(1, "lamo", None, "a")], "id long, text string, good int, site string")
    model = fit_quality_model(df, "id", "text", "good")
    assert score_quality(df, model, "text", F.col("site"), F.col("site")).first().quality == pytest.approx(0.5)
    assert score_quality(df.limit(0), model, "text", F.col("site"), F.col("site")).count() == 0


def test_toxicity_is_recognised_on_held_out_rows(spark):
    rng = random.Random(3)
    rows = [(i, text("aa", rng, INSULTS if i % 3 == 0 else ()), int(i % 3 == 0)) for i in range(300)]
    df = spark.createDataFrame([*rows, (998, None, 0), (999, "", 0), (1000, "snarflest " * 3 + text("aa", rng), None)], "id long, text string, toxic int")
    model = fit_toxicity_model(df.where("id < 200"), "id", "text", "toxic", df)
    scores = {r.id: r.score for r in df.select("id", toxicity(df, model, "text").alias("score")).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 == 0) for i in range(200, 300))
    assert scores[998] == scores[999] < 0.5
    # An unseen form of a known word.
    assert scores[1000] >= 0.5


def test_shared_counts_hold_every_expression_of_the_corpus(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=30)) for _ in range(200)]
    df = spark.createDataFrame([(t,) for t in [*texts, None, ""]], "text string").repartition(5)
    # A word and each of its starts is an expression; a whole word differs from an equal start.
    starts = Counter(x for t in texts for x in {w[:n] for w in (v + "." for v in t.split()) for n in range(1, len(w) + 1)})
    found = {r.expression: r.texts for r in shared_counts(df, "text").collect()}
    assert found.pop(-1) == 200
    assert sorted(found.values()) == sorted(starts.values())


def test_a_rare_toxic_word_raises_the_score(spark):
    rng = random.Random(4)
    # Made-up insults; the last one occurs in four toxic texts only.
    rows = [(i, text("aa", rng, ["snarfle"] if i % 3 == 0 else ()) + (" quibzod" if i in (3, 6, 9, 15) else ""), int(i % 3 == 0)) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, text string, toxic int")
    model = fit_toxicity_model(df, "id", "text", "toxic", df)
    assert model.score("lamo tari seno quibzod") > model.score("lamo tari seno kuva")


def test_words_are_told_apart_to_their_end():
    def whole(word):
        codes, final = _word_starts(word)
        return codes[final].tolist()

    assert whole("переводчик") != whole("перевозка")
    assert whole("a" * 5000 + "b") != whole("a" * 5000 + "c")
    assert whole("one two, One") == whole("one") + whole("two") + whole("one")
    assert whole("") == whole(" 12 ") == []
    # Starts are shared by the forms of a word.
    assert set(_word_starts("assigning")[0][:6]) <= set(_word_starts("assign")[0])


def test_toxicity_without_rows(spark):
    df = spark.createDataFrame([], "id long, text string, toxic int")
    assert df.select(toxicity(df, fit_toxicity_model(df, "id", "text", "toxic", df), "text")).count() == 0


def mean(x):
    return sum(x) / len(x)


def site_expectations(rows):
    """Two-level shrinkage in plain Python: (host, path, evidence) to what to expect of each row."""
    def grouped(keys):
        groups = {}
        for key, row in zip(keys, rows, strict=True):
            groups.setdefault(key, []).append(row[2])
        return groups

    paths, hosts, everything = grouped([r[:2] for r in rows]), grouped([r[0] for r in rows]), [r[2] for r in rows]
    noise = sum((x - mean(g)) ** 2 for g in paths.values() for x in g) / max(len(rows) - len(paths), 1)

    def strength(groups, parent, parents):
        between = sum(len(g) * (mean(g) - mean(parent(k))) ** 2 for k, g in groups.items())
        spread = sum(len(g) - len(g) ** 2 / len(parent(k)) for k, g in groups.items())
        variance = (between - (len(groups) - parents) * noise) / spread if spread else 0
        return min(noise / variance, 1e6) if variance > 0 else 1e6

    k_path, k_host = strength(paths, lambda k: hosts[k[0]], len(hosts)), strength(hosts, lambda _: everything, 1)
    found = []
    for host, path, x in rows:
        above = (sum(hosts[host]) - x + k_host * mean(everything)) / (len(hosts[host]) - 1 + k_host)
        found.append((sum(paths[host, path]) - x + k_path * above) / (len(paths[host, path]) - 1 + k_path))
    return found


def test_sparse_sites_stay_near_the_overall_mean(spark):
    class Evidence:
        """A stand-in classifier: the text is the probability."""

        labels = [0, 1]

        def probabilities(self, text):
            return [1 - float(text), float(text)]

    rng = random.Random(6)
    rows = [(f"h{h}", f"p{p}", round(min(max(rng.gauss(0.3 + 0.05 * (h % 9), 0.15), 0.01), 0.99), 4)) for h in range(40) for p in range(3) for _ in range(rng.choice([1, 3, 20]))]
    rows += [("lonely", "p", 0.95)]
    df = spark.createDataFrame([(i, *r[:2], str(r[2])) for i, r in enumerate(rows)], "good long, host string, path string, text string")
    found = {r.good: r for r in score_quality(df, Evidence(), "text", F.col("host"), F.col("path")).collect()}
    for i, want in enumerate(site_expectations(rows)):
        assert abs(found[i].site_quality - want) < 1e-9
    overall = sum(r[2] for r in rows) / len(rows)
    assert abs(found[len(rows) - 1].site_quality - overall) < 0.02

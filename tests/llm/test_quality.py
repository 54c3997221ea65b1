"""Quality rules: exact measures, the binomial bound and what cutoffs do.  Labels are made up."""

from math import comb

from pyspark.sql import functions as F

from sluice.llm.quality import chance_of_at_most, measure, quality_verdicts


def test_measures(spark):
    rows = [(1, "a b c a b c\n\nx\nx\n x"), (2, None), (3, ""), (4, "#a $ b|\n#a $ b|\n \n "), (5, "a a a a")]
    df = spark.createDataFrame([(*r, None, "x") for r in rows], "doc_id long, text string, lang string, words string")
    names = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    got = {r.doc: tuple(r[x] for x in names) for r in measure(df).collect()}
    assert got == {1: (9, 9, 0, 1, 6), 2: (0,) * 5, 3: (0,) * 5, 4: (6, 10, 6, 1, 6), 5: (4, 4, 0, 0, 4)}


def test_exact_binomial_tail(spark):
    cases = [(0, 100), (3, 200), (10, 1000), (50, 100)]
    df = spark.createDataFrame(cases, "k long, n long")
    got = [r[0] for r in df.select(chance_of_at_most(F.col("k"), F.col("n"), 0.02)).collect()]
    exact = [sum(comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(k + 1)) if k <= n * 0.02 else 1 for k, n in cases]
    assert all(abs(a - b) < 1e-9 for a, b in zip(got, exact))


def test_rules_need_enough_labels_and_spare_good_documents(spark):
    good, bad = " ".join(f"w{i}" for i in range(80)), " ".join(f"w{i}###" for i in range(80))
    docs = spark.range(1200).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 4 == 0, bad).otherwise(good).alias("text"),
        F.when(F.col("id") < 1100, "en").otherwise("rare").alias("lang"))
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    kept = {tuple(r) for r in quality_verdicts(docs, labels).select(
        (F.col("doc") % 4 == 0).alias("bad"), "stratum", "kept").distinct().collect()}
    assert kept == {(False, "en", True), (True, "en", False), (False, "rare", True), (True, "rare", True)}
    assert quality_verdicts(docs, labels.limit(0)).where("kept").count() == 1200
    assert quality_verdicts(docs.limit(0), labels).count() == 0

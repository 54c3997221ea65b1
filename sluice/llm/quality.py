"""Quality rules whose cutoffs keep the rate of wrongly rejected documents below a limit.

Each rule rejects documents that score a cutoff or more.  Cutoffs are chosen for every
stratum, such as a language, from labelled documents.  Going from the loosest cutoff to the
strictest, an exact binomial test asks whether labelled good documents would be rejected as
rarely as observed if the true rate were over the limit; the first cutoff for which that is
not unlikely ends the search.  The error chance is divided among all rules and strata, so
with the stated confidence every cutoff in use respects the limit.  Of the cutoffs that
pass, the one that separates bad from good documents best is used.

Everything is a DataFrame expression.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.tables import quoted, store

SPACES = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
RISK = 0.05
"""Highest share of good documents that the rules of a stratum may reject."""
CONFIDENCE = 0.95
RULES = {
    "symbols": ("n_symbols / n_words", (2, 1, 0.5, 0.4, 0.3, 0.2, 0.1)),
    "duplicate_lines": ("n_dup_lines / n_lines", (0.9, 0.7, 0.5, 0.3)),
    "repeated_words": ("n_repeat_words / n_words", (0.45, 0.4, 0.35, 0.3)),
}
"""Scores, and cutoffs from loose to strict."""


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """Counts over the whole text of every row: ``doc, stratum, n_words, word_chars, ...``.

    ``n_repeat_words`` counts words within three-word windows that occur twice or more in
    the text; windows are compared by 64-bit hashes.  Null and empty texts count nothing.
    """
    text, words, triples, ordered = F.col("text"), F.col("words"), F.col("triples"), F.col("ordered")
    return (
        docs.select(F.col(quoted(id_col)).alias("doc"), F.coalesce(F.col(quoted(stratum_col)), F.lit("")).alias("stratum"),
                    F.coalesce(F.col(quoted(text_col)), F.lit("")).alias("text"))
        .select("doc", "stratum", F.filter(F.split(text, SPACES), lambda w: w != "").alias("words"),
                F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
                F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
        .select("doc", "stratum", "words", "n_symbols", F.size("words").cast("long").alias("n_words"),
                F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                F.size("lines").cast("long").alias("n_lines"),
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                            lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))).alias("triples"))
        .withColumn("ordered", F.when(F.size(F.array_distinct(triples)) < F.size(triples), F.sort_array(
            F.transform(triples, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))))
        .withColumn("repeats", F.filter(ordered, lambda x, i: (x["hash"] == F.get(ordered, i - 1)["hash"])
                                        | (x["hash"] == F.get(ordered, i + 1)["hash"])))
        .withColumn("covered", F.flatten(F.transform("repeats", lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2))))
        .withColumn("n_repeat_words", F.coalesce(F.size(F.array_distinct("covered")), F.lit(0)).cast("long"))
        .drop("words", "triples", "ordered", "repeats", "covered")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                    | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))))


def chance_of_at_most(k: Column, n: Column, rate: float) -> Column:
    """The exact chance of ``k`` or fewer hits in ``n`` trials; 1 if ``k`` is above the expected number."""
    start = F.struct(F.lit(0.0).alias("total"), (n * log(1 - rate)).alias("term"))
    total = F.aggregate(F.sequence(F.lit(0).cast("long"), k), start, lambda s, i: F.struct(
        (s["total"] + F.exp(s["term"])).alias("total"),
        (s["term"] + F.log((n - i) / (i + 1)) + log(rate / (1 - rate))).alias("term")), lambda s: s["total"])
    return F.when(k <= n * rate, total).otherwise(1.0)


def cutoffs(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id", good_col: str = "quality",
            risk: float = RISK, confidence: float = CONFIDENCE) -> DataFrame:
    """``stratum, cutoffs``: a map from rule to cutoff, of the rules that may be used there.

    ``measured`` is a stored table, as filters on computed measures would repeat their work.
    ``labels`` says 1 for good and 0 for bad documents; other values are ignored, and of
    repeated labels the lowest counts.  A stratum with too few labels gets no cutoffs.
    """
    known = (labels.select(F.col(quoted(id_col)).alias("doc"), F.col(quoted(good_col)).alias("good"))
             .where("good in (0, 1)").groupBy("doc").agg(F.min("good").alias("good")))
    held = measured.where("not base_failed").join(known, "doc")
    good, bad = F.col("good") == 1, F.col("good") == 0
    counts = [F.struct(F.lit(name).alias("rule"), F.lit(float(cut)).alias("cutoff"),
                       F.count_if(good & (F.expr(score) >= cut)).alias("wrong"), F.count_if(bad & (F.expr(score) >= cut)).alias("caught"))
              for name, (score, cuts) in RULES.items() for cut in cuts]
    tried = store(held.groupBy("stratum").agg(F.count_if(good).alias("good"), F.count_if(bad).alias("bad"),
                                              F.array(*counts).alias("tried"))
                  .select("stratum", "good", "bad", F.inline("tried")), "cutoffs")
    tests = max(1, tried.select("stratum", "rule").distinct().count())
    proven = chance_of_at_most(F.col("wrong"), F.col("good"), risk / len(RULES)) <= (1 - confidence) / tests
    so_far = Window.partitionBy("stratum", "rule").orderBy(F.desc("cutoff"))
    gain = F.col("caught") / F.col("bad") - F.col("wrong") / F.col("good")
    return (tried.withColumn("proven", F.min(proven).over(so_far)).where("proven and caught > 0")
            .groupBy("stratum", "rule").agg(F.max(F.struct(gain.alias("gain"), "cutoff"))["cutoff"].alias("cutoff"))
            .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")))


def quality_verdicts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     stratum_col: str = "lang") -> DataFrame:
    """The measures of every row, and ``kept``: false if a fixed limit or a rule of its stratum rejects it.

    The fixed limits ask for ``MIN_WORDS`` words of which at most ``MAX_REPEATED_PERCENT``
    percent are repeated, so null and empty texts are rejected.
    """
    measured = store(measure(docs, id_col, text_col, stratum_col), "measures")
    broken = [F.coalesce(F.expr(score) >= F.col("cutoffs")[name], F.lit(False)) for name, (score, _) in RULES.items()]
    return (measured.join(cutoffs(measured, labels), "stratum", "left")
            .withColumn("kept", ~F.col("base_failed") & ~F.greatest(*broken)).drop("cutoffs"))

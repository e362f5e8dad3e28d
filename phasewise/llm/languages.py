"""Language of web pages from several kinds of evidence, combined by Bayes' rule.

The text speaks through the likelihood of its words in each language, learned
from labelled documents.  The language that the markup declares and the suffix
of the address are weaker witnesses: how often each value goes with each
language is counted over all pages, with the text's own judgement as a soft
label.  The prior of a page comes from the other pages of its host, drawn
towards its registered domain, and that towards all pages.  All of these are
grouped sums, so a host with very many pages is summed in parts.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phasewise.llm.frames import saved, table, with_text_result

WORD = re.compile(r"[^\W\d_]+")
HIDDEN = re.compile(r"(?is)<(script|style|noscript|template)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&\w+;")
SHARED_WORDS = 50_000
UNSEEN = 1e-7  # share of a word in a language that it was not seen in
#: A page's words repeat each other's evidence; the log-likelihood is divided by the root of their number, times this.
SHARPNESS = 4.0


def visible(html: str) -> str:
    return HIDDEN.sub(" ", html)


def word_model(labelled: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """How often each word occurs in each language, and the number of words per language.

    ``labelled`` has ``text`` and ``lang``.  The table has one row per ``word`` with ``n``, its
    occurrences in all languages, and ``found``, a map from language to occurrences.
    """
    def count(texts: list[str]) -> list[list[dict]]:
        return [[{"word": w, "n": n} for w, n in Counter(WORD.findall(t.lower())).items()] for t in texts]

    kind = T.ArrayType(T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.IntegerType())]))
    known = labelled.where("lang is not null and text is not null").select("lang", "text")
    words = with_text_result(known, "text", "words", kind, lambda: count, keep_text=False)
    counts = words.select("lang", F.explode("words").alias("w")).groupBy("lang", "w.word").agg(F.sum("w.n").alias("n"))
    table = saved(counts.groupBy("word").agg(F.sum("n").alias("n"), F.map_from_entries(
        F.collect_list(F.struct("lang", "n"))).alias("found")), "language-words")
    totals = table.select(F.explode("found").alias("lang", "n")).groupBy("lang").agg(F.sum("n").alias("n")).collect()
    return table, {r["lang"]: r["n"] for r in sorted(totals, key=lambda r: r["lang"])}


def text_evidence(pages: DataFrame, words: DataFrame, totals: dict[str, int]) -> DataFrame:
    """Replace ``html`` by ``likelihood``, one log-likelihood for each language of ``totals`` in its order.

    The most frequent words are looked up by the workers; the others, however rare, by a join.
    """
    languages = list(totals)
    frequent = {r["word"]: r["found"] for r in words.orderBy(F.desc("n"), "word").limit(SHARED_WORDS).collect()}
    shared = pages.sparkSession.sparkContext.broadcast(frequent)  # at most SHARED_WORDS words
    count = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.IntegerType())])
    kind = T.StructType([T.StructField("likelihood", T.ArrayType(T.DoubleType())), T.StructField("n", T.LongType()),
                         T.StructField("rare", T.ArrayType(count))])

    def make():
        weights = {w: np.log(np.array([found.get(g, 0) / totals[g] for g in languages]) + UNSEEN)
                   for w, found in shared.value.items()}

        def work(texts: list[str]) -> list[dict]:
            out = []
            for html in texts:
                seen = WORD.findall(visible(html).lower())
                known = [weights[w] for w in seen if w in weights]
                out.append({"likelihood": (np.sum(known, axis=0) if known else np.zeros(len(languages))).tolist(),
                            "n": len(known),
                            "rare": [{"word": w, "n": n} for w, n in Counter(w for w in seen if w not in weights).items()]})
            return out

        return work

    read = with_text_result(pages, "html", "e", kind, make, keep_text=False)
    read = saved(read.withColumn("row", F.monotonically_increasing_id()), "frequent-words")
    share = [F.coalesce(F.col("found")[g], F.lit(0)) / totals[g] for g in languages]
    rare = (read.select("row", F.explode("e.rare").alias("w")).select("row", "w.word", F.col("w.n").alias("times"))
            .join(words.select("word", "found"), "word").groupBy("row").agg(
                F.sum("times").alias("more"),
                F.array(*[F.sum(F.col("times") * F.log(p + UNSEEN)) for p in share]).alias("rarer")))
    total = F.when(F.col("more").isNull(), F.col("e.likelihood")).otherwise(
        F.zip_with("e.likelihood", "rarer", lambda a, b: a + b))
    scale = F.greatest(F.lit(1.0), F.sqrt(F.col("e.n") + F.coalesce("more", F.lit(0))) / SHARPNESS)
    return (read.join(rare, "row", "left").withColumn("scale", scale)
            .withColumn("likelihood", F.transform(total, lambda x: x / F.col("scale")))
            .drop("e", "row", "more", "rarer", "scale"))


def _softmax(scores: Column) -> Column:
    powers = F.transform(F.array(F.array_max(scores)), lambda top: F.transform(scores, lambda x: F.exp(x - top)))[0]
    return F.transform(F.array(powers), lambda p: F.transform(
        p, lambda x: x / F.aggregate(p, F.lit(0.0), lambda a, b: a + b)))[0]


def identify_languages(pages: DataFrame, labelled: DataFrame, host_weight: float = 5.0) -> DataFrame:
    """Language of each page: ``page_id``, ``lang``, ``confidence``, ``text_lang``, ``declared``, ``suffix``, ``host``.

    ``pages`` has ``page_id``, ``url`` and ``html``, any of them null; missing
    evidence counts for nothing.  ``labelled`` has ``text`` and ``lang``; without
    any labelled text the language is null.  Repeated pages are judged one by one.
    """
    words, totals = word_model(labelled)
    languages = F.lit(list(totals)) if totals else F.array().cast("array<string>")
    count = len(totals)
    host = F.lower(F.regexp_extract("url", r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1))
    read = pages.select("page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(declared, F.lit("")).alias("declared"), "html")
    read = (read.withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1))
            .withColumn("suffix", F.regexp_extract("host", r"\.([a-z]+)$", 1)))
    if not count:
        return read.select("page_id", F.lit(None).cast("string").alias("lang"), F.lit(0.0).alias("confidence"),
                           F.lit(None).cast("string").alias("text_lang"), "declared", "suffix", "host")
    judged = saved(text_evidence(read, words, totals).withColumn("belief", _softmax(F.col("likelihood"))), "language-evidence")

    def sums(key: str) -> DataFrame:
        return judged.groupBy(key).agg(F.array(*[F.sum(F.col("belief")[i]) for i in range(count)]).alias(f"{key}_sum"))

    everything = judged.agg(*[F.coalesce(F.sum(F.col("belief")[i]), F.lit(0.0)).alias(f"b{i}") for i in range(count)]).first()
    overall = np.array(everything) + 1.0
    share = F.lit((overall / overall.sum()).tolist())

    def smoothed(total: Column, towards: Column) -> Column:
        """Share of each language among the other pages of a group, drawn towards a wider group."""
        rest = F.zip_with(total, F.col("belief"), lambda t, b: F.greatest(t - b, F.lit(0.0)))
        size = F.aggregate(rest, F.lit(0.0), lambda a, b: a + b)
        return F.transform(F.array(size), lambda n: F.zip_with(rest, towards, lambda r, p: (r + host_weight * p) / (n + host_weight)))[0]

    def witness(total: Column, value: str) -> Column:
        """Log-probability of a declared value or suffix under each language, by all other pages; none if it is missing."""
        rest = F.zip_with(total, F.col("belief"), lambda t, b: F.greatest(t - b, F.lit(0.0)))
        others = F.zip_with(F.lit(overall.tolist()), F.col("belief"), lambda n, b: n - b)
        odds = F.zip_with(rest, others, lambda t, n: F.log((t + 0.5) / (n + 1.0)))
        return F.when(F.col(value) == "", F.array_repeat(F.lit(0.0), count)).otherwise(odds)

    joined = judged
    for key in ("host", "domain", "declared", "suffix"):
        joined = joined.join(sums(key), key, "left")
    prior = joined.withColumn("domain_prior", smoothed(F.col("domain_sum"), share)).withColumn(
        "prior", smoothed(F.col("host_sum"), F.col("domain_prior")))
    logs = F.zip_with("likelihood", "prior", lambda a, p: a + F.log(p))
    logs = F.zip_with(logs, witness(F.col("declared_sum"), "declared"), lambda a, b: a + b)
    logs = F.zip_with(logs, witness(F.col("suffix_sum"), "suffix"), lambda a, b: a + b)
    fused = prior.withColumn("posterior", _softmax(logs))
    best = lambda c: F.element_at(languages, F.array_position(c, F.array_max(c)).cast("int"))
    return fused.select("page_id", best("posterior").alias("lang"), F.array_max("posterior").alias("confidence"),
                        best("belief").alias("text_lang"), "declared", "suffix", "host")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page, with word statistics from the labelled documents."""
    return identify_languages(table(spark, folder, "pages"), table(spark, folder, "documents"))

"""Text quality rules judged per document and per host, in DataFrame functions only.

A document that fails the base rules goes.  So does one from a host whose
failure rate is too high, where the rate of a host with few documents is drawn
towards that of all hosts (an empirical beta prior).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.session import cut_lineage

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 30  # percent of the words
HOST_FAILURE_RATE = 0.5


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in runs of ``window`` words that the array holds twice or more."""
    def covered(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(r: Column) -> Column:
            again = F.filter(r, lambda e, k: F.get(r, k - 1)["h"].eqNullSafe(e["h"]) | F.get(r, k + 1)["h"].eqNullSafe(e["h"]))
            return F.sort_array(F.transform(again, lambda e: e["i"]))

        return bind(bind(ranked, places), lambda p: F.aggregate(
            F.transform(p, lambda at, k: F.least(F.lit(window), F.coalesce(F.get(p, k + 1) - at, F.lit(window)))),
            F.lit(0), lambda a, b: a + b))

    def count(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(1), F.size(w) - window + 1), lambda i: F.xxhash64(F.slice(w, i, window)))
        some = bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
        return F.when(F.size(w) < window, 0).otherwise(some)

    return bind(words, count)


def measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the word, symbol and repetition counts of each whole text, and ``base_failed``; null texts have no words."""
    t = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(t, f"[{SPACE}]+"), lambda w: w != "")
    lines = F.filter(F.split(t, "\n"), lambda line: F.rlike(line, F.lit(f"[^{SPACE}]")))
    counts = F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.translate(t, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length(t) - F.length(F.translate(t, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(words).cast("long").alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return documents.withColumn("_counts", counts).select("*", "_counts.*").drop("_counts").withColumn("base_failed", failed)


def host_rates(judged: DataFrame, host: str) -> DataFrame:
    """Failure rate of each host, shrunk towards the mean of all by a beta prior fitted to the hosts.

    The prior's strength follows from how much the rates of hosts differ
    (method of moments).  Rows without a host form a host of their own.
    """
    hosts = judged.groupBy(F.col(host).alias("_host")).agg(
        F.count("*").alias("n"), F.count_if("base_failed").alias("failed"))
    rate = F.col("failed") / F.col("n")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread")).first()
    mean, spread = prior["mean"] or 0.0, prior["spread"] or 0.0
    strength = max(1.0, mean * (1 - mean) / spread - 1) if spread > 0 else 100.0
    return hosts.withColumn("host_rate", (F.col("failed") + mean * strength) / (F.col("n") + strength))


def judge(documents: DataFrame, host: str = "source", text: str = "text", most: float = HOST_FAILURE_RATE) -> DataFrame:
    """doc_id with the measures, ``base_failed``, ``host_rate`` and ``kept`` for every document."""
    judged = cut_lineage(measures(documents.select("doc_id", host, text), text).drop(text))
    rates = host_rates(judged, host).select("_host", "host_rate")
    joined = judged.join(rates, F.col(host).eqNullSafe(F.col("_host")), "left").drop("_host", host)
    return joined.withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") <= most))


def judge_documents(spark, folder: str) -> DataFrame:
    """Judge every document by the quality rules and by those of its source."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet"))

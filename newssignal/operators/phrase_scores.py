"""Headline scores from a lexicon that also holds phrases, which override the words they cover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newssignal.functions.text import tokens
from newssignal.operators.joins import broadcast_if_small
from newssignal.operators.sentiment import normalise


def phrase_sentiment(articles: DataFrame, lexicon: DataFrame, phrases: DataFrame) -> DataFrame:
    """(title, sentiment, phrases) for each distinct title; ``phrases`` holds (phrase, valence).

    From the left, the longest phrase that begins at a token adds its valence and covers its
    tokens; other tokens add their own. Titles and phrases meet on pairs of neighbouring
    tokens, whatever the length and number of the phrases. Lexicon and phrases are joined
    once for all tokens, and a fold over each title's matches resolves overlaps, so nothing
    leaves the JVM. Phrases of fewer than two tokens never match. Of a phrase given twice,
    the smaller valence counts.
    """
    entries = phrases.select(F.split(F.lower("phrase"), " ").alias("entry"), F.col("valence").alias("entry_valence"))
    entries = entries.where((F.size("entry") > 1) & F.col("entry_valence").isNotNull()).groupBy("entry").agg(
        F.min("entry_valence").alias("entry_valence")
    )
    # all phrases with the same first two tokens, the longest first
    entry = F.struct((-F.size("entry")).alias("size"), "entry", "entry_valence")
    pairs = entries.groupBy(F.slice("entry", 1, 2).alias("pair")).agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    words = lexicon.select(F.array("token").alias("pair"), F.col("valence").alias("own"))

    titles = articles.select("title").distinct().select("title", tokens("title").alias("tokens"))
    spots = titles.select("title", "tokens", F.posexplode("tokens").alias("at", "token"))
    starting = spots.withColumn("pair", F.slice("tokens", F.col("at") + 1, 2)).join(broadcast_if_small(pairs), "pair", "left")
    fitting = F.filter("entries", lambda e: F.slice("tokens", F.col("at") + 1, -e["size"]) == e["entry"])
    matched = starting.select("title", "at", F.array("token").alias("pair"), F.get(fitting, F.lit(0)).alias("entry"))
    scored = matched.join(broadcast_if_small(words), "pair", "left").where(F.col("own").isNotNull() | F.col("entry").isNotNull())
    match = F.struct("at", (-F.col("entry.size")).alias("size"), F.col("entry.entry_valence").alias("valence"), "own")
    found = scored.groupBy("title").agg(F.sort_array(F.collect_list(match)).alias("matches"))

    start = F.struct(F.lit(0).alias("free"), F.lit(0.0).alias("total"), F.lit(0).cast("long").alias("taken"))

    def step(state, m):
        phrase = F.struct((m["at"] + m["size"]).alias("free"), (state["total"] + m["valence"]).alias("total"), (state["taken"] + 1).alias("taken"))
        word = F.struct(state["free"].alias("free"), (state["total"] + F.coalesce(m["own"], F.lit(0.0))).alias("total"), state["taken"].alias("taken"))
        return F.when(m["at"] < state["free"], state).when(m["size"].isNotNull(), phrase).otherwise(word)

    sums = found.select("title", F.aggregate("matches", start, step).alias("sum"))
    missing = F.col("title").isNull()
    return titles.select("title").join(sums, "title", "left").select(
        "title",
        F.when(~missing, normalise(F.coalesce("sum.total", F.lit(0.0))).cast("double")).alias("sentiment"),
        F.when(~missing, F.coalesce("sum.taken", F.lit(0).cast("long"))).alias("phrases"),
    )

"""Headline sentiment as relational jobs over distinct titles.

Scoring never runs per row in Python. Each distinct title is split into tokens with
``posexplode``; tokens are joined to the lexicon (broadcast after a size check) and
summed back per title. The base score is ``s / sqrt(s^2 + alpha)`` rounded to four
places; the rule-based score adds the context rules of the published rule-based
compound score (capitals, degree words, negation, contrast, punctuation) using
``lag`` over the token positions of a title.

Scores are 4-place decimals, so downstream sums are exact and cannot change sign
with partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newssignal.functions.numeric import SCORE_SUM_TYPE, SCORE_TYPE
from newssignal.functions.text import EDGE_PUNCT, TOKEN_SPLIT
from newssignal.operators.joins import broadcast_if_small

# Normalisation constant of the compound score: s / sqrt(s^2 + ALPHA).
ALPHA = 15.0
# Context-rule constants of the rule-based compound score.
CAPS_INCREMENT = 0.733       # all-capital word in a mixed-case title
DEGREE_INCREMENT = 0.293     # booster (+) or dampener (-)
DEGREE_DISTANCE_WEIGHTS = (1.0, 0.95, 0.9)  # modifier one, two, three tokens back
NEGATION_SCALAR = -0.74      # negator in the previous three tokens
BUT_BEFORE = 0.5             # valences before the first "but"
BUT_AFTER = 1.5              # valences after it
EXCLAMATION_INCREMENT = 0.292  # per "!", at most four
EXCLAMATION_MAX = 4
QUESTION_INCREMENT = 0.18    # per "?" when there are two or three
QUESTION_MAX_BONUS = 0.96    # when there are more than three


def normalise(s):
    """Map a valence sum to (-1, 1) and round to 4 places, halves away from zero."""
    return F.round(s / F.sqrt(s * s + F.lit(ALPHA)), 4).cast(SCORE_TYPE)


def base_scores(titles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(title, sentiment decimal(5,4)) for each distinct title of ``titles``.

    Null titles score null; titles without a lexicon token score 0.
    """
    return with_base_sentiment_by_title(titles.select("title").distinct(), lexicon)


def headline_base_sentiment(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Base score of every distinct headline in ``articles`` (all languages), as doubles."""
    scores = base_scores(articles, lexicon)
    return scores.select("title", F.col("sentiment").cast("double").alias("sentiment"))


def with_base_sentiment(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Attach the decimal ``sentiment`` of each row's title (null for a null title)."""
    scores = base_scores(articles.select("title"), lexicon)
    return articles.join(scores, "title", "left").select(*articles.columns, "sentiment")


def with_base_sentiment_by_title(rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Attach ``sentiment`` to rows that hold each title at most once (e.g. title_dedup output).

    The tokens are summed back over all of the row's columns; since the title is
    unique this is one group per row, and as the rows are already hash-partitioned
    by title after the dedup, the sum needs no shuffle and no join back.
    """
    lex = broadcast_if_small(lexicon.select(F.col("token").alias("_tok"), F.col("valence").alias("_val")))
    token = F.lower(F.regexp_replace("_raw", EDGE_PUNCT, ""))
    exploded = rows.select("*", F.explode_outer(F.split(F.col("title"), TOKEN_SPLIT)).alias("_raw"))
    tokens = exploded.withColumn("_tok", F.when(token != "", token)).drop("_raw")
    s = F.coalesce(F.sum("_val"), F.lit(0.0))
    return (
        tokens.join(lex, "_tok", "left")
        .groupBy(*rows.columns)
        .agg(F.when(F.col("title").isNotNull(), normalise(s)).alias("sentiment"))
    )


def sum_scores(c="sentiment"):
    """Exact sum of decimal scores; nulls add nothing and an all-null group gives 0."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0).cast(SCORE_SUM_TYPE))


def _is_caps(raw: Column) -> Column:
    return (raw == F.upper(raw)) & (raw != F.lower(raw))


def rule_scores(titles: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """(title, sentiment decimal(5,4)) of each distinct title with the context rules applied."""
    return with_rule_sentiment_by_title(titles.select("title").distinct(), lexicon, modifiers, "sentiment")


def with_rule_sentiment_by_title(rows: DataFrame, lexicon: DataFrame, modifiers: DataFrame, name: str) -> DataFrame:
    """Attach the rule-based score as ``name`` to rows that hold each title at most once (e.g. title_dedup output).

    Rows that are hash-partitioned by title, as after the dedup, are scored in place: no
    shuffle and no join back.

    Per token valence v (0 for a non-lexicon token or a modifier word):
    an all-capital word in a mixed-case title moves v by CAPS_INCREMENT away from
    zero; each booster/dampener one to three tokens back moves it by
    DEGREE_INCREMENT x distance weight; a negator in the three previous tokens
    multiplies it by NEGATION_SCALAR; tokens before the first "but" are scaled by
    BUT_BEFORE and after it by BUT_AFTER. The title's sum then gains emphasis
    from "!" and "?" marks, and is normalised like the base score.

    What concerns a whole title is found before its tokens become rows. Only tokens with a
    valence or a kind are then sorted, and one more for titles without any.
    """
    lex = broadcast_if_small(lexicon.select("token", "valence"))
    mods = broadcast_if_small(modifiers.select("token", "kind"))
    raws = F.filter(
        F.transform(F.split("title", TOKEN_SPLIT), lambda raw: F.regexp_replace(raw, EDGE_PUNCT, "")), lambda raw: raw != ""
    )
    carried = F.struct(*[c for c in rows.columns if c != "title"] or [F.lit(0).alias("_none")]).alias("row")
    split = rows.select("title", carried).withColumn("raws", raws).select(
        "title", "row", "raws",
        (F.exists("raws", _is_caps) & F.exists("raws", lambda raw: raw != F.upper(raw))).alias("mixed"),
        F.nullif(F.array_position(F.transform("raws", F.lower), "but"), F.lit(0)).alias("first_but"),
    )
    toks = (
        split.select("title", "row", "mixed", (F.col("first_but") - 1).alias("first_but"), F.posexplode_outer("raws").alias("pos", "raw"))
        .withColumn("token", F.lower("raw"))
        .join(lex, "token", "left")
        .join(mods, "token", "left")
        .where(F.col("valence").isNotNull() | F.col("kind").isNotNull() | (F.coalesce("pos", F.lit(0)) == 0))
        .select("title", "row", "mixed", "first_but", "pos", "valence", "kind", _is_caps(F.col("raw")).alias("is_caps"))
    )
    by_pos = Window.partitionBy("title").orderBy("pos")

    def kind_before(back: int) -> Column:
        """Kind of the token ``back`` places earlier; tokens without one have no row."""
        return F.max("kind").over(by_pos.rangeBetween(-back, -back))

    v = F.when(F.col("kind").isNull(), F.coalesce(F.col("valence"), F.lit(0.0))).otherwise(F.lit(0.0))
    sign = F.signum(v)
    v = v + F.when(F.col("is_caps") & F.col("mixed"), sign * CAPS_INCREMENT).otherwise(0.0)
    for back, weight in enumerate(DEGREE_DISTANCE_WEIGHTS, start=1):
        k = kind_before(back)
        step = F.when(k == "booster", DEGREE_INCREMENT * weight).when(k == "dampener", -DEGREE_INCREMENT * weight).otherwise(0.0)
        v = v + sign * step
    negated = F.lit(False)
    for back in range(1, 4):
        negated = negated | F.coalesce(kind_before(back) == "negator", F.lit(False))
    v = F.when(negated, v * NEGATION_SCALAR).otherwise(v)
    v = (
        F.when(F.col("first_but").isNull(), v)
        .when(F.col("pos") < F.col("first_but"), v * BUT_BEFORE)
        .when(F.col("pos") > F.col("first_but"), v * BUT_AFTER)
        .otherwise(v)
    )
    sums = (
        toks.withColumn("v", v)
        .groupBy("title")
        .agg(F.sum("v").alias("s"), F.first("row").alias("row"))
    )
    s = F.coalesce(F.col("s"), F.lit(0.0))
    bangs = F.least(F.length("title") - F.length(F.regexp_replace("title", "!", "")), F.lit(EXCLAMATION_MAX))
    quests = F.length("title") - F.length(F.regexp_replace("title", r"\?", ""))
    q_bonus = (
        F.when(quests > 3, F.lit(QUESTION_MAX_BONUS))
        .when(quests > 1, quests * QUESTION_INCREMENT)
        .otherwise(0.0)
    )
    emphasis = bangs * EXCLAMATION_INCREMENT + q_bonus
    s = F.when(s > 0, s + emphasis).when(s < 0, s - emphasis).otherwise(s)
    kept = [F.col("title") if c == "title" else F.col("row")[c].alias(c) for c in rows.columns]
    return sums.select(*kept, F.when(F.col("title").isNotNull(), normalise(s)).alias(name))


def headline_sentiment(articles: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Rule-based score of every distinct headline in ``articles``, as doubles."""
    scores = rule_scores(articles, lexicon, modifiers)
    return scores.select("title", F.col("sentiment").cast("double").alias("sentiment"))

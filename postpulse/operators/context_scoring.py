"""Sentiment scoring with the five context heuristics of the VADER method.

Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for Sentiment
Analysis of Social Media Text" (ICWSM 2014) adjust each word's lexicon
valence by its context.  Here each rule is a native array expression over the
words of the clean text (original case kept), so scoring stays a per-row
projection with no shuffle:

* capitals: an all-caps word in text that is not all caps gains ``caps`` in
  magnitude;
* degree words: a booster (dampener) among the three preceding words raises
  (lowers) the magnitude by ``degree``, damped by 1, 0.95 and 0.9 with
  distance;
* negation: a negator among the three preceding words multiplies the valence
  by ``negation``;
* contrast: valences before a contrast word are halved and those after it
  are multiplied by 1.5;
* punctuation: each ``!`` (up to four) adds ``exclaim`` to the larger of the
  positive and negative masses; repeated ``?`` adds up to 0.96.

Masses, shares and labels then follow the base scorer's rules.  The modifier
words come from a small table of (token, kind) rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.binding import once
from postpulse.functions.literals import literal_string_map
from postpulse.functions.sentiment import VALENCE_SCALE, EmbeddedLexicon, with_sentiment_label

MAX_MODIFIERS = 10_000


@dataclass(frozen=True)
class ContextRules:
    caps: float = 0.733
    degree: float = 0.293
    negation: float = -0.74
    contrast_before: float = 0.5
    contrast_after: float = 1.5
    exclaim: float = 0.292
    max_exclaims: int = 4
    question_step: float = 0.18
    question_cap: float = 0.96


def load_modifiers(modifiers: DataFrame, limit: int = MAX_MODIFIERS) -> Column:
    """A literal map token -> kind of checked size."""
    n = modifiers.count()
    if n > limit:
        raise ValueError(f"modifier table has {n} rows; at most {limit} can be embedded")
    return literal_string_map({r["token"]: r["kind"] for r in modifiers.select("token", "kind").collect()})


def with_context_scores(df: DataFrame, clean_col: str, lexicon: EmbeddedLexicon, kinds: Column,
                        rules: ContextRules = ContextRules()) -> DataFrame:
    """Add ``neg``, ``neu``, ``pos`` (context-adjusted shares) and ``sentiment``."""
    words = F.regexp_extract_all(F.col(clean_col), F.lit("[A-Za-z0-9]{2,}"), 0)
    staged = df.withColumn("_w", words)
    w = F.col("_w")
    n = F.size(w)
    upper_words = F.size(F.filter(w, lambda x: (x == F.upper(x)) & x.rlike("[A-Z]")))
    mixed = (upper_words > 0) & (upper_words < n)
    contrast_at = F.coalesce(
        F.array_min(F.filter(
            F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                        lambda i: F.when(kinds[F.lower(F.get(w, i - 1))] == "contrast", i)),
            lambda i: i.isNotNull())),
        F.lit(0),
    )

    def valences(scene: Column) -> Column:
        # What holds for the whole text is worked out before the walk over its words.
        w, mixed, contrast_at = scene["words"], scene["mixed"], scene["contrast_at"]

        def kind_at(i: Column) -> Column:
            return F.when(i >= 1, kinds[F.lower(F.get(w, i - 1))])

        def valence(i: Column) -> Column:
            word = F.get(w, i - 1)
            base = F.coalesce(lexicon.units(F.lower(word)), F.lit(0)).cast("double") / VALENCE_SCALE
            sign = F.signum(base)
            caps = F.when(mixed & (word == F.upper(word)) & word.rlike("[A-Z]"), sign * rules.caps).otherwise(0.0)
            degree = F.lit(0.0)
            for dist, damp in ((1, 1.0), (2, 0.95), (3, 0.9)):
                k = kind_at(i - dist)
                degree = degree + F.when(k == "booster", sign * rules.degree * damp).when(
                    k == "dampener", -sign * rules.degree * damp).otherwise(0.0)
            negated = (kind_at(i - 1) == "negator") | (kind_at(i - 2) == "negator") | (kind_at(i - 3) == "negator")
            v = base + caps + degree
            v = F.when(F.coalesce(negated, F.lit(False)), v * rules.negation).otherwise(v)
            v = (
                F.when((contrast_at > 0) & (i < contrast_at), v * rules.contrast_before)
                .when((contrast_at > 0) & (i > contrast_at), v * rules.contrast_after)
                .otherwise(v)
            )
            return F.when(base == 0, F.lit(0.0)).otherwise(v)

        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(w), F.lit(1))), lambda i: F.when(F.size(w) > 0, valence(i)))

    vals = once(F.struct(w.alias("words"), mixed.alias("mixed"), contrast_at.alias("contrast_at")), valences)
    staged = staged.withColumn("_v", F.filter(vals, lambda x: x.isNotNull()))
    v = F.col("_v")
    pos = F.aggregate(F.filter(v, lambda x: x > 0), F.lit(0.0), lambda a, x: a + x + 1)
    neg = F.aggregate(F.filter(v, lambda x: x < 0), F.lit(0.0), lambda a, x: a + 1 - x)
    neu = F.size(F.filter(v, lambda x: x == 0)).cast("double")
    bangs = F.least(F.regexp_count(F.col(clean_col), F.lit("!")), F.lit(rules.max_exclaims)) * rules.exclaim
    qs = F.regexp_count(F.col(clean_col), F.lit(r"\?"))
    quest = F.when(qs > 3, F.lit(rules.question_cap)).when(qs > 1, qs * rules.question_step).otherwise(0.0)
    emphasis = bangs + quest
    staged = staged.withColumn("_m", F.struct(pos.alias("p"), neg.alias("n"), neu.alias("u")))
    p_mass = F.when(F.col("_m.p") >= F.col("_m.n"), F.col("_m.p") + F.when(F.col("_m.p") > 0, emphasis).otherwise(0.0)).otherwise(F.col("_m.p"))
    n_mass = F.when(F.col("_m.n") > F.col("_m.p"), F.col("_m.n") + emphasis).otherwise(F.col("_m.n"))
    total = p_mass + n_mass + F.col("_m.u")

    def share(m: Column) -> Column:
        return F.when(total > 0, F.floor(m / total * 1000 + 0.5) / 1000).otherwise(F.lit(0.0))

    shares = staged.select(
        "*", share(n_mass).alias("neg"), share(F.col("_m.u")).alias("neu"), share(p_mass).alias("pos")
    ).drop("_w", "_v", "_m")
    return with_sentiment_label(shares, "neg", "neu", "pos")

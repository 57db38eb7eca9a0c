"""Lexicon scoring by joins, for lexicons too large to embed in a query plan.

Each distinct text is scored once, whoever repeats it.  The tokens found most
often in the texts, a fixed number of them, are looked up first and embedded with
their valences, zero for those that the lexicon lacks.  They settle most tokens
where they stand, and no frequent token is left to crowd a join key.  The other
tokens are counted per text and joined with the lexicon.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.sentiment import VALENCE_SCALE, base_masses, embed_lexicon, shares_from_masses, tokens
from postpulse.session import checkpoint_dir


@dataclass(frozen=True)
class StoredLexicon:
    """A table with ``token`` and ``valence``, one row a token; ``frequent`` tokens of the texts are embedded."""

    entries: DataFrame
    frequent: int = 20_000


def with_joined_shares(posts: DataFrame, lexicon: StoredLexicon, clean_col: str, out: str) -> DataFrame:
    """Add a struct of base ``neg``, ``neu`` and ``pos`` shares, equal to those of the embedded form."""
    checkpoint_dir(posts.sparkSession)
    key = F.md5(F.coalesce(clean_col, F.lit("")))
    texts = posts.select(key.alias("_text"), tokens(F.coalesce(clean_col, F.lit(""))).alias("_tokens")).dropDuplicates(["_text"]).checkpoint()
    entries = lexicon.entries.select("token", "valence").where(F.col("valence").isNotNull())
    counted = texts.select(F.explode("_tokens").alias("token")).groupBy("token").count()
    frequent = counted.orderBy(F.desc("count"), "token").limit(lexicon.frequent).join(entries, "token", "left")
    known = embed_lexicon(frequent.select("token", F.coalesce("valence", F.lit(0)).alias("valence")), limit=lexicon.frequent)
    settled = texts.select(
        "_text", base_masses(F.filter("_tokens", lambda t: known.units(t).isNotNull()), known).alias("_known"),
        F.filter("_tokens", lambda t: known.units(t).isNull()).alias("_rest"),
    )
    rest = settled.select("_text", F.explode("_rest").alias("token")).groupBy("_text", "token").agg(F.count(F.lit(1)).alias("times"))
    units = F.coalesce((F.col("valence") * VALENCE_SCALE).cast("bigint"), F.lit(0))

    def mass(applies: Column) -> Column:
        return F.sum(F.when(applies, (F.abs(units) + VALENCE_SCALE) * F.col("times")).otherwise(0))

    added = rest.join(entries, "token", "left").groupBy("_text").agg(
        mass(units < 0).alias("neg"), mass(units == 0).alias("neu"), mass(units > 0).alias("pos"))
    masses = F.struct(*[(F.col("_known")[c] + F.coalesce(c, F.lit(0))).alias(c) for c in ("neg", "neu", "pos")])
    shares = settled.join(added, "_text", "left").select("_text", shares_from_masses(masses).alias(out))
    return posts.withColumn("_text", key).join(shares, "_text").drop("_text")

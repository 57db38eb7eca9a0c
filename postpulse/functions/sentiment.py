"""Lexicon sentiment scoring and the three-way label rule, as Spark expressions.

Scoring is done per row with no shuffle: the lexicon (a small dimension
table whose size is checked before use) is embedded in the plan as a literal
array of hash buckets, each a small map.  A token is looked up by hashing it
with Spark's own ``hash`` into its bucket, so a lookup costs a handful of
comparisons whatever the lexicon size.  Lexicons beyond
``MAX_EMBEDDED_LEXICON`` rows are refused.

Base scorer
-----------
Tokens are the maximal runs of ``[a-z0-9]`` of length two or more in the
lower-cased clean text.  A token with valence ``v > 0`` adds ``v + 1`` to the
positive mass, one with ``v < 0`` adds ``1 - v`` to the negative mass, and any
other token adds 1 to the neutral mass.  Masses are exact decimal sums (held
as integer ten-thousandths), converted to doubles; each share is
``floor(mass / total * 1000 + 0.5) / 1000``.  With no tokens all shares are 0.

Label rule
----------
Repeatedly: NEGATIVE if ``neg > 0.6``; else POSITIVE if ``pos > 0.6``; else
NEUTRAL if ``neu > 0.95``; else add ``neu / 2`` to both ``neg`` and ``pos``
(in double arithmetic, ``neu`` unchanged) and check again.  When no label is
reached (``neu`` is 0, or the rounds run out) the label is NEUTRAL.  The
additions are repeated, not multiplied out, because the float rounding of the
repeated sums decides boundary cases.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.binding import once
from postpulse.functions.literals import literal_json

TOKEN_PATTERN = "[a-z0-9]{2,}"
VALENCE_SCALE = 10_000  # lexicon valences carry four decimal places
MAX_EMBEDDED_LEXICON = 200_000
BUCKET_LOAD = 4
LABEL_THRESHOLD = 0.6
NEUTRAL_THRESHOLD = 0.95
UNROLLED_ROUNDS = 6
MAX_ROUNDS = 256

NEGATIVE, NEUTRAL, POSITIVE = "NEGATIVE", "NEUTRAL", "POSITIVE"
LABELS = (NEGATIVE, NEUTRAL, POSITIVE)


def tokens(clean: Column) -> Column:
    """The scoring tokens of a clean text: maximal ``[a-z0-9]`` runs of two or more."""
    return F.regexp_extract_all(F.lower(clean), F.lit(TOKEN_PATTERN), 0)


@dataclass(frozen=True)
class EmbeddedLexicon:
    """A lexicon held in the plan as ``buckets`` hash buckets of token -> units."""

    table: Column
    buckets: int

    def units(self, token: Column) -> Column:
        """Valence of ``token`` in ten-thousandths, or null when it is not in the lexicon."""
        bucket = F.pmod(F.hash(token), F.lit(self.buckets))
        return F.element_at(self.table, bucket + 1)[token]


def embed_lexicon(lexicon: DataFrame, token_col: str = "token", valence_col: str = "valence",
                  limit: int = MAX_EMBEDDED_LEXICON) -> EmbeddedLexicon | None:
    """Embed a lexicon table in the plan, or return None when it is too large.

    Only entries a tokenizer can produce (``[a-z0-9]{2,}``) are kept; phrases
    and emoticons can never match a token.  The bucket of each entry is
    computed by Spark with the same ``hash`` used at lookup time.
    """
    usable = lexicon.where(F.col(token_col).rlike(f"^{TOKEN_PATTERN}$") & F.col(valence_col).isNotNull())
    n = usable.count()
    if n > limit:
        return None
    buckets = 1
    while buckets * BUCKET_LOAD < n:
        buckets *= 2
    rows = (
        usable.select(
            F.pmod(F.hash(F.col(token_col)), F.lit(buckets)).alias("b"),
            F.col(token_col).alias("t"),
            (F.col(valence_col) * VALENCE_SCALE).cast("bigint").alias("u"),
        ).collect()
    )
    table: list[dict[str, int]] = [{} for _ in range(buckets)]
    for r in rows:
        table[r["b"]][r["t"]] = r["u"]
    return EmbeddedLexicon(literal_json(table, "array<map<string,bigint>>"), buckets)


def base_masses(token_array: Column, lexicon: EmbeddedLexicon) -> Column:
    """Struct of ``neg``, ``neu``, ``pos`` masses in ten-thousandths, as exact longs."""
    units = F.transform(token_array, lambda t: F.coalesce(lexicon.units(t), F.lit(0).cast("bigint")))
    zero = F.lit(0).cast("bigint")

    def masses(units: Column) -> Column:
        pos = F.aggregate(F.filter(units, lambda u: u > 0), zero, lambda a, u: a + u + VALENCE_SCALE)
        neg = F.aggregate(F.filter(units, lambda u: u < 0), zero, lambda a, u: a + VALENCE_SCALE - u)
        neu = F.size(F.filter(units, lambda u: u == 0)).cast("bigint") * VALENCE_SCALE
        return F.struct(neg.alias("neg"), neu.alias("neu"), pos.alias("pos"))

    return once(units, masses)


def shares_from_masses(masses: Column) -> Column:
    """Struct of ``neg``, ``neu``, ``pos`` shares rounded half up to three decimals."""
    neg = masses["neg"].cast("double") / VALENCE_SCALE
    neu = masses["neu"].cast("double") / VALENCE_SCALE
    pos = masses["pos"].cast("double") / VALENCE_SCALE
    total = neg + neu + pos

    def share(m: Column) -> Column:
        return F.when(total > 0, F.floor(m / total * 1000 + 0.5) / 1000).otherwise(F.lit(0.0))

    return F.struct(share(neg).alias("neg"), share(neu).alias("neu"), share(pos).alias("pos"))


def base_shares(clean: Column, lexicon: EmbeddedLexicon) -> Column:
    """Struct of base lexicon shares for a clean text column."""
    return once(base_masses(tokens(clean), lexicon), shares_from_masses)


def _decide(neg: Column, pos: Column) -> Column:
    return F.when(neg > LABEL_THRESHOLD, F.lit(NEGATIVE)).when(pos > LABEL_THRESHOLD, F.lit(POSITIVE))


def _unrolled_label(neg: Column, neu: Column, pos: Column) -> Column:
    half = neu / 2
    first = _decide(neg, pos)
    # The neutral check can only succeed in the first round, since neu never
    # changes; afterwards a round only moves neg and pos.
    branches = F.when(first.isNotNull(), first).when(neu > NEUTRAL_THRESHOLD, F.lit(NEUTRAL))
    n, p = neg, pos
    for _ in range(UNROLLED_ROUNDS):
        n, p = n + half, p + half
        branches = branches.when(_decide(n, p).isNotNull(), _decide(n, p))
    return branches.when(neu <= 0, F.lit(NEUTRAL))


def _folded_label(neg: Column, neu: Column, pos: Column) -> Column:
    half = neu / 2
    n, p = neg, pos
    for _ in range(UNROLLED_ROUNDS):
        n, p = n + half, p + half
    state = F.struct(n.alias("n"), p.alias("p"), F.lit(None).cast("string").alias("label"))

    def step(acc: Column, _i: Column) -> Column:
        n2 = acc["n"] + half
        p2 = acc["p"] + half
        return F.when(acc["label"].isNotNull(), acc).otherwise(
            F.struct(n2.alias("n"), p2.alias("p"), _decide(n2, p2).alias("label"))
        )

    rounds = F.sequence(F.lit(1), F.lit(MAX_ROUNDS - UNROLLED_ROUNDS))
    return F.coalesce(F.aggregate(rounds, state, step)["label"], F.lit(NEUTRAL))


def sentiment_label(neg: Column, neu: Column, pos: Column) -> Column:
    """The label rule over three share columns (doubles); never null."""

    def label(shares: Column) -> Column:
        parts = shares["neg"], shares["neu"], shares["pos"]
        return F.coalesce(_unrolled_label(*parts), _folded_label(*parts))

    return once(F.struct(neg.alias("neg"), neu.alias("neu"), pos.alias("pos")), label)


def with_sentiment_label(df: DataFrame, neg: str, neu: str, pos: str, out: str = "sentiment") -> DataFrame:
    """Add the label rule's result as column ``out``."""
    return df.withColumn(out, sentiment_label(F.col(neg), F.col(neu), F.col(pos)))

"""A sentiment classifier trained on human consensus labels with Spark ML.

Features are a post's own: its three base lexicon shares, its lexicon
label, the emphasis marks of its clean text, and hashed token counts of its
clean text.  A multinomial logistic
regression is fitted on the consensus posts whose ``tweetid mod 5`` is not
0; the rest of the consensus posts are held out for evaluation.  Training
and prediction are distributed Spark ML stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.sentiment import LABELS, tokens

HELD_OUT_MOD = 5


def features_frame(scored: DataFrame) -> DataFrame:
    """Add ``words`` (scoring tokens of the clean text) and emphasis counts to scored posts."""
    return scored.select(
        "*",
        tokens(F.col("clean")).alias("words"),
        F.least(F.regexp_count("clean", F.lit("!")), F.lit(4)).cast("double").alias("exclaims"),
        F.least(F.regexp_count("clean", F.lit(r"\?")), F.lit(4)).cast("double").alias("questions"),
    )


def build_pipeline(num_features: int = 1 << 10) -> Pipeline:
    lexicon_label = StringIndexer(inputCol="sentiment", outputCol="lexicon_idx", stringOrderType="alphabetAsc",
                                  handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["lexicon_idx"], outputCols=["lexicon_vec"])
    hashed = HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features)
    assemble = VectorAssembler(
        inputCols=["tf", "neg", "neu", "pos", "exclaims", "questions", "lexicon_vec"], outputCol="features"
    )
    target = StringIndexer(inputCol="consensus", outputCol="label", stringOrderType="alphabetAsc")
    model = LogisticRegression(maxIter=40, regParam=0.1, elasticNetParam=0.0, family="multinomial")
    return Pipeline(stages=[lexicon_label, onehot, hashed, assemble, target, model])


def training_split(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    held = F.pmod(F.col("tweetid"), F.lit(HELD_OUT_MOD)) == 0
    return examples.where(~held), examples.where(held)


def fit_and_predict(scored: DataFrame, consensus: DataFrame, model_path: str | None = None) -> tuple[DataFrame, PipelineModel]:
    """Fit on consensus posts (not held out) and predict a label for every scored post."""
    # The features are materialised once: the optimiser passes over the
    # training rows many times and must not recompute cleaning and scoring.
    frame = features_frame(scored).checkpoint()
    labelled = frame.join(consensus.where(F.col("consensus").isNotNull()).select("tweetid", "consensus"), "tweetid")
    train, _ = training_split(labelled)
    model = build_pipeline().fit(train.checkpoint())
    if model_path:
        model.write().overwrite().save(model_path)
    classes = model.stages[4].labels
    scored_all = model.stages[5].transform(
        PipelineModel(stages=model.stages[:4]).transform(frame)
    )
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=classes)
    predicted = to_label.transform(scored_all).select(
        "tweetid", F.coalesce(F.col("predicted"), F.lit(LABELS[1])).alias("predicted")
    )
    return predicted, model

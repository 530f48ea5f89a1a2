"""Models that predict whether a new bill will become law and which committee it will be routed to."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    count_if,
    explode,
    flatten,
    isnotnull,
    lit,
    log,
    log1p,
    pmod,
    split,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from curul.functions.measures import last_row, null_to_zero
from curul.functions.parsing import parse_date
from curul.functions.text import empty_to_null, normalise_text, slugify
from curul.models.evaluation import TRAINING_ENDS, publish_with_quality
from curul.operators.joins import aggregate_by_key, with_match_flag
from curul.plans.bills.status import laws
from curul.sources.raw import RawData
from curul.sources.scratch import materialize

# Feature hashing keeps the size of the passage model independent of the vocabulary.
PASSAGE_FEATURES = 2**16
PASSAGE_PENALTY = 0.2
PASSAGE_ITERATIONS = 15
# Repeating a token reduces its effective regularisation. A bill's sponsor is more predictive than any of its words.
SPONSOR_REPEATS = 12
TITLE_REPEATS = 4
# Signer count thresholds. A bill gets one token for each threshold it reaches.
SUPPORT_LEVELS = (2, 3, 4, 6, 8, 11, 16)

# Mixture weight: the share of a bill's words assumed to come from its committee's topic rather than the background.
TOPICAL_SHARE = 0.2
# Candidate z-score thresholds for feature selection. A word is selected for a committee if its count is this many
# standard deviations above the expected count. The best threshold is chosen on one held-out fold of the training set.
DEVIATION_THRESHOLDS = (1, 2, 3, 4, 5)
VALIDATION_FOLDS = 4
# Word weights are scaled to integers so that their sums do not depend on summation order.
WEIGHT_SCALE = 1_000_000


def bill_passage_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    training_ends: str = TRAINING_ENDS,
) -> DataFrame:
    """Predict whether each bill after the training period will become law, using features known at presentation.

    The model is a logistic regression on the proponent, the parliamentary group, the number of signers and the words
    of the title and summary.
    """
    raw = RawData(spark, source)
    signatures = raw["firmante"].withColumnRenamed("proyecto_ley_id", "bill_id")
    signer_counts = signatures.groupBy("bill_id").agg(
        count_distinct("congresista").alias("signers")
    )
    tokens_df = (
        with_match_flag(
            _bills_with_training_flag(raw, training_ends),
            "bill_id",
            laws(raw),
            "became_law",
        )
        .join(signer_counts, "bill_id", "left")
        .select("bill_id", "training", "became_law", _passage_tokens().alias("tokens"))
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=PASSAGE_FEATURES
    )
    bills = materialize(hashing_tf.transform(tokens_df).drop("tokens"))
    train_df = bills.filter("training")
    test_df = bills.filter("not training")
    if train_df.isEmpty():
        scored = test_df.withColumn("probability", lit(0.5))
    else:
        regression = LogisticRegression(
            regParam=PASSAGE_PENALTY, maxIter=PASSAGE_ITERATIONS, standardization=False
        )
        model = regression.fit(
            train_df.withColumn("label", col("became_law").cast("double"))
        )
        scored = model.transform(test_df).withColumn(
            "probability", F.round(vector_to_array("probability")[1], 6)
        )
    predictions = scored.select("bill_id", "became_law", "probability")
    return publish_with_quality("bill_passage", predictions, passage_quality, target)


def passage_quality(scored: DataFrame) -> DataFrame:
    """Return one row with the number of ``bills`` and the ``area_under_roc``, using at most 10,001 probability bins."""
    bins = scored.groupBy(F.round("probability", 4).alias("bin")).agg(
        count_if("became_law").cast("double").alias("laws"),
        count_if(~col("became_law")).alias("others"),
    )
    negatives_below = F.sum("others").over(Window.orderBy("bin")) - col("others") / 2
    return bins.withColumn("wins", col("laws") * negatives_below).agg(
        null_to_zero(F.sum(col("laws") + col("others"))).cast("bigint").alias("bills"),
        try_divide(F.sum("wins"), F.sum("laws") * F.sum("others")).alias(
            "area_under_roc"
        ),
    )


def committee_routing_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    training_ends: str = TRAINING_ENDS,
) -> DataFrame:
    """Predict a committee for each bill after the training period from the words of its title and summary.

    The model is naive Bayes with Jelinek-Mercer smoothing. It is stored as a table of word weights and applied with a
    join, so neither the vocabulary nor the set of committees has to fit in one process.
    """
    # Append an empty string to every bill as a sentinel token whose weight is the committee's prior.
    words = array_append(_words(concat_ws(" ", "titulo", "sumilla")), "")
    bills = materialize(
        _bills_with_training_flag(RawData(spark, source), training_ends).select(
            "bill_id",
            "training",
            empty_to_null(slugify("ultima_comision")).alias("actual"),
            words.alias("words"),
        )
    )
    train_df = bills.filter("training").dropna()
    test_df = bills.filter("not training")
    predictions = _predict_committees(
        train_df, test_df, [_select_threshold(train_df)]
    ).select("bill_id", "predicted")
    routed = test_df.select("bill_id", "actual").join(predictions, "bill_id", "left")
    return publish_with_quality("committee_routing", routed, routing_quality, target)


def routing_quality(routed: DataFrame) -> DataFrame:
    """Return one row with the number of ``labelled_bills`` and the ``accuracy`` on them."""
    correct_count = count_if(col("predicted") == col("actual"))
    label_count = F.count("actual")
    return routed.agg(
        label_count.alias("labelled_bills"),
        try_divide(correct_count, label_count).alias("accuracy"),
    )


def _bills_with_training_flag(raw: RawData, training_ends: str) -> DataFrame:
    is_training = parse_date("presentacion_fecha") < lit(training_ends).cast("date")
    bills = raw["proyecto_ley"].withColumnRenamed("id", "bill_id")
    return bills.withColumn("training", is_training).filter(isnotnull("training"))


def _words(text: Column) -> Column:
    return array_remove(
        array_distinct(split(normalise_text(coalesce(text, lit(""))), r"\W+")), ""
    )


def _passage_tokens() -> Column:
    sponsor_tokens = array(
        *(
            concat(lit(f"{name}:"), slugify(name))
            for name in ("proponente", "grupo_parlamentario")
        ),
        *(
            when(col("signers") >= level, f"signers:{level}")
            for level in SUPPORT_LEVELS
        ),
    )
    return concat(
        flatten(array_repeat(array_compact(sponsor_tokens), SPONSOR_REPEATS)),
        flatten(array_repeat(_words(col("titulo")), TITLE_REPEATS)),
        _words(col("sumilla")),
    )


def _select_threshold(train_df: DataFrame) -> int:
    """Return the threshold with the most correct predictions on a held-out fold of the training set."""
    is_holdout = pmod(xxhash64("bill_id"), lit(VALIDATION_FOLDS)) == 0
    predictions = _predict_committees(
        train_df.filter(~is_holdout), train_df.filter(is_holdout), DEVIATION_THRESHOLDS
    )
    scores = predictions.groupBy("threshold").agg(
        count_if(col("predicted") == col("actual")).alias("hits")
    )
    return (
        scores.agg(last_row("hits", "threshold")["threshold"]).first()[0]
        or DEVIATION_THRESHOLDS[0]
    )


def _predict_committees(
    train_df: DataFrame, bills: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Return the ``predicted`` committee for each bill at each ``threshold``."""
    return (
        bills.select("bill_id", "actual", explode("words").alias("word"))
        .join(_word_weights(train_df, thresholds), "word")
        .groupBy("bill_id", "actual", "threshold", "committee")
        .agg(F.sum("weight").alias("score"))
        .groupBy("bill_id", "actual", "threshold")
        .agg(last_row("score", "committee")["committee"].alias("predicted"))
    )


def _word_weights(train_df: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Compute the log-likelihood weight of each ``word`` for each ``committee`` in which it is overrepresented.

    Common words are omitted, so a bill joins to a few rows of this table rather than one per word and committee.
    """
    words = train_df.select(
        col("actual").alias("committee"), explode("words").alias("word")
    )
    word_counts = materialize(words.groupBy("word", "committee").count())
    count = col("count")
    is_prior = col("word") == ""
    expected = col("in_committee") * (
        col("of_word") / word_counts.agg(F.sum("count")).scalar()
    )
    is_significant = (count > 1) & (
        count - expected > col("threshold") * sqrt(expected)
    )
    weight = when(is_prior, log(count)).otherwise(
        log1p(TOPICAL_SHARE / (1 - TOPICAL_SHARE) * count / expected)
    )
    return materialize(
        word_counts.join(
            aggregate_by_key(
                word_counts, ["committee"], F.sum("count").alias("in_committee")
            ),
            "committee",
        )
        .join(
            aggregate_by_key(word_counts, ["word"], F.sum("count").alias("of_word")),
            "word",
        )
        .withColumn("threshold", explode(lit(list(thresholds))))
        .filter(is_prior | is_significant)
        .select(
            "word",
            "threshold",
            "committee",
            F.round(weight * WEIGHT_SCALE).cast("bigint").alias("weight"),
        )
    )

"""Review text models: detractor classification and complaint topic modelling."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    concat_ws,
    count,
    explode,
    get,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from martwright.functions.calendar import start_of_month
from martwright.functions.rules import arrived_late, has_valid_score, is_detractor
from martwright.functions.text import (
    NEGATIONS,
    extract_content_words,
    word_bigrams,
    words,
)
from martwright.models import linear
from martwright.models.hashing import (
    MAX_BUCKETS,
    hash_bucket,
    choose_bucket_count,
    hashed_vector,
)
from martwright.models.linear import log_ratio, numbers
from martwright.models.training import OPEN, coalesce_for_training, train_or_test
from martwright.operators.joins import lookup_join
from martwright.operators.series import with_age
from martwright.sources.scratch import materialize

# Hash collisions make topic labels ambiguous, so use many more buckets than terms.
_BUCKETS_PER_TERM = 256
_LDA_SETTINGS = {
    "maxIter": 20,
    # Each iteration uses the full corpus, so early iterations need no downweighting.
    "subsamplingRate": 1.0,
    "learningOffset": 0.001,
    # Most buckets are empty; a small prior limits the topic weight assigned to them.
    "topicConcentration": 1 / _BUCKETS_PER_TERM,
}
_LABEL_WORDS = 6
_TOPIC_SCHEMA = (
    "topic bigint, top_words string, month timestamp_ntz, late_delivery boolean, "
    "reviews bigint, share_pct double"
)


def detractor_examples(reviews: DataFrame) -> DataFrame:
    """Build ``is_detractor`` examples from the unigrams and bigrams of reviews with a message.

    Reviews missing a valid score or a date go in the ``open`` split, which is only used for scoring.
    """
    tokenized = materialize(
        reviews.filter(col("review_comment_message") != "").select(
            "review_id",
            "review_creation_date",
            when(has_valid_score(), is_detractor()).alias("is_detractor"),
            words(_review_text()).alias("words"),
        )
    )
    is_open = isnull("is_detractor") | isnull("age")
    unigrams = col("words")
    return with_age(tokenized, "review_creation_date").select(
        "review_id",
        when(is_open, OPEN).otherwise(train_or_test()).alias("split"),
        "is_detractor",
        concat(unigrams, word_bigrams(unigrams)).alias("tokens"),
        numbers(log_ratio(size(unigrams), 10)),
    )


def fit_detractors(train: DataFrame) -> PipelineModel:
    """Fit an ``is_detractor`` classifier, keeping weights small because tokens are correlated."""
    return linear.fit_classifier(train, "is_detractor", weight_scale=0.3)


def complaint_topics(
    reviews: DataFrame,
    orders: DataFrame,
    topics: int = 4,
    language: str = "english",
    seed: int = 42,
) -> DataFrame:
    """Compute topic shares in detractor reviews using latent Dirichlet allocation (LDA).

    Returns one row per topic, review month and ``late_delivery`` (null if the actual or estimated
    delivery date is unknown). ``reviews`` counts the complaints in that group. ``share_pct`` is the
    topic's mean weight across them, since one review can cover several topics.
    """
    late_flags = orders.select("order_id", arrived_late().alias("late_delivery"))
    stop_words = StopWordsRemover.loadDefaultStopWords(language)
    terms = extract_content_words(
        _review_text(), stop_words, NEGATIONS.get(language, ())
    )
    tokenized = reviews.filter(is_detractor() & (_review_text() != "")).select(
        "order_id",
        start_of_month("review_creation_date").alias("month"),
        terms.alias("terms"),
    )
    complaints = materialize(lookup_join(tokenized, late_flags, "order_id")).filter(
        size("terms") > 0
    )
    row_count = complaints.count()
    if not row_count:
        return reviews.sparkSession.createDataFrame([], _TOPIC_SCHEMA)

    # Cap the model size: LDA stores one weight per topic and bucket.
    num_buckets = min(
        choose_bucket_count(complaints, "terms", _BUCKETS_PER_TERM),
        MAX_BUCKETS // topics,
    )
    vectorized = materialize(
        complaints.withColumn("features", hashed_vector("terms", num_buckets))
    )
    lda = LDA(k=topics, seed=seed, **_LDA_SETTINGS)
    model = lda.fit(coalesce_for_training(vectorized, row_count, rows_per_task=2_000))
    weights = posexplode(vector_to_array("topicDistribution")).alias("topic", "weight")
    topic_weights = materialize(model.transform(vectorized).drop("features")).select(
        "*", weights
    )
    labels = _topic_labels(model, topic_weights, num_buckets)
    return topic_weights.groupBy(
        col("topic").cast("long").alias("topic"),
        get(lit(labels), "topic").alias("top_words"),
        "month",
        "late_delivery",
    ).agg(count("*").alias("reviews"), (100 * avg("weight")).alias("share_pct"))


def _topic_labels(
    model: LDAModel, topic_weights: DataFrame, num_buckets: int
) -> list[str]:
    """Label each topic with the highest-weighted term from each of its top hash buckets."""
    top_buckets = [
        topic.termIndices
        for topic in sorted(model.describeTopics(_LABEL_WORDS).collect())
    ]
    top_terms = dict(
        topic_weights.select("topic", "weight", explode("terms").alias("term"))
        .withColumn("bucket", hash_bucket("term", num_buckets))
        .filter(
            col("bucket").isin(
                [bucket for buckets in top_buckets for bucket in buckets]
            )
        )
        .groupBy("topic", "bucket", "term")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(struct("topic", "bucket"))
        .agg(F.max(struct("weight", "term"))["term"])
        .collect()
    )
    return [
        ", ".join(filter(None, (top_terms.get((topic, bucket)) for bucket in buckets)))
        for topic, buckets in enumerate(top_buckets)
    ]


def _review_text() -> Column:
    return concat_ws("\n", "review_comment_title", "review_comment_message")

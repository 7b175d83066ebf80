"""Tests for the ML models: output rows, train/test splits, holdout accuracy and data leakage."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml import Estimator, PipelineModel
from pyspark.sql.functions import array, col, expr, lit

from martwright import Marketplace, open_layer
from martwright.definitions import definition
from martwright.models import (
    clusters,
    delivery,
    demand,
    jobs,
    linear,
    recommendations,
    reviews,
)
from martwright.models.hashing import hashed_vector
from martwright.schema import ITEMS, ORDERS, PRODUCTS, REVIEWS, SELLERS
from tests.deliveries import generate_messy_rows
from tests.support import (
    to_arrow_table,
    assert_rows,
    measured,
    parametrize_deliveries,
    query,
    write_delivery,
)

on_all_deliveries = parametrize_deliveries(
    "large_sample", "messy", "six_orders", "empty"
)

_AGE_SQL = (
    "max(order_purchase_timestamp::DATE) OVER () - order_purchase_timestamp::DATE"
)

# Per classifier: the source table, reference SQL for the key, split and label, the minimum
# ROC AUC, and the minimum number of test rows needed to evaluate it.
CLASSIFIERS = {
    jobs.repeat_purchase_model: (
        "numbered_purchases",
        """SELECT customer_unique_id,
                  CASE WHEN age >= 360 THEN 'train' WHEN age >= 180 THEN 'test' ELSE 'open' END,
                  CASE WHEN age >= 180 THEN coalesce(wait <= 180, false) END
           FROM (SELECT customer_unique_id, max(max(day)) OVER () - min(day) AS age,
                        min(day) FILTER (nth > 1) - min(day) AS wait
                 FROM t WHERE day IS NOT NULL GROUP BY customer_unique_id)""",
        0.6,
        5000,
    ),
    jobs.late_delivery_model: (
        "delivered_orders",
        f"""SELECT order_id, if({_AGE_SQL} >= 180, 'train', 'test'), NOT on_time
            FROM t WHERE actual_us IS NOT NULL AND promised_us IS NOT NULL""",
        0.7,
        5000,
    ),
    jobs.review_text_model: (
        "unique_reviews",
        """SELECT review_id,
                  CASE WHEN label IS NULL OR age IS NULL THEN 'open'
                       WHEN age >= 180 THEN 'train' ELSE 'test' END,
                  label
           FROM (SELECT *, if(review_score BETWEEN 1 AND 5, review_score <= 2, NULL) AS label,
                        max(review_creation_date::DATE) OVER () - review_creation_date::DATE AS age
                 FROM t WHERE review_comment_message <> '')""",
        0.9,
        2000,
    ),
}


def area_under_curve(rows):
    positive, negative = (
        np.sort([row.probability for row in rows if row[2] == label])
        for label in (True, False)
    )
    rank_sums = sum(
        np.searchsorted(negative, positive, side) for side in ("left", "right")
    )
    return rank_sums.sum() / (2 * len(positive) * len(negative))


@on_all_deliveries
@pytest.mark.parametrize("job", CLASSIFIERS)
def test_classifier_splits_labels_and_auc(spark, job, source, large_sample):
    table, labels_sql, min_auc, min_test_rows = CLASSIFIERS[job]
    rows = job(spark, source).collect()
    assert_rows([row[:3] for row in rows], query(source, table, labels_sql))
    assert all(0 <= row.probability <= 1 for row in rows)
    if source == large_sample:
        test_rows = [row for row in rows if row.split == "test"]
        assert len(test_rows) >= min_test_rows
        assert area_under_curve(test_rows) >= min_auc


@on_all_deliveries
def test_delivery_time_model_splits_and_accuracy(spark, source, large_sample):
    rows = jobs.delivery_time_model(spark, source).collect()
    expected = f"""SELECT order_id, if({_AGE_SQL} >= 180, 'train', 'test'), delivery_days_actual
                   FROM t WHERE delivery_days_actual > 0"""
    assert_rows([row[:3] for row in rows], query(source, "delivered_orders", expected))
    assert all(0 <= row.predicted_days <= row.promise_days < np.inf for row in rows)
    if source == large_sample:
        actual, predicted, promised = np.array(
            [row[2:] for row in rows if row.split == "test"]
        ).T
        baseline = np.median([row.actual_days for row in rows if row.split == "train"])
        assert (
            np.abs(actual - predicted).mean() <= 0.9 * np.abs(actual - baseline).mean()
        )
        assert 0.85 <= (actual <= promised).mean() <= 0.95


@pytest.mark.parametrize("job", [jobs.late_delivery_model, jobs.delivery_time_model])
def test_holdout_outcomes_do_not_leak_into_predictions(spark, job, messy, tmp_path):
    before = job(spark, messy).collect()
    test_order_ids = {row.order_id for row in before if row.split == "test"}
    assert test_order_ids

    def delay_test_order(order):
        if order[0] not in test_order_ids:
            return order
        return (
            *order[:4],
            *(time and time + timedelta(days=40) for time in order[4:7]),
            order[7],
        )

    rows = generate_messy_rows(seed=1)
    rows[ORDERS] = list(map(delay_test_order, query(messy, "unique_orders")))
    after = job(spark, write_delivery(tmp_path / "delayed", rows)).collect()
    assert {row[:3] for row in after} != {row[:3] for row in before}
    predictions = {row.order_id: row[3:] for row in before}
    for row in after:
        assert row[3:] == pytest.approx(predictions[row.order_id], rel=1e-6)


def test_open_order_risk_at_purchase_matches_late_delivery_model(
    spark, messy, tmp_path, target
):
    scored_df = jobs.late_delivery_model(spark, messy, target).select(
        "order_id", "probability"
    )
    expected = dict(scored_df.collect())
    rows = generate_messy_rows(seed=1)
    rows[ORDERS] = [
        (
            *order[:2],
            "shipped" if order[0] in expected else "canceled",
            *order[3:6],
            None,
            order[7],
        )
        for order in query(messy, "unique_orders")
    ]
    risks_df = jobs.open_order_risk(
        spark, write_delivery(tmp_path / "reopened", rows), target
    )
    assert_rows(
        risks_df.select("order_id", "probability_at_purchase"), expected.items()
    )


def test_risk_increases_with_elapsed_time_and_overdue_orders_rank_first(
    spark, tmp_path
):
    def make_order(order_id, purchased_at, promised_at, delivered_at=None):
        status = "delivered" if delivered_at else "shipped"
        return (
            order_id,
            "c1",
            status,
            purchased_at,
            None,
            None,
            delivered_at,
            promised_at,
        )

    # On-time orders take one to nine of the ten promised days.
    history = [
        make_order(f"o{n}", "2023-01-10", "2023-01-20", f"2023-01-1{n}")
        for n in range(1, 10)
    ]
    open_orders = [
        make_order("overdue", "2024-03-01", "2024-03-11"),
        make_order("nearly due", "2024-03-11 12:00", "2024-03-21 12:00"),
        make_order("half way", "2024-03-15", "2024-03-25"),
        make_order("just placed", "2024-03-20", "2024-03-30"),
        make_order("undated", None, "2024-03-30"),
        make_order("unpromised", "2024-03-01", None),
    ]
    source = write_delivery(tmp_path / "open", {ORDERS: history + open_orders})
    risks = {row.order_id: row for row in jobs.open_order_risk(spark, source).collect()}
    assert list(risks)[:3] == ["overdue", "nearly due", "half way"] and len(risks) == 6
    assert risks["overdue"][3:5] == (True, 1.0)
    on_time_survival = {
        "nearly due": 0.2,
        "half way": 0.6,
        "just placed": 1,
        "undated": 1,
    }
    for name, survival in on_time_survival.items():
        prior = risks[name].probability_at_purchase
        assert risks[name].probability == pytest.approx(
            prior / (prior + (1 - prior) * survival)
        )
    assert risks["undated"].basis == "purchase_facts_only"
    assert (risks["unpromised"].probability, risks["unpromised"].basis) == (
        None,
        "no_promise",
    )


def test_single_occurrence_token_affects_score(spark):
    def make_examples(rows):
        df = spark.createDataFrame(rows, "tokens array<string>, label boolean")
        return df.select("*", linear.numbers(lit(0)))

    common = [([f"word{n % 7}"], n % 2 == 0) for n in range(70)]
    model = linear.fit_classifier(
        make_examples([*common, (["rare"], True)]), "label", weight_scale=1
    )
    test_df = make_examples([(["rare"], None), (["unseen"], None)])
    rare, unseen = (
        row.probability for row in linear.with_probability(test_df, model).collect()
    )
    assert rare > unseen + 0.05


@pytest.fixture
def fits(monkeypatch):
    """Record the estimator, training data and feature count (gradient size) of each fit."""
    calls, original_fit = [], Estimator.fit

    def spy_fit(estimator, train_df):
        model = original_fit(estimator, train_df)
        calls.append((estimator, train_df, model.numFeatures))
        return model

    monkeypatch.setattr(Estimator, "fit", spy_fit)
    return calls


@pytest.mark.parametrize("fit", [linear.fit_classifier, linear.fit_regressor])
def test_dropping_empty_hash_buckets_preserves_coefficients(spark, fits, fit):
    examples_df = spark.range(300).select(
        array(linear.token("a", col("id") % 7), linear.token("b", col("id") % 30)),
        expr("id % 3 = 0 OR id % 11 = 0 AS label"),
        linear.numbers(col("id") % 11 / 5 - 1),
    )
    (model,) = fit(
        examples_df.toDF("tokens", "label", "numbers"), "label", weight_scale=1
    ).stages
    ((estimator, train_df, num_features),) = fits
    assert num_features <= 7 + 30 + 1
    full_vector = hashed_vector("tokens", model.numFeatures - 1, col("numbers")[0])
    reference = estimator.fit(train_df.withColumn("features", full_vector))
    assert model.coefficients.toArray() == pytest.approx(
        reference.coefficients.toArray(), abs=1e-9
    )
    assert model.intercept == pytest.approx(reference.intercept, abs=1e-9)
    assert model.getRegParam() == reference.getRegParam()


def test_open_order_risk_fits_only_non_empty_hash_buckets(spark, messy, target, fits):
    assert not jobs.open_order_risk(spark, messy, target).isEmpty()
    ((*_, num_features),) = fits
    loaded_model = jobs.load_model(
        open_layer(spark, target, "models").snapshot(), "late_delivery"
    )
    assert num_features <= loaded_model.stages[-1].numFeatures / 16


@pytest.mark.parametrize(
    ("fit", "score"),
    [
        (linear.fit_classifier, linear.with_probability),
        (linear.fit_regressor, linear.with_prediction),
    ],
)
def test_saved_model_is_sparse_and_scores_identically(spark, tmp_path, fit, score):
    examples_df = spark.range(300).select(
        array(linear.token("a", col("id") % 30)).alias("tokens"),
        expr("id % 3 = 0 OR id % 11 = 0 AS label"),
        linear.numbers(col("id") % 11 / 5 - 1),
    )
    model = fit(examples_df, "label", weight_scale=1)
    model.save(str(tmp_path / "model"))
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    assert len(loaded_model.stages[-1].coefficients.values) <= 30 + 1
    assert (
        score(examples_df, loaded_model).collect()
        == score(examples_df, model).collect()
    )


def test_purchase_features_do_not_broadcast_large_tables(spark, tmp_path):
    ids = range(25_000)
    rows = {
        ORDERS: [(f"o{n}", "c1", "delivered") for n in ids],
        ITEMS: [(f"o{n}", 1, f"p{n}", f"s{n}") for n in range(100)],
        PRODUCTS: [(f"p{n}",) for n in ids],
        SELLERS: [(f"s{n}",) for n in ids],
    }
    market = Marketplace.open(spark, write_delivery(tmp_path / "large", rows))
    with measured(spark) as sum_metric:
        features = delivery.with_purchase_features(
            market.orders(address=True), market
        ).collect()
    assert Counter(row["items"] for row in features) == {1: 100, None: 24_900}
    assert sum_metric("number of output rows", "BroadcastExchange") <= 1000


def test_saved_model_scores_new_text_case_insensitively(spark, sample, target):
    jobs.review_text_model(spark, sample, target)
    model = jobs.load_model(
        open_layer(spark, target, "models").snapshot(), "review_text"
    )
    # Synthetic reviews; the last two put the meaningful text after a long filler prefix.
    messages = [
        "the box never turned up",
        "  THE Box NEVER turned up ",
        "the finish is lovely",
    ]
    messages += ["hm " * 5000 + suffix for suffix in messages[1:]]
    rows = [(str(n), None, None, None, message) for n, message in enumerate(messages)]
    examples_df = reviews.detractor_examples(
        spark.createDataFrame(to_arrow_table(REVIEWS, rows))
    )
    scored = linear.with_probability(examples_df, model).orderBy("review_id").collect()
    lowercase, mixed_case, praise, long_complaint, long_praise = (
        row.probability for row in scored
    )
    assert lowercase == mixed_case > praise
    assert long_complaint > long_praise


def purchases_by_age(source):
    rows = query(
        source,
        "sold_lines",
        f"""SELECT DISTINCT customer_unique_id, product_id, category, {_AGE_SQL} >= 180
            FROM t WHERE customer_unique_id IS NOT NULL AND month IS NOT NULL""",
    )
    return [row[:3] for row in rows if row[3]], [row[:2] for row in rows if not row[3]]


@parametrize_deliveries("sample", "messy", "six_orders", "empty")
def test_recommendations_match_brute_force_top_k(spark, source):
    history, _ = purchases_by_age(source)
    buyer_counts = Counter((product, category) for _, product, category in history)
    category_counts = Counter(category for *_, category in history)
    purchases_by_customer = defaultdict(dict)
    for customer, product, category in history:
        purchases_by_customer[customer][product] = category

    recs = defaultdict(list)
    for row in jobs.product_recommendations(spark, source).orderBy("rank").collect():
        recs[row.customer_unique_id].append(row)
    assert recs.keys() <= purchases_by_customer.keys()
    for customer, purchased in purchases_by_customer.items():
        affinity, prior = Counter(purchased.values()), recommendations.PRIOR
        scores = {
            product: (
                affinity[category] / category_counts[category] + prior / len(history)
            )
            * count
            / (len(purchased) + prior)
            for (product, category), count in buyer_counts.items()
            if product not in purchased
        }
        top_scores = sorted(scores.values(), reverse=True)[:10]
        assert [row.rank for row in recs[customer]] == list(
            range(1, len(top_scores) + 1)
        )
        assert [row.score for row in recs[customer]] == pytest.approx(top_scores)
        assert [scores.pop(row.product_id) for row in recs[customer]] == pytest.approx(
            top_scores
        )


def test_typical_buyers_get_same_recommendations_without_shuffling_candidates(
    spark, monkeypatch
):
    rng = random.Random(3)
    pairs = [(f"u{n // 2}", rng.randrange(150)) for n in range(2000)]
    pairs += [("reseller", product) for product in range(145)]
    rows = [(customer, f"p{product}", f"c{product % 5}") for customer, product in pairs]
    history_df = spark.createDataFrame(
        rows, ["customer_unique_id", "product_id", "category"]
    )
    with measured(spark) as sum_metric:
        recs = recommendations.product_recommendations(history_df).collect()
    assert len(recs) == 1000 * 10 + 5
    assert sum_metric("shuffle records written", "Exchange") < len(recs)
    monkeypatch.setattr(recommendations, "_BASKET", 0)
    assert_rows(recommendations.product_recommendations(history_df), recs)


def test_recommendation_hit_rate_for_returning_customers(spark, large_sample):
    history, holdout = purchases_by_age(large_sample)
    train_ids = {customer for customer, *_ in history}
    new_pairs = {pair for pair in holdout if pair[0] in train_ids} - {
        row[:2] for row in history
    }
    recs = (
        jobs.product_recommendations(spark, large_sample)
        .drop("rank", "score")
        .collect()
    )
    test_ids, hit_ids = (
        {key for key, _ in pairs} for pairs in (new_pairs, new_pairs & set(recs))
    )
    assert len(test_ids) >= 300
    assert len(hit_ids) >= 0.03 * len(test_ids)


@on_all_deliveries
def test_clusters_are_compact_and_converged(spark, source, large_sample):
    customers = query(
        source,
        "rfm_segments",
        "SELECT customer_unique_id, segment, recency_days, frequency, monetary FROM t",
    )
    result_df = jobs.customer_clusters(spark, source)
    assert_rows(result_df.drop("cluster"), [row[:2] for row in customers])
    assignments = dict(result_df.drop("segment").dropna().collect())
    eligible = [row for row in customers if row[2] is not None and (row[4] or 0) > 0]
    assert assignments.keys() == {row[0] for row in eligible}
    assert set(assignments.values()) <= set(range(1, 7))
    if not eligible:
        return

    points = np.array([(row[2], np.log(row[3]), np.log(row[4])) for row in eligible])
    has_variance = np.ptp(points, axis=0) > 0
    points = (points - points.mean(axis=0)) / np.where(
        has_variance, points.std(axis=0), np.inf
    )
    _, labels = np.unique(
        [assignments[row[0]] for row in eligible], return_inverse=True
    )
    centers = np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    squared_distances = ((points[:, None] - centers) ** 2).sum(axis=2)
    squared_errors = squared_distances[np.arange(len(points)), labels]
    assert (squared_errors <= squared_distances.min(axis=1) + 1e-12).mean() >= 0.97
    if source == large_sample:
        assert squared_errors.sum() <= 0.35 * (points**2).sum()


def test_identical_customers_form_one_cluster(spark):
    rfm_df = spark.range(9).selectExpr(
        "30 AS recency_days", "1 AS frequency", "9.99 AS monetary"
    )
    result_df = clusters.with_clusters(rfm_df, clusters.fit_clusters(rfm_df))
    assert_rows(result_df.select("cluster"), [(1,)] * 9)


@on_all_deliveries
def test_demand_forecast(spark, source, large_sample):
    weekly_sales = query(
        source,
        "unique_items",
        f"""SELECT coalesce(category_english, 'Unknown'),
                   date_trunc('week', order_purchase_timestamp)::TIMESTAMP AS week, count(*)
            FROM t JOIN ({definition("unique_orders")}) USING (order_id)
                   JOIN ({definition("products_enriched")}) USING (product_id)
            WHERE week IS NOT NULL GROUP BY ALL""",
    )
    rows = jobs.category_demand_forecast(spark, source).collect()
    if not weekly_sales:
        assert not rows
        return

    units = {(category, week): count for category, week, count in weekly_sales}
    first_week, last_week = (agg(week for _, week in units) for agg in (min, max))
    horizon = [last_week - timedelta(weeks=offset) for offset in range(8, 0, -1)]
    train_units = Counter()
    for category, week, count in weekly_sales:
        train_units[category] += count * (week < horizon[0])
    assert_rows(
        [row[:3] for row in rows],
        [
            (name, week, units.get((name, week), 0))
            for name in +train_units
            for week in horizon
        ],
    )
    assert all(0 <= row.forecast_units < np.inf for row in rows)
    if source == large_sample:
        weeks = (horizon[0] - first_week).days / 7
        naive_error = sum(
            abs(row.actual_units - train_units[row.category] / weeks) for row in rows
        )
        assert (
            sum(abs(row.actual_units - row.forecast_units) for row in rows)
            <= 0.85 * naive_error
        )


def test_horizon_data_does_not_leak_into_forecast(spark, sample):
    market = Marketplace.open(spark, sample)
    totals = market.category_totals()
    orders = market.orders()
    forecast = (
        demand.category_demand_forecast(totals, orders).drop("actual_units").collect()
    )
    start = min(row.week for row in forecast)
    doubled_df = orders.union(
        orders.filter(f"order_purchase_timestamp >= TIMESTAMP_NTZ '{start}'")
    )
    assert_rows(
        demand.category_demand_forecast(totals, doubled_df).drop("actual_units"),
        forecast,
    )


@on_all_deliveries
def test_monthly_topic_shares_sum_to_100(spark, source):
    shares = Counter()
    for row in jobs.complaint_topics(spark, source).collect():
        shares[row.month, row.late_delivery, row.reviews] += row.share_pct
    assert list(shares.values()) == pytest.approx([100] * len(shares))


def test_recovers_synthetic_topics_for_late_and_on_time_orders(spark, tmp_path):
    rng = random.Random(0)
    # Synthetic complaints: late and on-time orders use disjoint vocabularies.
    vocabularies = {
        True: "courier depot waiting weeks tracking missing".split(),
        False: "cracked flimsy colour broken scratched faulty".split(),
    }
    rows = {ORDERS: [], REVIEWS: []}
    for i in range(200):
        is_late, key = i % 2 == 0, str(i)
        delivered_at = "2024-01-20" if is_late else "2024-01-05"
        rows[ORDERS].append(
            (key, None, "delivered", None, None, None, delivered_at, "2024-01-10")
        )
        message = "The " + " and ".join(rng.sample(vocabularies[is_late], 4))
        rows[REVIEWS].append((key, key, 1, None, message, "2024-01-21"))
        rows[REVIEWS].append((f"praise{key}", key, 5, None, "wonderful", "2024-01-21"))
    market = Marketplace.open(spark, write_delivery(tmp_path / "planted", rows))

    topics_df = reviews.complaint_topics(
        market.table(REVIEWS), market.table(ORDERS), topics=2
    )
    actual = {
        row.late_delivery: (row.reviews, set(row.top_words.split(", ")))
        for row in topics_df.filter("share_pct > 80").collect()
    }
    assert actual == {
        is_late: (100, set(words)) for is_late, words in vocabularies.items()
    }


def test_topic_labels_preserve_negation(spark, tmp_path):
    # Synthetic complaints.
    messages = [
        "The finish is not lovely",
        "Isn’t very lovely.",
        "Works? No. Cracked, never again",
    ]
    rows = [(str(n), None, 1, None, messages[n % 3], "2024-01-21") for n in range(30)]
    source = write_delivery(tmp_path / "planted", {REVIEWS: rows})
    topics_df = jobs.complaint_topics(spark, source, topics=2)
    labels = {word for row in topics_df.collect() for word in row.top_words.split(", ")}
    assert labels == {"finish", "not lovely", "works", "cracked"}

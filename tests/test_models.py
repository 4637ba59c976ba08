"""Tests for the models, using held-out reviews and small synthetic inputs with known structure."""

import itertools
import json
import random
import string

import numpy as np
import pandas as pd
import pytest

from starloom.models import (
    classifiers,
    rating_prediction,
    recommendations,
    segments,
    suspicion,
    topics,
)
from starloom.operators.activity import detect_rating_shifts
from starloom.queries.common import load_prepared_reviews
from starloom.sources.published_table import PublishedTable
from tests.helpers import (
    SECONDS_PER_DAY,
    NEW_YEAR_2018,
    make_prepared_reviews,
    review,
    rows,
)

NEW_YEAR_2017 = NEW_YEAR_2018 - 365 * SECONDS_PER_DAY


@pytest.fixture(scope="module")
def reviews(spark, data_dir):
    return load_prepared_reviews(spark, data_dir)


@pytest.fixture(scope="module")
def table(data_dir):
    return pd.read_parquet(f"{data_dir}/reviews.parquet").dropna(
        subset=["asin", "overall", "unixReviewTime"]
    )


def split(reviews_pdf):
    return (
        reviews_pdf[reviews_pdf.unixReviewTime < NEW_YEAR_2017],
        reviews_pdf[reviews_pdf.unixReviewTime >= NEW_YEAR_2017],
    )


def area_under_roc(scored):
    positives = scored.label.sum()
    negatives = (1 - scored.label).sum()
    return (
        scored.score.rank()[scored.label == 1].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)


def test_sentiment(spark, reviews, table, tmp_path):
    evaluation = classifiers.SENTIMENT.evaluate(reviews, str(tmp_path))
    scored = evaluation.output.toPandas()
    test = split(table.dropna(subset="reviewText"))[1]
    assert scored.label.value_counts().to_dict() == {
        1: (test.overall >= 4).sum(),
        0: (test.overall <= 2).sum(),
    }
    assert scored.score.between(0, 1).all() and area_under_roc(scored) > 0.85
    assert evaluation.quality["area_under_roc"] == pytest.approx(
        area_under_roc(scored), abs=1e-3
    )
    assert json.loads((tmp_path / "quality.json").read_text()) == evaluation.quality

    texts = ["An excellent game", "An excellent game", "A broken, awful game", "", None]
    unseen_df = make_prepared_reviews(
        spark,
        [
            review(f"P{rating}", rating, reviewText=text)
            for rating, text in enumerate(texts)
        ],
    )
    scores = [
        row[-1]
        for row in rows(
            classifiers.SENTIMENT.score(unseen_df, str(tmp_path / "model")).orderBy(
                "asin"
            )
        )
    ]
    assert scores[0] == scores[1] > scores[3] == scores[4] > scores[2]


def test_helpfulness(spark, reviews, table, tmp_path):
    scored = classifiers.HELPFULNESS.evaluate(reviews, str(tmp_path)).output.toPandas()
    assert len(scored) == len(split(table)[1])
    assert scored.score.between(0, 1).all() and area_under_roc(scored) > 0.78

    same_features_df = make_prepared_reviews(
        spark, [review(vote="900", helpful=[9, 9], unixReviewTime=0), review()]
    )
    assert (
        len(
            set(
                rows(
                    classifiers.HELPFULNESS.score(
                        same_features_df, str(tmp_path / "model")
                    ).select("score")
                )
            )
        )
        == 1
    )


def test_held_out_rows_do_not_leak_into_training(spark, tmp_path):
    def make_labeled_reviews(timestamp, positive_text, negative_text, copies):
        pair = [
            review(overall=5, reviewText=positive_text),
            review(overall=1, reviewText=negative_text),
        ]
        return [{**record, "unixReviewTime": timestamp} for record in pair] * copies

    records = make_labeled_reviews(
        NEW_YEAR_2017 - 1, "red", "blue", 5
    ) + make_labeled_reviews(NEW_YEAR_2017, "blue", "red", 50)
    metrics = classifiers.SENTIMENT.evaluate(
        make_prepared_reviews(spark, records), str(tmp_path)
    ).quality
    assert metrics == {"test_rows": 100, "positive_rows": 50, "area_under_roc": 0.0}


def test_rating_prediction(reviews, table, tmp_path):
    evaluation = rating_prediction.evaluate(reviews, str(tmp_path))
    predictions = evaluation.output.toPandas()
    training, test = split(
        table[table.overall.between(1, 5)].dropna(subset="reviewerID")
    )
    assert (
        len(predictions) == len(test)
        and predictions.predicted_rating.between(1, 5).all()
    )
    in_training = predictions.asin.isin(training.asin) & predictions.reviewerID.isin(
        training.reviewerID
    )
    assert (predictions.cold_start == ~in_training).all()
    assert (
        predictions.groupby(["asin", "reviewerID"]).predicted_rating.nunique() == 1
    ).all()

    rmse = np.sqrt(((predictions.overall - predictions.predicted_rating) ** 2).mean())
    baseline_rmse = np.sqrt(((test.overall - training.overall.mean()) ** 2).mean())
    assert rmse < 0.95 * baseline_rmse
    expected = {
        "test_rows": len(test),
        "rmse": rmse,
        "rmse_of_training_mean": baseline_rmse,
    }
    assert evaluation.quality == pytest.approx(expected)


def test_recommendations(reviews, table, tmp_path):
    evaluation = recommendations.evaluate(reviews, str(tmp_path))
    by_reviewer = (
        evaluation.output.toPandas()
        .sort_values(["reviewerID", "rank"])
        .groupby("reviewerID")
    )
    training, test = split(table.dropna(subset="reviewerID"))
    seen = training.groupby("reviewerID").asin.agg(set).to_dict()
    recommended = by_reviewer.asin.agg(set).to_dict()
    reviewer_counts = training.groupby("asin").reviewerID.nunique()
    popular = sorted(
        reviewer_counts.index, key=lambda asin: (-reviewer_counts[asin], asin)
    )

    assert recommended.keys() == seen.keys()
    assert all(
        len(asins & (set(popular) - seen[reviewer])) == 10
        for reviewer, asins in recommended.items()
    )
    assert (
        by_reviewer["rank"]
        .agg(tuple)
        .eq(by_reviewer["rank"].agg(lambda _: tuple(range(1, 11))))
        .all()
    )
    assert by_reviewer.score.is_monotonic_decreasing.all()

    relevant = (
        test[(test.overall >= 4) & test.asin.isin(popular)]
        .groupby("reviewerID")
        .asin.agg(set)
    )
    relevant = {
        reviewer: asins - seen[reviewer]
        for reviewer, asins in relevant.items()
        if reviewer in seen and asins - seen[reviewer]
    }
    baseline = {
        reviewer: set([asin for asin in popular if asin not in seen[reviewer]][:10])
        for reviewer in relevant
    }
    expected = {
        "tested_reviewers": len(relevant),
        "hit_rate": np.mean(
            [bool(relevant[reviewer] & recommended[reviewer]) for reviewer in relevant]
        ),
        "hit_rate_of_most_popular": np.mean(
            [bool(relevant[reviewer] & baseline[reviewer]) for reviewer in relevant]
        ),
    }
    assert evaluation.quality == pytest.approx(expected)
    assert expected["hit_rate"] > expected["hit_rate_of_most_popular"]
    assert (
        np.mean([recommended[reviewer] != baseline[reviewer] for reviewer in relevant])
        > 0.4
    )


def test_recommends_remaining_unseen_products_to_high_volume_reviewer(spark):
    records = [review(f"p{n:04d}", 5, "busy") for n in range(2_500)]
    records += [review(asin, 5, "other") for asin in ("y", "z")]
    result_df = (
        recommendations.recommend(make_prepared_reviews(spark, records), limit=3)
        .orderBy("reviewerID", "rank")
        .drop("score")
    )
    expected = [("busy", 1, "y"), ("busy", 2, "z")] + [
        ("other", rank + 1, f"p{rank:04d}") for rank in range(3)
    ]
    assert rows(result_df) == expected


def test_segments(spark, reviews, tmp_path):
    assignments = segments.segment_reviewers(reviews, str(tmp_path)).toPandas()
    features = np.c_[
        np.log(assignments.review_count),
        assignments.avg_rating,
        assignments.verified_share,
        np.log1p(assignments.avg_length),
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[assignments.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == assignments.segment).mean() > 0.98
    assert (
        distances[np.arange(len(assignments)), assignments.segment].sum()
        < 0.5 * (features**2).sum()
    )

    stored_segments = (
        PublishedTable(spark, tmp_path, segments.SEGMENT_SCHEMA)
        .read()
        .orderBy("segment")
        .toPandas()
    )
    assert (
        stored_segments.reviewer_count.tolist()
        == assignments.segment.value_counts().sort_index().tolist()
    )
    np.testing.assert_allclose(
        stored_segments[list(segments.SEGMENT_FEATURES)], centroids, atol=1e-9
    )


def test_reviewers_with_identical_features_share_a_segment(spark, tmp_path):
    records = [
        review("P", 4, reviewer, verified=True, reviewText="four") for reviewer in "ab"
    ]
    records += [review("P", 2, reviewer) for reviewer in "ab"]
    result_df = segments.segment_reviewers(
        make_prepared_reviews(spark, [*records, review()]), str(tmp_path)
    )
    assert sorted(rows(result_df)) == [
        ("a", 2, 3.0, 0.5, 2.0, 0),
        ("b", 2, 3.0, 0.5, 2.0, 0),
    ]


def test_synthetic_topics_are_recovered(spark):
    rng = random.Random(4)
    topic_by_rating = {
        1: "engine track wheel brake",
        3: "sword spell quest dragon",
        5: "cable battery charger plug",
    }
    filler_words = "really great awful game would recommend".split()
    records = [
        review(
            f"{rating}-{n % 8}",
            rating,
            reviewText=" ".join(
                rng.sample(topic.split(), 2) + rng.sample(filler_words, 3)
            ),
        )
        for rating, topic in topic_by_rating.items()
        for n in range(300)
    ]
    records += [
        review(overall=2, reviewText=None),
        review(overall=4, reviewText="really great"),
    ] * 50
    topic_rows = rows(
        topics.extract_review_topics(
            make_prepared_reviews(spark, records), topics=3, words_per_topic=4
        )
    )
    actual = {
        frozenset(words.split()) if words else None: tuple(stats)
        for _, words, *stats in topic_rows
    }
    expected = {
        frozenset(topic.split()): (300, 0.3, rating)
        for rating, topic in topic_by_rating.items()
    }
    assert actual == expected | {None: (100, 0.1, 3.0)}


def test_injected_review_bombing_gets_highest_suspicion_scores(spark):
    rng = random.Random(6)
    normal_reviews = [
        review(
            f"p{rng.randrange(20)}",
            rng.choice([2, 3, 4, 4, 5, 5, 5]),
            f"u{rng.randrange(400)}",
            unixReviewTime=rng.randrange(900) * SECONDS_PER_DAY,
            verified=rng.random() < 0.9,
        )
        for _ in range(2_000)
    ]
    bombing_reviews = [
        review(
            "p0", 1, f"bomber{n}", unixReviewTime=77 * SECONDS_PER_DAY, verified=False
        )
        for n in range(20)
    ]
    edge_cases = [review("p1", 4), review("", 10, "", unixReviewTime=0)]
    scored = suspicion.score_suspicious_reviews(
        make_prepared_reviews(spark, normal_reviews + bombing_reviews + edge_cases)
    ).toPandas()
    assert len(scored) == 2_022 and (scored.score >= 0).all()
    assert scored.nlargest(20, "score").reviewerID.str.startswith("bomber").all()
    np.testing.assert_allclose(
        scored.filter(like="_surprise").sum(axis=1), scored.score
    )


def test_burst_is_detected_on_product_without_history(spark):
    normal_reviews = [
        review(
            f"p{n % 20}", 5, f"u{n}", unixReviewTime=n * SECONDS_PER_DAY, verified=True
        )
        for n in range(2_000)
    ]
    burst_reviews = [
        review("new", 5, f"fan{n}", unixReviewTime=77 * SECONDS_PER_DAY, verified=True)
        for n in range(200)
    ]
    scored = suspicion.score_suspicious_reviews(
        make_prepared_reviews(spark, normal_reviews + burst_reviews)
    ).toPandas()
    in_burst = scored.asin == "new"
    assert scored.score[in_burst].min() > scored.score[~in_burst].max()
    assert set(scored.main_signal[in_burst]) == {"burst"}


def test_topic_extraction_does_not_truncate_large_vocabulary(spark):
    rng = random.Random(9)
    suffixes = [
        "".join(letters)
        for letters in itertools.product(string.ascii_lowercase, repeat=3)
    ][:3_300]
    records = []
    for rating, topic in enumerate(("race", "myth", "plug", "yarn"), 1):
        vocabulary = [
            topic + suffix
            for _ in range(3)
            for suffix in rng.sample(suffixes, len(suffixes))
        ]
        for product, product_words in enumerate(itertools.batched(vocabulary, 150)):
            for review_words in itertools.batched(
                [
                    word
                    for _ in range(2)
                    for word in rng.sample(product_words, len(product_words))
                ],
                15,
            ):
                records.append(
                    review(
                        f"{topic}{product}",
                        rating,
                        reviewText="really great " + " ".join(review_words),
                    )
                )
    topic_rows = rows(
        topics.extract_review_topics(make_prepared_reviews(spark, records), topics=4)
    )
    actual = {
        (*{word[:4] for word in words.split()}, share, rating)
        for _, words, _, share, rating in topic_rows
    }
    assert actual == {
        ("race", 0.25, 1),
        ("myth", 0.25, 2),
        ("plug", 0.25, 3),
        ("yarn", 0.25, 4),
    }


def test_single_class_model_predicts_smoothed_prior(spark, tmp_path):
    reviews = make_prepared_reviews(spark, [review(reviewText="fine")] * 3)
    classifiers.SENTIMENT.train(reviews, str(tmp_path))
    assert (
        rows(classifiers.SENTIMENT.score(reviews, str(tmp_path)).select("score"))
        == [(0.8,)] * 3
    )


def test_rating_shifts_are_distinguished_from_noise(spark):
    rng = random.Random(7)
    ratings = [1, 2, 3, 4, 4, 5, 5, 5, 5, 5]
    stable_reviews = [
        review(f"p{n}", rng.choice(ratings), unixReviewTime=day * SECONDS_PER_DAY)
        for n in range(600)
        for day in range(20 + n % 60)
    ]
    shifted_reviews = [
        review(
            f"fallen{n}",
            rng.choice([3, 4, 5, 5]) - 2 * (day >= 25),
            unixReviewTime=day * SECONDS_PER_DAY,
        )
        for n in range(30)
        for day in range(50)
    ]
    detected = detect_rating_shifts(
        make_prepared_reviews(spark, stable_reviews + shifted_reviews)
    ).toPandas()
    true_positives = detected[detected.asin.str.startswith("fallen")]
    assert (
        len(true_positives) == 30 and true_positives.count_before.between(22, 28).all()
    )
    assert len(detected) - len(true_positives) <= 6

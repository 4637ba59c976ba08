"""Logistic regression classifiers for review sentiment and helpfulness."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    log1p,
    zeroifnull,
)

from starloom.files import Location
from starloom.functions.ratings import is_negative, is_positive
from starloom.functions.text import words
from starloom.functions.votes import has_votes
from starloom.models.holdout import (
    FIRST_TEST_YEAR,
    Evaluation,
    compute_classification_metrics,
    report_metrics,
    split_by_time,
)
from starloom.plans.scratch import cached, materialize
from starloom.plans.sizes import estimate_partitions


@dataclass(frozen=True)
class ReviewClassifier:
    """Binary classifier. ``labelled`` selects examples and adds ``label``; ``featured`` adds ``features`` to any review."""

    labelled: Callable[[DataFrame], DataFrame]
    featured: Callable[[DataFrame], DataFrame]
    regularization: float
    max_iterations: int = 20

    def train(self, reviews: DataFrame, model_path: str) -> None:
        """Train on ``reviews`` and save the model to a new directory.

        If either class is missing, save a constant model that predicts the Laplace-smoothed positive rate.
        """
        examples = self.labelled(reviews)
        total_count, positive_count = examples.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if positive_count in (0, total_count):
            _constant_model_file(reviews, model_path).create(
                repr((positive_count + 1) / (total_count + 2)).encode()
            )
            return
        estimator = LogisticRegression(
            family="binomial", tol=1e-4, regParam=self.regularization
        )
        # Each partition sends a full gradient per iteration, so avoid having one partition per input split.
        with cached(
            self.featured(examples)
            .select("label", "features")
            .repartition(estimate_partitions(reviews))
        ) as train_df:
            estimator.setMaxIter(self.max_iterations).fit(train_df).save(model_path)

    def score(self, reviews: DataFrame, model_path: str) -> DataFrame:
        """Add a ``score`` column with the saved model's predicted probability of label 1."""
        constant_file = _constant_model_file(reviews, model_path)
        if constant_file.exists():
            return reviews.withColumn("score", lit(float(constant_file.read_bytes())))
        scored = LogisticRegressionModel.load(model_path).transform(
            self.featured(reviews)
        )
        return scored.select(
            *reviews.columns, vector_to_array(col("probability"))[1].alias("score")
        )

    def evaluate(
        self,
        reviews: DataFrame,
        output_dir: str,
        first_test_year: int = FIRST_TEST_YEAR,
    ) -> Evaluation:
        """Train on earlier reviews, save the model to ``output_dir`` and evaluate the saved model on later reviews."""
        train_df, test_df = split_by_time(reviews, first_test_year)
        self.train(train_df, f"{output_dir}/model")
        scored = self.score(self.labelled(test_df), f"{output_dir}/model")
        scored = materialize(
            scored.select("asin", "reviewerID", "unixReviewTime", "label", "score"),
            "scores",
        )
        return report_metrics(
            scored, compute_classification_metrics(scored), output_dir
        )


def _constant_model_file(reviews: DataFrame, model_path: str) -> Location:
    return Location(reviews.sparkSession, f"{model_path}/constant.txt")


def _label_by_rating(reviews: DataFrame) -> DataFrame:
    non_neutral_reviews = reviews.filter(
        (is_positive() | is_negative()) & col("reviewText").isNotNull()
    )
    return non_neutral_reviews.withColumn("label", is_positive().cast("int"))


def _with_term_features(reviews: DataFrame, hashed_terms: int) -> DataFrame:
    """Add hashed unigrams and bigrams. Bigrams capture negation such as "not good"; hashing needs no vocabulary."""
    tokenized = reviews.withColumn(
        "_words", words(coalesce("reviewText", lit("")), min_length=1)
    )
    with_bigrams = NGram(n=2, inputCol="_words", outputCol="_pairs").transform(
        tokenized
    )
    terms = with_bigrams.withColumn("_terms", concat("_words", "_pairs"))
    return HashingTF(
        inputCol="_terms", outputCol="features", numFeatures=hashed_terms, binary=True
    ).transform(terms)


def _label_by_votes(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("label", has_votes().cast("int"))


def _with_metadata_features(reviews: DataFrame) -> DataFrame:
    """Add features available at posting time: text length and structure, rating polarity and verification status."""
    features = {
        "_text_length": log1p(length("reviewText")),
        "_summary_length": log1p(length("summary")),
        "_has_text": length("reviewText") > 0,
        "_has_paragraphs": col("reviewText").contains("\n"),
        "_positive": is_positive(),
        "_negative": is_negative(),
        "_verified": col("verified"),
    }
    with_features = reviews.withColumns(
        {name: zeroifnull(value.cast("double")) for name, value in features.items()}
    )
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        with_features
    )


def sentiment_classifier(
    hashed_terms: int = 2**18, regularization: float = 0.1, max_iterations: int = 20
) -> ReviewClassifier:
    """Build a classifier that predicts positive or negative sentiment from review text."""
    featurizer = partial(_with_term_features, hashed_terms=hashed_terms)
    return ReviewClassifier(
        _label_by_rating, featurizer, regularization, max_iterations
    )


SENTIMENT = sentiment_classifier()
HELPFULNESS = ReviewClassifier(
    _label_by_votes, _with_metadata_features, regularization=0.001
)

import numpy as np
import pytest

from starloom.llm.quality import (
    drop_low_quality,
    fit_label_model,
    fit_quality_model,
    score_quality,
)
from tests.llm.corpus import (
    ODD_RECORDS,
    collect_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def generate_low_quality_text(seed):
    """Generate synthetic low-quality text by corrupting clean prose."""
    words = generate_prose(seed).split()
    corrupted_variants = (
        [f"{word.upper()}!!" for word in words],
        [f"{word}#$%" for word in words],
        [f"{word} |" for word in words],
        [words[0]] * 40 + [words[1]] * 40,
    )
    return " ".join(corrupted_variants[seed % 4])


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.6)
    model = fit_label_model(
        list("abcde"), *np.unique(votes, axis=0, return_counts=True)
    )
    np.testing.assert_allclose(list(model.accuracies.values()), accuracies, atol=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_classifies_unseen_and_edge_case_rows(spark):
    training = [
        (
            doc_id,
            (
                generate_low_quality_text(doc_id)
                if doc_id % 5 == 0
                else generate_prose(doc_id)
            ),
        )
        for doc_id in range(400)
    ]
    model = fit_quality_model(
        with_conflicting_columns(documents(spark, training + ODD_RECORDS)),
        sample_size=300,
    )
    unseen = [
        (
            n,
            (
                generate_low_quality_text(n)
                if n < 1_020
                else generate_prose(n, words=n - 1_015)
            ),
        )
        for n in range(1_000, 1_080)
    ]
    df = with_conflicting_columns(documents(spark, unseen + ODD_RECORDS))
    scores = collect_by_id(score_quality(df, model), "quality_score")
    assert all((scores[doc_id] >= 0.5) == (doc_id >= 1_020) for doc_id, _ in unseen)
    assert [scores[doc_id] for doc_id in (9_001, 9_002, 9_003)] == [0, 0, 0]
    assert min(scores[doc_id] for doc_id in (9_004, 9_006, None)) > 0.9
    filtered_df = drop_low_quality(df, model)
    assert (
        filtered_df.columns == df.columns
        and filtered_df.filter("doc_id = 9006").count() == 2
    )
    assert set(collect_by_id(filtered_df, "lang")) == {
        doc_id for doc_id, score in scores.items() if score >= 0.5
    }


def test_drops_no_rows_from_clean_corpus(spark):
    df = documents(
        spark,
        [(doc_id, generate_prose(doc_id, words=3 + doc_id)) for doc_id in range(150)],
    )
    assert drop_low_quality(df, fit_quality_model(df)).count() == 150

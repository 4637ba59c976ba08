import numpy as np

from starloom.llm import language_id
from starloom.llm.language_id import fit_language_model, identify_language
from tests.llm.corpus import (
    ODD_RECORDS,
    collect_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)

# Synthetic languages. "sr" uses two scripts, so a single centroid cannot represent it.
LANGUAGE_SYLLABLES = [
    ("en", "ba be do fi gu ka le mi no pa re si tu va wo".split()),
    ("de", "sch ung keit ein ver ach pf ie tz ber".split()),
    ("sr", "да ни ко ве ру мо ла ше ти".split()),
    ("sr", "dja nje lju šta čo vić žu kra".split()),
]


def sample(doc_ids, num_words):
    return [
        (
            n,
            generate_prose(n, num_words, LANGUAGE_SYLLABLES[n % 4][1]),
            LANGUAGE_SYLLABLES[n % 4][0],
        )
        for n in doc_ids
    ]


def test_classifies_held_out_unknown_language_and_edge_case_texts(spark):
    train_df = with_conflicting_columns(
        documents(spark, sample(range(200), 60) + ODD_RECORDS[:8])
    )
    model = fit_language_model(train_df, sample_per_language=60)
    held_out = sample(range(1_000, 1_100), 25)
    # This text starts in English but is mostly German.
    mostly_german = (
        2_000,
        generate_prose(1, 2_000)
        + " "
        + generate_prose(2, 3_000, LANGUAGE_SYLLABLES[1][1]) * 30,
    )
    unknown_language = (2_001, "ένα κείμενο στα ελληνικά")
    docs_df = with_conflicting_columns(
        documents(spark, [*held_out, mostly_german, unknown_language, *ODD_RECORDS])
    )
    predictions_df = identify_language(
        docs_df.withColumn("language", docs_df.lang), model
    )
    assert predictions_df.count() == docs_df.count()
    actual = collect_by_id(
        predictions_df, "language", "nearest_language", "language_score"
    )
    assert all(actual[doc_id][0] == language for doc_id, _, language in held_out)
    assert (actual[2_000][1], actual[9_004][0], actual[9_006][0], actual[None][0]) == (
        "de",
        "en",
        "en",
        "en",
    )
    assert actual[2_001][0] == "und" and actual[2_001][1] in model.languages
    assert {actual[doc_id] for doc_id in (9_001, 9_002, 9_003, 2**62)} == {
        ("und", "und", 0.0)
    }
    assert all(0 <= score <= 1 for *_, score in actual.values())


def test_language_is_undetermined_without_usable_training_labels(spark):
    docs_df = documents(spark, [(1, "some words", None), (2, "123", "en")])
    assert collect_by_id(
        identify_language(docs_df, fit_language_model(docs_df)), "language"
    ) == {1: "und", 2: "und"}


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    expected = language_id._count_ngrams(generate_prose(0))
    monkeypatch.setattr(language_id, "_CHARACTERS_AT_ONCE", 7)
    np.testing.assert_array_equal(
        language_id._count_ngrams(generate_prose(0)), expected
    )

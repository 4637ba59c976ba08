"""Tests for deobfuscation and toxicity scoring. All insults and their obfuscated forms are synthetic."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from starloom.llm import deobfuscation
from starloom.llm.deobfuscation import deobfuscate, fit_character_model
from starloom.llm.toxicity import (
    ToxicityModel,
    fit_noisy_or,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import (
    LONG_TEXT,
    ODD_RECORDS,
    collect_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)

INSULTS = ("idiot", "stupid", "loser", "worthless")
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "ID!OT!": "idiot",
    "s t u p i d": "stupid",
    "l.o.s.e.r": "loser",
    "stuuuuuupiiid": "stupid",
    "w0rthl3$$": "worthless",
    "5 7 u p 1 d": "stupid",
    "l" + "o" * 40 + "ser": "loser",
    "id iot": "idiot",
    "st up id": "stupid",
    "w0rth\nl3ss": "worthless",
    "lose r": "loser",
}


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        f"{generate_prose(n, 30)} {INSULTS[n % 4] if n % 5 == 0 else 'good'} {generate_prose(-n, 30)}"
        for n in range(400)
    ]
    df = with_conflicting_columns(documents(spark, [*enumerate(texts), *ODD_RECORDS]))
    return df.withColumn(
        "toxic", when(col("doc_id") < 9_004, (col("doc_id") % 5 == 0).cast("int"))
    )


@pytest.fixture(scope="module")
def characters(examples):
    return fit_character_model(examples)


def test_restores_obfuscated_words_and_preserves_plain_words(spark, characters):
    expected = {
        f"Bado, {obfuscated} kale.": f"bado {word} kale"
        for obfuscated, word in OBFUSCATED_INSULTS.items()
    }
    expected |= {
        "Good bado-kale 2024!": "good bado kale",
        None: "",
        "": "",
        "12 + 34": "",
    }
    restored_df = deobfuscate(documents(spark, enumerate(expected)), characters)
    assert collect_by_id(restored_df.drop("doc_id"), "restored_text") == expected


def test_restore_preserves_word_sentence_and_document_boundaries(characters):
    texts = [
        generate_prose("plain", 2_000),
        "привет мир",
        "xyzq idiot",
        "stu. pid",
        "stu",
        "pid",
        "qx " * 50_000 + "qx",
    ]
    assert characters.restore(pa.array(texts)).to_pylist() == [
        text.lower().replace(".", "") for text in texts
    ]


def test_restores_word_at_any_offset_in_long_token(characters):
    texts = ["-" * offset + "bado-idiot" for offset in range(92, 180)]
    assert set(characters.restore(pa.array(texts)).to_pylist()) == {"bado idiot"}


@pytest.mark.parametrize(
    "token", ["1d!0t", "g00d", "ba.d0o", "5tu_p1", "k@l3!!", "ka\t5tu\tpid"]
)
def test_viterbi_finds_minimum_cost_path(characters, token):
    emissions, costs = deobfuscation.build_lattice(
        *deobfuscation._to_code_points(pa.array([token]))
    )
    decodings_by_cost = {}
    for arcs in itertools.product(*(np.flatnonzero(row < np.inf) for row in costs)):
        path = (range(len(arcs)), arcs)
        words = "".join(
            chr(code or 32) for code in emissions[path] if code >= 0
        ).split()
        cost = costs[path].sum()
        for word in words:
            contexts = [
                sum(ord(c) << 12 * n for n, c in enumerate(word[:end][:-5:-1]))
                for end in range(len(word) + 1)
            ]
            cost += characters.cost(
                np.array(contexts), np.array([*map(ord, word), 0])
            ).sum()
        decodings_by_cost[cost] = " ".join(words)
    assert deobfuscation.decode(characters, pa.array([token])).to_pylist() == [
        decodings_by_cost[min(decodings_by_cost)]
    ]


def test_flags_obfuscated_insults_at_any_position(spark, examples, characters):
    model = fit_toxicity_model(examples, characters)
    toxic_texts = [
        *(
            f"{generate_prose(obfuscated)} {obfuscated} kale."
            for obfuscated in OBFUSCATED_INSULTS
        ),
        f"{LONG_TEXT} 1diot",
    ]
    clean_records = [(1_000 + i, generate_prose(1_000 + i)) for i in range(50)] + [
        (2_000, "An idiom worth losing.")
    ]
    df = with_conflicting_columns(
        documents(spark, [*enumerate(toxic_texts), *clean_records, *ODD_RECORDS])
    )
    scores = collect_by_id(score_toxicity(df, model), "toxicity")
    assert {doc_id for doc_id, score in scores.items() if score >= 0.5} == set(
        range(len(toxic_texts))
    )
    assert scores[9_001] == scores[9_002] == pytest.approx(model.base_rate)


def test_score_counts_each_distinct_matching_word_once(characters):
    model = ToxicityModel(characters, {"bado": 0.25, "idiot.": 0.5}, base_rate=0.0)
    expected = {
        "bado bado": 0.25,
        "bado badoka": 1 - 0.75**2,
        "idiot 1d10t": 0.5,
        "idiot bado": 0.625,
        "ka": 0,
        "": 0,
    }
    assert model.scores(pa.array(list(expected))).to_pylist() == pytest.approx(
        list(expected.values())
    )
    assert model.scores(pa.array([], pa.string())).to_pylist() == []


def test_noisy_or_discounts_term_that_only_cooccurs_with_toxic_term():
    term_ids = pa.array([[0]] * 30 + [[0, 1]] * 6 + [[]] * 100)
    probabilities, base_rate = fit_noisy_or(
        term_ids, np.arange(136) < 36, terms=2, shrinkage=1.0
    )
    assert probabilities[0] > 0.9 and probabilities[1] < 0.01 and base_rate < 0.01

import random
import struct

import pytest
import sentencepiece

from starloom.llm.piece_search import PieceAutomaton
from starloom.llm.sentence_pieces import decode_pieces, encode_pieces
from starloom.llm.vocabularies import vocabulary_path
from tests.llm.brute_force import all_segmentations
from tests.llm.corpus import (
    ODD_RECORDS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)

UNIGRAM, BPE, WORDS = 1, 2, 3


def write_small_model(directory, model_type, symbols=()):
    """Write a synthetic SentencePiece model with no byte pieces and one piece that spans a space."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text, score, piece_type=1):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([3 << 3, piece_type]),
        )

    texts = ["▁", "a", "b", "c", "▁a", "ab", "bc", "abc", "▁ca", "c▁b", "cab"]
    pieces = [
        serialize_piece("<unk>", 0, piece_type=2),
        *(serialize_piece(text, -3 - 2.0**-i) for i, text in enumerate(texts)),
    ]
    pieces += [serialize_piece(symbol, 0, piece_type=4) for symbol in symbols]
    path = directory / "small.model"
    path.write_bytes(
        b"".join(pieces)
        + encode_field(2, bytes([3 << 3, model_type]))
        + encode_field(3, encode_field(1, b"identity"))
    )
    return str(path)


def random_texts(fragments, count=400):
    rng = random.Random(3)
    return ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(count)]


def assert_matches_sentencepiece(spark, path, records):
    reference = sentencepiece.SentencePieceProcessor(model_file=path)
    df = with_conflicting_columns(documents(spark, records))
    result_df = decode_pieces(encode_pieces(df, path), path, text_column="decoded")
    assert result_df.columns == [*df.columns, "piece_ids", "decoded"]
    actual = result_df.select("text", "piece_ids", "decoded").collect()
    assert len(actual) == len(records)
    for text, ids, decoded in actual:
        assert ids == reference.encode(text or "") and decoded == reference.decode(ids)
    return actual


def test_viterbi_finds_highest_scoring_segmentation():
    rng = random.Random(1)
    pieces = sorted(
        {
            "a",
            "b",
            *("".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(20)),
        }
    )
    scores = {piece: -rng.uniform(1, 9) for piece in pieces}
    automaton = PieceAutomaton(scores, by_merging=False)
    for text in ("".join(rng.choices("ab", k=length % 11)) for length in range(200)):
        total_scores = {
            tuple(segmentation): sum(map(scores.get, segmentation))
            for segmentation in all_segmentations(text, pieces)
        }
        assert total_scores[tuple(automaton.best_pieces(text))] == pytest.approx(
            max(total_scores.values())
        )


def test_bpe_model_matches_sentencepiece_and_round_trips(spark):
    fragments = [*"aeinrst=-.\n\t\r1é漢😀\x00\U000f0000", " ", "  ", " " * 19]
    fragments += ["the", "tion", "<s>", "<0x41>", "====", "Привет"]
    actual = assert_matches_sentencepiece(
        spark, vocabulary_path(), [*enumerate(random_texts(fragments)), *ODD_RECORDS]
    )
    assert all(decoded == (text or "") for text, _, decoded in actual)


def test_unigram_model_matches_sentencepiece(spark, tmp_path):
    assert_matches_sentencepiece(
        spark,
        write_small_model(tmp_path, UNIGRAM),
        list(enumerate(random_texts("aabbcc  xé"))),
    )


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
def test_user_defined_symbols_match_sentencepiece(spark, tmp_path, kind):
    symbols = ["<mask>", "<m", "sk>a", "bca", "cé", "\n", "[*]"]
    texts = random_texts([*"aabbcc  xé<>", *symbols])
    assert_matches_sentencepiece(
        spark, write_small_model(tmp_path, kind, symbols), list(enumerate(texts))
    )


def test_self_overlapping_symbol_tie_breaking(spark, tmp_path):
    """BPE matches the symbol from the left. Unigram segmentations tie, and the longer piece is placed last."""
    records = [(count, "b" + "bb" * count) for count in range(1, 9)]
    assert_matches_sentencepiece(
        spark, write_small_model(tmp_path, BPE, ["bb"]), records
    )
    path = write_small_model(tmp_path, UNIGRAM, ["bb"])
    piece_to_id = sentencepiece.SentencePieceProcessor(model_file=path).piece_to_id
    expected = {count: piece_to_id(["▁", "b", *["bb"] * count]) for count, _ in records}
    assert (
        collect_by_id(encode_pieces(documents(spark, records), path), "piece_ids")
        == expected
    )


def test_rejects_word_model(spark, tmp_path):
    with pytest.raises(ValueError, match="unigram and BPE"):
        encode_pieces(documents(spark, []), write_small_model(tmp_path, WORDS))


def test_decodes_edge_case_ids(spark):
    id_lists = [None, [], [1, 264, 2], [264, None], [264, -1, 32_000], [264, 258]]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, piece_ids array<int>"
    )
    actual = collect_by_id(decode_pieces(df, vocabulary_path()), "text")
    assert [actual[doc_id] for doc_id in range(6)] == [
        "",
        "",
        "a",
        "a ⁇ ",
        "a ⁇  ⁇ ",
        "a\ufffd",
    ]

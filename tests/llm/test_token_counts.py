import sentencepiece
import tokenizers
from pyspark.sql.functions import trim

from starloom.llm.token_counts import count_tokens
from starloom.llm.vocabularies import vocabulary_path
from tests.helpers import assert_rows, snapshot_files
from tests.llm.corpus import (
    ODD_RECORDS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)


def test_token_counts_match_reference_tokenizers_on_edge_case_rows(spark, tmp_path):
    sp_tokenizer = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path())
    hf_tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    encoders = {
        "piece_bpe_32k.model": sp_tokenizer.encode,
        "byte_bpe_50k.json": lambda text: hf_tokenizer.encode(
            text, add_special_tokens=False
        ),
    }
    records = [
        *ODD_RECORDS,
        (1, "<s> and <|endoftext|>"),
        (1, "another text with that id"),
        (None, "without an id"),
    ]
    df = with_conflicting_columns(documents(spark, records))
    for name, encode in encoders.items():
        expected = [
            (doc_id, len((text or "").encode()), len(encode(text or "")), False)
            for doc_id, text, *_ in records
        ]
        assert_rows(count_tokens(df, vocabulary_path(name), str(tmp_path)), expected)


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    def run_with_cache(*texts):
        df = documents(spark, enumerate(texts))
        cache_hits = collect_by_id(
            count_tokens(df, vocabulary_path(), str(tmp_path), normalize=trim), "cached"
        )
        return [cache_hits[doc_id] for doc_id in range(len(texts))], spark.read.parquet(
            str(tmp_path)
        ).count()

    assert run_with_cache("one", " one ", "two") == ([False, False, False], 2)
    assert run_with_cache("two", "three", "three") == ([True, False, False], 3)
    files_before = snapshot_files(tmp_path)
    assert run_with_cache("three", "one") == ([True, True], 3)
    assert snapshot_files(tmp_path) == files_before

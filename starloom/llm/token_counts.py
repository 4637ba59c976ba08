"""Token counting with a cache keyed by content digest, so the same tokenizer never encodes a text twice."""

import hashlib
import json
from collections.abc import Callable

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, sha2, unhex

from starloom.files import Location
from starloom.llm.selection import filter_by_decisions
from starloom.llm.texts import apply_in_chunks, valid_utf8_text, text_or_empty
from starloom.llm.vocabularies import read_vocabulary
from starloom.plans.scratch import materialize
from starloom.plans.skew import find_hot_keys, skew_aware_join

_CACHE_SCHEMA = "digest binary, n_tokens long"


class TokenCounter:
    """Counts tokens with the tokenizer's own library, without BOS, EOS or added special tokens, truncation or padding.

    A ``.model`` file is loaded with sentencepiece and a ``.json`` file with tokenizers. ``version`` is a digest of the
    file and the library version.
    """

    def __init__(self, name: str, content: bytes):
        if not name.endswith((".model", ".json")):
            raise ValueError(f"a tokenizer file ends in .model or .json, unlike {name}")
        self._is_piece_model = name.endswith(".model")
        self._content = content
        self._encode = None
        library = sentencepiece if self._is_piece_model else tokenizers
        self.version = hashlib.sha256(
            f"{library.__name__} {library.__version__}\n".encode() + content
        ).hexdigest()

    def __call__(self, texts: pa.Array) -> pa.Array:
        self._encode = self._encode or self._load()
        return pa.array(
            [len(self._encode(text)) for text in texts.to_pylist()], pa.int64()
        )

    def _load(self) -> Callable:
        if self._is_piece_model:
            return sentencepiece.SentencePieceProcessor(
                model_proto=self._content
            ).encode
        config = json.loads(self._content) | {"truncation": None, "padding": None}
        tokenizer = tokenizers.Tokenizer.from_str(json.dumps(config))
        return lambda text: tokenizer.encode(text, add_special_tokens=False)


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    cache_path: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return each row's id, ``n_bytes`` in UTF-8, ``n_tokens``, and whether the count was ``cached`` before this call.

    Before counting, null becomes empty, invalid UTF-8 is replaced, and ``normalize`` is applied if given. The content's
    SHA-256 and the tokenizer version are looked up in the Parquet table at ``cache_path``. For each cache miss, one
    document is encoded in its existing partition, and the counts are appended to the cache. Entries are independent, so
    a rerun reuses the partial results of an interrupted run, and duplicate entries are harmless.

    Null and empty texts have zero bytes and zero tokens. Duplicate rows and rows with a null id are counted as usual.
    """
    spark = documents.sparkSession
    counter = TokenCounter(tokenizer_path, read_vocabulary(spark, tokenizer_path))
    cache = Location(spark, cache_path) / f"tokenizer={counter.version}"
    content = (
        normalize(valid_utf8_text(text_column))
        if normalize
        else valid_utf8_text(text_column)
    )
    byte_count = octet_length(text_or_empty(text_column)).cast("long")
    texts = documents.select(
        col(id_column).alias("id"), content.alias("text"), byte_count.alias("n_bytes")
    )
    digest = unhex(sha2("text", 256)).alias("digest")

    digests = materialize(texts.select("id", "n_bytes", digest), "content-digests")
    unique_digests = digests.groupBy("digest").agg(
        F.min("id").alias("first_id"), count("*").alias("copies")
    )
    unique_digests = unique_digests.join(
        _read_cached_counts(cache), "digest", "left"
    ).withColumn("cached", col("n_tokens").isNotNull())
    unique_digests = materialize(unique_digests.drop("n_tokens"), "distinct-contents")
    hot_keys = find_hot_keys(unique_digests, ["digest"], "copies")

    if not unique_digests.filter(~col("cached")).isEmpty():
        is_miss = ~col("cached") & col("id").eqNullSafe(col("first_id"))
        misses = filter_by_decisions(
            texts.drop("n_bytes"),
            skew_aware_join(digests, unique_digests, ["digest"], hot=hot_keys),
            is_miss,
            "id",
        )
        new_counts = misses.select(
            digest, apply_in_chunks(counter, col("text"), "long").alias("n_tokens")
        )
        new_counts.hint("rebalance").write.mode("append").parquet(cache.path)

    counts = unique_digests.select("digest", "cached").join(
        _read_cached_counts(cache), "digest"
    )
    document_counts = skew_aware_join(digests, counts, ["digest"], hot=hot_keys)
    return document_counts.select(
        col("id").alias(id_column), "n_bytes", "n_tokens", "cached"
    )


def _read_cached_counts(cache: Location) -> DataFrame:
    spark = cache.spark
    entries = spark.read.schema(_CACHE_SCHEMA).parquet(
        *([cache.path] if cache.exists() else [])
    )
    return entries.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))

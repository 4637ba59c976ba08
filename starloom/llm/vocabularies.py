"""Utilities for locating and reading public tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import SparkSession

from starloom.files import Location

PIECE_MODEL = "piece_bpe_32k.model"


def vocabulary_path(name: str = PIECE_MODEL, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return f"{directory}/{name}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from a local path or Hadoop URI. Tasks receive the contents rather than the path."""
    return (
        Location(spark, path).read_bytes() if "://" in path else Path(path).read_bytes()
    )

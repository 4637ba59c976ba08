"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id",
    "slot",
    "bits",
    "wanted",
    "digest",
    "node",
    "size",
    "copies",
    "kept",
    "draw",
    "votes",
    "count",
)

_SYLLABLES = "ba be do fi gu ka le mi no pa re si tu va wo".split()


def generate_prose(seed, words=80, syllables=_SYLLABLES):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    ]
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, words, 9)
    )


def documents(spark, records):
    """Create a documents DataFrame from tuples of id, text and, optionally, language and source."""
    padded = [(*record, None, None)[:4] for record in records]
    columns = {
        field.split()[0]: [row[i] for row in padded]
        for i, field in enumerate(DOCUMENT_SCHEMA.split(", "))
    }
    return spark.createDataFrame(pa.table(columns), DOCUMENT_SCHEMA).coalesce(2)


def with_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def collect_by_id(df, *columns):
    """Collect the given columns into a dict keyed by the DataFrame's first column."""
    rows = df.select(df.columns[0], *columns).collect()
    return {row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows}


LONG_TEXT = generate_prose("long", 90_000)
ODD_RECORDS = [
    (9_001, None, None, None),
    (9_002, "", "en", ""),
    (9_003, " \t\n\x0b\x0c\r ", "en", "web"),
    (9_004, LONG_TEXT, "en", "web"),
    (9_005, "a" * 50_000, None, "web"),
    (9_006, generate_prose("twice"), "en", None),
    (9_006, generate_prose("twice"), "en", None),
    (None, generate_prose("no id"), "en", "web"),
    (-9_007, "İstanbul ÀÉ 😀 漢字\x00 no\xa0break 123", "tr", "books"),
    (2**62, "12 + 34 = 46", "en", "books"),
]

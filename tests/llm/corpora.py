"""Small test corpora. All text is synthetic, generated from random syllables."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SYLLABLES = "ka lo mi ner tas vu en ot ri sha pel do é qui ba ßu".split()
_COMMON_WORDS = "the of and to in a is that".split()

# Column names that the operators use internally, plus some that need escaping.
COLLIDING_COLUMN_NAMES = [
    *"row row_key text_key size kept Node rank group part draw copies origin tag label".split(),
    *"words spans point score content payload first dotted.name back`tick".split(),
]


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences and lines of synthetic words."""
    rng = random.Random(seed)
    pieces = []
    starts_sentence = True
    for _ in range(n_words):
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.3 else synthetic_word
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 6, 3])[0]
        pieces.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = "." in separator
    return "".join(pieces).strip()


def make_unique_words(prefix: str, count: int) -> list[str]:
    """Return `count` distinct words with the given prefix."""
    return [f"{prefix}{i}" for i in range(count)]


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_df(spark, rows, **types) -> DataFrame:
    """Build a DataFrame from tuples in up to three partitions. Missing trailing values are null."""
    schema = pa.schema(list(types.items()))
    table = pa.Table.from_pylist(
        [dict(zip(types, row, strict=False)) for row in rows], schema
    )
    return spark.createDataFrame(table).coalesce(3)


def documents(spark, rows) -> DataFrame:
    """Build documents from `(doc_id, text, lang, source)`, adding columns with colliding names."""
    docs = make_df(
        spark, rows, doc_id="int64", text="string", lang="string", source="string"
    )
    return with_colliding_columns(docs)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES])


def to_sorted_tuples(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def assert_columns_preserved(result: DataFrame, docs: DataFrame) -> None:
    assert result.dtypes[: len(docs.columns)] == docs.dtypes
    assert all(
        row[name] == name for row in result.take(1) for name in COLLIDING_COLUMN_NAMES
    )


def assert_no_python_udfs(result: DataFrame) -> None:
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|InArrow|InPandas", plan)

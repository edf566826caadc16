"""Counts that describe the shape of a text, computed within its row by built-in functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barvault.llm.arrays import let
from barvault.llm.documents import WHITESPACE, text_or_empty, words

_DOUBLING_STEPS = (1, 2, 4)
REPEAT_WINDOW = 2 * _DOUBLING_STEPS[-1]


def text_statistics(docs: DataFrame, *keep: Column | str) -> DataFrame:
    """The columns `keep` and these counts, which are all 0 for a null or wordless `text`.

    - `n_words`, `n_distinct_words`, and `word_chars`, the code points in words;
    - `n_letters`, `n_capitals`, and `n_symbols`, the characters `#*$%&|<>`;
    - `n_lines` that have a word, and `n_dup_lines`, those equal to an earlier one;
    - `n_repeat_words`, the words in any run of eight that occurs more than once in the text.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]"))
    pieces = (
        docs.select(F.struct(*keep).alias("kept"), text_or_empty().alias("text"))
        .select("kept", "text", words(F.col("text")).alias("words"))
        .select(
            "kept",
            lines.alias("lines"),
            F.length(F.concat_ws("", "words")).alias("word_chars"),
            # One pass takes out the bulk of a text, so that each count has little left to search.
            F.regexp_replace("text", f"[a-z{WHITESPACE}]++", "").alias("unusual"),
            F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
        )
    )
    counts = {
        "n_words": F.size("hashes"),
        "n_distinct_words": F.size(F.array_distinct("hashes")),
        "word_chars": F.col("word_chars"),
        "n_letters": F.col("word_chars") - _count_characters(r"[^\p{L}\p{M}]"),
        "n_capitals": _count_characters(r"\p{Lu}"),
        "n_symbols": _count_characters("[#*$%&|<>]"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": let(_hash_windows(F.col("hashes")), _count_words_in_repeats),
    }
    return pieces.select(
        "kept.*", *[x.cast("long").alias(name) for name, x in counts.items()]
    )


def _count_characters(pattern: str) -> Column:
    return F.regexp_count("unusual", F.lit(pattern))


def _hash_windows(hashes: Column) -> Column:
    """A hash for every window, from those of words, of pairs and of runs of four.

    It is the exclusive or of the words' hashes, each shifted by its place in the window. That
    leaves 57 good bits, and costs far less than hashing again.
    """

    def paired(runs: Column, reach: int) -> Column:
        def pair_up(items: Column) -> Column:
            count = F.greatest(F.size(items) - reach, F.lit(0))
            left = F.slice(items, 1, count)
            right = F.slice(items, 1 + reach, count)
            return F.zip_with(
                left, right, lambda a, b: a.bitwiseXOR(F.shiftleft(b, reach))
            )

        return let(runs, pair_up)

    for reach in _DOUBLING_STEPS:
        hashes = paired(hashes, reach)
    return hashes


def _count_words_in_repeats(windows: Column) -> Column:
    """How many words the repeated windows cover. Most texts have none, and are spared the sort."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            before, after = (F.get(ordered, at + step)["hash"] for step in (-1, 1))
            return (entry["hash"] == before) | (entry["hash"] == after)

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        news = F.transform(
            starts,
            lambda start, at: F.least(
                start - F.get(starts, at - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(news, F.lit(0), lambda total, new: total + new)

    entries = F.transform(
        windows, lambda x, at: F.struct(x.alias("hash"), at.alias("start"))
    )
    n_covered = let(let(F.sort_array(entries), repeated_starts), covered)
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), n_covered
    ).otherwise(0)

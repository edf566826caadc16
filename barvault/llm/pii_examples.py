"""Generate synthetic PII training examples for an unlabelled corpus.

Synthetic PII and hard negatives, such as dates, ISBNs and prices, are inserted into excerpts of
the corpus itself. The label of many templates depends on the preceding keyword, so a model has to
learn both format and context.
"""

import math
import string
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barvault.llm.batches import get_shuffle_partitions
from barvault.llm.documents import text_or_empty
from barvault.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    KINDS,
    NON_PII_KEYWORDS,
    luhn_sum,
)

# Each template placeholder is replaced with one random character. `!` is a valid Luhn check digit
# and `?` an invalid one. If only part of a template is PII, it is enclosed in `<` and `>`.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "^": "01234",
    "&": "0123456789abcdef",
    "~": string.ascii_lowercase,
}

# Templates that are PII in any context.
_ALWAYS_PII_TEMPLATES = {
    "email": [
        "~~~~.~~~@~~~~~~.com",
        "~~~~~ [at] ~~~~~~~ [dot] org",
        "~~~(at)~~~~(dot)de",
        "~~.~~~~##[at]~~~~~.net",
        "~~~~ at ~~~~~~ dot com",
        "~~~ AT ~~~ DOT ~~~~ DOT edu",
        "~~~~~~ @ ~~~~~.fr",
        "~~~~#@~~~~~[.]io",
        "~~~~ {at} ~~~~~ {dot} ~~",
    ],
    "ip": [
        "1##.%#.2^#.%",
        "2001:db8::&&&&",
        "2001:&&&:&&&&::&&&&:&&&:&&&&",
        "2a0#:&&&&:&::&&",
        "fe80::&&&&:&&&&:&&&&:&&&&",
        "2&&&:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&",
        "fd&&::%",
        "2&&&:&&&:0:&:&&&:&&&&:&&:&",
        "1##[.]%#[.]#[.]%#",
        "%#.1##.1##[.]%",
    ],
    "card": [
        "###############!",
        "4### #### #### ###!",
        "5###.####.####.###!",
        "####.####.####.###!",
        "34############!",
        "37## ###### ####!",
        "37##-######-####!",
        "<###############!> ###############?",
        "<4### #### #### ###!> 0% 2# ###",
        "<###############!> %#",
    ],
    "phone": [
        "+1 (###) ###-####",
        "+44 20 #### ####",
        "(###) ###-####",
        "(%##)###-####",
        "(0##) #### ####",
        "1-8##-###-####",
        "1 (%##) ###-####",
        "0# ## ## ## ##",
        "0#.##.##.##.##",
        "<+1 (###) ###-####> ###############?",
    ],
}
# Templates that are PII unless preceded by a non-PII keyword.
_DEFAULT_PII_TEMPLATES = {
    "phone": [
        "###-###-####",
        "1##-###-####",
        "###.###.####",
        "%## ### ####",
        "0%# #### ####",
        "0%### ######",
        "0%# ########",
        "01##-#######",
    ],
}
# Templates that are PII only when preceded by a context keyword for their kind.
_CONTEXTUAL_PII_TEMPLATES = {
    "card": ["4##############?", "5### #### #### ###?", "4###-####-####-###?"],
    "phone": ["%#########", "0##########", "%##-####", "%## ### ###"],
}
# Templates that are never PII: prices, versions, code, key fingerprints, ISBNs, times and dates.
_NON_PII_TEMPLATES = {
    "email": [
        "~~~~ @ %.##",
        "%# @ %#.##",
        "~~~~~ [at] 1#.^#",
        "~~~~~~ @ %.#.#",
        "~~~~ @ ~~~~.Then",
        "~~~~ at the dot ~~~~~~~",
        "~~~~~ at a dot ~~~~",
        "~~~ at ~~~~ dot and",
    ],
    "ip": [
        "%.#.%###.##",
        "1#.0.1####.###",
        "%.#.#.9##",
        "9##.%#.#.#",
        "~~~[%::%]",
        "%#::%",
        "a&&::b&&",
        "face::add",
        "&&:&&:&&:&&:&&:&&:&&:&&",
        "1#:^#:^#",
        "%[.]#[.]#[.]9##",
    ],
    "card": [
        "978-#-##-######-#",
        "978##########",
        "1############",
        "1##############?",
        "9##############?",
        "35############!",
        "20##0%1#1#^#^#",
        "19## 19## 20## 20#?",
        "%# %# %# %# %# %# %#",
        "0.##############",
        "###################!",
        "#### #### #### #### #### ###!",
        "# # # # # # # # # # # # # # # # # # # # # # # !",
    ],
    "phone": [
        "0%.0%.19##",
        "0%/1#/20##",
        "0%-2#-20##",
        "0%.^#",
        "1#########",
        "%# ### ###",
        "%#.###.###",
        "+%.##",
        "+% ###",
        "+%#.#",
        "20##-0%-1#",
        "%.##########",
        "0####-####",
        "20## 20## 20##",
        "%### %### %###",
        "%#.### 1##.###",
        "20##-0%-1# 1#:^#",
    ],
}

_KEYWORD_SUFFIXES = [" ", " ", " ", ": ", " is ", " at ", " me on ", " no. "]
_VALUE_SUFFIXES = [" ", " ", " ", ", ", ". ", "\n", ") ", "!! "]
_CONTEXT_CHARS = 48
_SEPARATOR = "|"


def generate_synthetic_examples(
    docs: DataFrame, min_examples: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate a short `text` containing a synthetic value for each document, with a new `doc_id`.

    If the value is PII, `kind`, `start` and exclusive `end` label it; otherwise they are null.
    A small corpus yields several examples per document to reach `min_examples`. Digits and address
    punctuation are stripped from the excerpts, so real PII is not learned as a negative. Null or
    empty text yields a value without context, duplicate rows yield identical examples, and an
    empty table yields none.
    """
    examples_per_doc = math.ceil(min_examples / max(docs.count(), 1))
    source_hash = F.xxhash64("doc_id", "text")
    length = F.length(text_or_empty())
    texts = docs.select(
        source_hash.alias("origin"),
        text_or_empty().alias("text"),
        length.alias("length"),
    )
    replicated = texts.withColumn(
        "number", F.explode(F.sequence(F.lit(1), F.lit(examples_per_doc)))
    )
    replicated = replicated.withColumn(
        "doc_id", F.xxhash64("origin", "number", F.lit(seed))
    )
    excerpt = F.substring(
        "text", 1 + _draw("place", F.col("length") + 1), 2 * _CONTEXT_CHARS
    )
    excerpts = replicated.select(
        "doc_id", F.regexp_replace(excerpt, "[0-9@:<>]", "").alias("excerpt")
    )

    kinds, templates, keyword_lists = zip(*_iter_template_cases(), strict=True)
    case_index = _draw("case", F.lit(len(templates)))
    keywords = F.split(
        _string_array_literal([" ".join(words) for words in keyword_lists])[case_index],
        " ",
    )
    segments = [
        F.left("excerpt", F.lit(_CONTEXT_CHARS)),
        F.lit(" "),
        keywords[_draw("cue", F.size(keywords))],
        _random_choice(_KEYWORD_SUFFIXES, "after cue"),
        F.col("value"),
        _random_choice(_VALUE_SUFFIXES, "after value"),
        F.substring("excerpt", _CONTEXT_CHARS + 1, _CONTEXT_CHARS),
    ]
    annotated = (
        excerpts.repartition(get_shuffle_partitions(docs))
        .withColumn(
            "value", _fill_template(_string_array_literal(templates)[case_index])
        )
        .withColumn("value", _with_check_digit("!", 0))
        .withColumn("value", _with_check_digit("?", 1))
        .withColumn("marked", F.concat(*segments))
    )
    is_pii = F.col("marked").contains("<")
    return annotated.select(
        "doc_id",
        F.translate("marked", "<>", "").alias("text"),
        F.when(is_pii, _string_array_literal(kinds)[case_index]).alias("kind"),
        F.when(is_pii, F.instr("marked", "<") - 1).alias("start"),
        F.when(is_pii, F.instr("marked", ">") - 2).alias("end"),
    )


def _iter_template_cases() -> Iterator[tuple[str, str, list[str]]]:
    """Yield (kind, template, possible preceding keywords), with any PII enclosed in `<` and `>`."""
    for kind in KINDS:
        pii_keywords = [
            *CONTEXT_KEYWORDS[kind],
            *(f"{word},{CONTEXT_KEYWORDS[kind][0]}" for word in NON_PII_KEYWORDS[:3]),
        ]
        for n_pii_contexts, templates in enumerate(
            [
                _NON_PII_TEMPLATES,
                _CONTEXTUAL_PII_TEMPLATES,
                _DEFAULT_PII_TEMPLATES,
                _ALWAYS_PII_TEMPLATES,
            ]
        ):
            for template in templates.get(kind, []):
                annotated = template if "<" in template else f"<{template}>"
                for context_index, keywords in enumerate(
                    [pii_keywords, [""], NON_PII_KEYWORDS]
                ):
                    yield kind, (
                        annotated if context_index < n_pii_contexts else template
                    ), keywords


def _draw(salt: Column | str, n_choices: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(salt)), n_choices).cast("int")


def _string_array_literal(values: Sequence[str]) -> Column:
    return F.split(F.lit(_SEPARATOR.join(values)), f"[{_SEPARATOR}]")


def _random_choice(choices: Sequence[str], salt: str) -> Column:
    return _string_array_literal(choices)[_draw(salt, F.lit(len(choices)))]


def _fill_template(template: Column) -> Column:
    alphabets = F.map_from_arrays(
        _string_array_literal(_PLACEHOLDER_ALPHABETS),
        _string_array_literal(_PLACEHOLDER_ALPHABETS.values()),
    )

    def fill_placeholder(char: Column, i: Column) -> Column:
        choices = F.coalesce(F.try_element_at(alphabets, char), char)
        return F.substring(choices, 1 + _draw(i, F.length(choices)), 1)

    return F.concat_ws("", F.transform(F.split(template, ""), fill_placeholder))


def _with_check_digit(placeholder: str, target_checksum: int) -> Column:
    number = F.translate(
        F.regexp_extract("value", f"([0-9 .-]*)[{placeholder}]", 1), " .-", ""
    )
    check_digit = F.pmod(
        target_checksum - luhn_sum(F.concat(number, F.lit("0"))), F.lit(10)
    )
    return F.replace("value", F.lit(placeholder), check_digit.cast("string"))

"""Candidate span generation and feature extraction for PII detection.

Patterns use possessive quantifiers and lookbehinds, so matching runs in linear time and cannot
overflow the stack on any input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barvault.llm.arrays import let, prefix_scan

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_AT = r"(?: ?[\[({](?i:at)[\])}] ?| @ )"
_SPELLED_DOT = r"(?: ?[\[({](?i:dot|\.)[\])}] ?| (?:dot|DOT) )"
_DOT = rf"(?:\.|{_SPELLED_DOT})"
_IPV6_GROUP = r"\p{XDigit}{1,4}+"

# Well-formed leftmost matches of these patterns are always PII, regardless of the model score.
_BASE_PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": "[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# These match alternative formats, and numbers that are adjacent to other numbers.
_WIDER_PATTERNS = [
    (
        "email",
        rf"(?<!{_LOCAL_PART}){_LOCAL_PART}++(?:{_AT}|(?:@| at | AT )(?={_DOMAIN_LABEL}{_SPELLED_DOT}))"
        rf"{_DOMAIN_LABEL}(?:{_DOT}{_DOMAIN_LABEL})++",
    ),
    (
        "ip",
        rf"(?<![\w:]){_IPV6_GROUP}(?:(?::{_IPV6_GROUP}){{7}}|(?::{_IPV6_GROUP}){{0,5}}+:(?::{_IPV6_GROUP}){{1,6}}+)"
        r"(?!\w|:\w)",
    ),
    (
        "ip",
        r"(?<![0-9])(?=[0-9.]{1,11}+\[)[0-9]{1,3}+(?:(?:\.|\[\.\])[0-9]{1,3}+){3}(?![0-9])",
    ),
    (
        "card",
        "(?<![0-9])[0-9]{4}(?:[0-9]{9,15}|(?:[ .-][0-9]{4}){3}|[ .-][0-9]{6}[ .-][0-9]{4,5})"
        "(?![0-9])",
    ),
    (
        "phone",
        r"\+[0-9]{1,3}(?:[ .-]?\([0-9]{1,4}\))?(?:[ .-]?[0-9]{2,4}){1,3}[0-9](?![0-9])",
    ),
    ("phone", r"\+[0-9]{1,3}[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])"),
    (
        "phone",
        r"(?<![0-9])(?:(?:1[ .-])?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}"
        r"|0[0-9]{1,4}(?:[ ./-][0-9]{2,8}){1,4}|[0-9]{3}-[0-9]{4}|[0-9]{10,11})(?![0-9])",
    ),
]

# Text that fails a kind's prefilter has no candidates of that kind, so its patterns are skipped.
_PREFILTER_PATTERNS = {
    "email": r"[@\[({]| dot | DOT ",
    "ip": r"[0-9][.\[]|:\p{XDigit}",
    "card": "[0-9]",
    "phone": "[0-9]",
}

# Preceding keywords that indicate each kind of PII, and those that indicate a non-PII number.
CONTEXT_KEYWORDS = {
    "email": "email e-mail mail contact write courriel correo".split(),
    "ip": "ip ipv6 host server client address".split(),
    "card": "card visa mastercard amex karte carte tarjeta".split(),
    "phone": "phone tel call dial text reach cell mobile fax telefon téléphone teléfono".split(),
}
NON_PII_KEYWORDS = "order invoice isbn version serial tracking ref sku build part item ticket id".split()
# The most common top-level domains, and the card number prefixes of the major issuers.
_TOP_LEVEL_DOMAINS = (
    "com|org|net|edu|gov|info|io|co|eu|us|uk|de|fr|es|nl|ch|ca|au|br|ru|cn|jp"
)
_CARD_ISSUER_PREFIXES = "4|5[1-5]|3[47]|6011|65"
_CONTEXT_CHARS = 32


def find_candidate_spans(text: Column) -> Column:
    """Return an array of the spans matched by any pattern. Spans may overlap or coincide.

    Each span has `kind`, an index into `KINDS`; `start` and exclusive `end` in code points; its
    `value`; the context `before` and `after` it; and `from_base`, whether a base pattern matched.
    """
    pattern_specs = [(kind, pattern, True) for kind, pattern in _BASE_PATTERNS.items()]
    pattern_specs += [(kind, pattern, False) for kind, pattern in _WIDER_PATTERNS]

    def scan_patterns(prefilter_flags: Column) -> Column:
        return F.array_compact(
            F.array(*[_scan(text, prefilter_flags, *spec) for spec in pattern_specs])
        )

    prefilter_flags = F.array(
        *[text.rlike(_PREFILTER_PATTERNS[kind]) for kind in KINDS]
    )
    candidates = F.flatten(
        F.transform(let(prefilter_flags, scan_patterns), _compute_match_offsets)
    )
    may_contain_pii = (
        text.rlike(r"[0-9@\[({:]") | text.contains(" dot ") | text.contains(" DOT ")
    )
    return F.when(may_contain_pii, candidates).otherwise(F.array())


def is_well_formed(span: Column) -> Column:
    """Check that the whole span is a valid address or number of its kind, including any check digit."""
    value = span["value"]
    digits = _extract_digits(span["value"])
    checks = {
        "email": F.lit(True),
        "ip": value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}"),
        "card": F.length(digits).between(16, 19) & (luhn_sum(digits) == 0),
        "phone": F.length(digits).between(8, 15),
    }
    return _select_by_kind(
        span,
        {k: value.rlike(rf"^(?:{_BASE_PATTERNS[k]})\z") & checks[k] for k in KINDS},
    )


def features(span: Column) -> Column:
    """Build a feature vector of small integers: `_context_features`, then format features."""
    value = span["value"]
    digits = _extract_digits(span["value"])
    count_patterns = ["[0-9]", "[A-Za-z]", "[0-9]+", " ", r"\.", "-", ":", "[()]", "@"]
    feature_cols = [
        *_context_features(span),
        span["kind"],
        F.length(value),
        *[F.regexp_count(value, F.lit(pattern)) for pattern in count_patterns],
        *[
            F.length(F.regexp_extract(text, r"^\w*+", 0))
            for text in (value, F.reverse(value))
        ],
        luhn_sum(digits) == 0,
        digits.rlike(f"^(?:{_CARD_ISSUER_PREFIXES})"),
        value.startswith("+"),
        *[digits.startswith(digit) for digit in "01"],
        value.rlike("25[6-9]|2[6-9][0-9]|[3-9][0-9]{2}|[0-9]{4}"),
        value.rlike(r"([0-9])\1{5}"),
        value.rlike(rf"\b(?:{_TOP_LEVEL_DOMAINS})\z"),
    ]
    return F.array(
        *[F.least(feature.cast("int"), F.lit(255)) for feature in feature_cols]
    )


def luhn_sum(digits: Column) -> Column:
    """Compute a card number's Luhn checksum, from 0 to 9. It is 0 if the check digit is valid."""
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        F.split(F.reverse(digits), "").try_cast("array<int>"),
        lambda digit, i: F.when(i % 2 == 1, F.get(doubled, digit)).otherwise(digit),
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10


def _context_features(span: Column) -> list[Column]:
    before, after = span["before"], span["after"]
    return [
        _select_by_kind(
            span,
            {kind: _contains_keyword(before, CONTEXT_KEYWORDS[kind]) for kind in KINDS},
        ),
        _contains_keyword(before, NON_PII_KEYWORDS),
        before.rlike(r"[\p{L}\p{N}]\z"),
        before.rlike(r"[0-9][.,/-]\z|\+[0-9 ]*\z"),
        before.rlike(r"[0-9] \z"),
        after.rlike(r"^[\p{L}\p{N}]"),
        after.rlike("^[.,/-][0-9]"),
        after.rlike("^ [0-9]"),
    ]


def _scan(
    text: Column, prefilter_flags: Column, kind: str, pattern: str, from_base: bool
) -> Column:
    """Return one pattern's matches and the text between them, or null if nothing matches."""

    def build_scan_result(values: Column) -> Column:
        scan_result = F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            F.lit(from_base).alias("from_base"),
            values.alias("values"),
            F.split(text, pattern).alias("gaps"),
        )
        return F.when(F.size(values) > 0, scan_result)

    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    return F.when(prefilter_flags[KINDS.index(kind)], let(matches, build_scan_result))


def _compute_match_offsets(scan_result: Column) -> Column:
    """Build spans from cumulative match and gap lengths, since Spark does not return offsets."""
    values = scan_result["values"]
    gaps = scan_result["gaps"]

    def build_spans(ends: Column) -> Column:
        return F.transform(
            values,
            lambda value, i: F.struct(
                scan_result["kind"].alias("kind"),
                (ends[i] - F.length(value)).alias("start"),
                ends[i].alias("end"),
                value.alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
                scan_result["from_base"].alias("from_base"),
            ),
        )

    segment_lengths = F.transform(
        values, lambda value, i: F.length(gaps[i]) + F.length(value)
    )
    return let(prefix_scan(segment_lengths, lambda x, acc: x + acc), build_spans)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _contains_keyword(context: Column, keywords: list[str]) -> Column:
    return context.rlike(rf"(?iu)\b(?:{'|'.join(keywords)})\b")


def _select_by_kind(span: Column, cases: dict[str, Column]) -> Column:
    return F.coalesce(
        *[F.when(span["kind"] == KINDS.index(k), x) for k, x in cases.items()]
    )

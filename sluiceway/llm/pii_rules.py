"""PII matching rules: patterns for certain matches, candidate patterns and candidate features.

Quantifiers are possessive or bounded, and a match can only start at the beginning of a run of its characters.
Matching therefore takes linear time and constant stack space, even on a megabyte of digits or letters.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluiceway.llm.arrays import let, running

KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "secret")
CONTEXT_BEFORE, CONTEXT_AFTER = 32, 12


@dataclass(frozen=True)
class Pattern:
    """A `regex` for one `kind` of PII, evaluated only on texts that match the cheaper `hint` prefilter."""

    kind: str
    hint: str
    regex: str


_DIGIT = "[0-9]"
_AT = r"@|\[at\]|\(at\)| dot "
ANY_HINT = f"{_DIGIT}|{_AT}"

CERTAIN_PATTERNS = (
    Pattern(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Pattern("ip", _DIGIT, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    Pattern("card", _DIGIT, r"[0-9](?:[ -]?[0-9])++"),
    Pattern("phone", r"\+", r"\+[0-9][ ().0-9-]+[0-9]"),
)

CANDIDATE_PATTERNS = (
    # Email addresses that are obfuscated, contain spaces or lack a top-level domain.
    Pattern(
        "email",
        _AT,
        r"(?<![\w.%+-])[\w.%+-]{1,64}+(?: ?(?:@|\[at\]|\(at\)) ?| at (?=[\w-]{1,63} dot ))"
        r"[\w-]{1,63}+(?:(?:\.| ?\[dot\] ?| ?\(dot\) ?| dot )[\w-]{1,63}+){0,6}",
    ),
    Pattern("ip", _DIGIT, r"(?<!\d)\d{1,3}(?:(?:\.|\[\.\])\d{1,3}){3}(?!\d)"),
    Pattern("ip", ":", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])"),
    # Card numbers that are mistyped, dot-separated or adjacent to another number.
    Pattern(
        "card",
        _DIGIT,
        r"(?<!\w)(?:\d{13,19}|\d{4}([ .-])\d{4,6}\1\d{4,5}(?:\1\d{4})?)(?!\w)",
    ),
    Pattern(
        "phone",
        _DIGIT,
        r"(?<!\w)(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ ./-]?\d{3,4}[ .-]?\d{3,4}|0\d(?:[ .]\d\d){4})(?!\w)",
    ),
    Pattern(
        "iban", _DIGIT, r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?(?!\w)"
    ),
    Pattern("ssn", _DIGIT, r"(?<!\w)\d{3}([ -]?)\d\d\1\d{4}(?!\w)"),
    Pattern("secret", _DIGIT, r"(?<![\w-])(?=[A-Za-z_-]*+\d)[\w-]{20,}+"),
)

# Binary features, defined as regexes over a candidate's value and the context before and after it.
FORMAT_FEATURES = {
    "only_digits": r"^\d+$",
    "leading_plus": r"^\+",
    "leading_zero": "^0",
    "card_issuer": "^[3-6]",
    "book_prefix": "^97[89]",
    "bracket": r"[(\[]",
    "space": " ",
    "hyphen": "-",
    "dot": r"\.",
    "byte_overflow": r"(?<!\d)(?:25[6-9]|2[6-9]\d|[3-9]\d\d)(?!\d)",
    "many_colons": "::|(?::[^:]*+){7}",
    "date": r"^(?:19|20)\d\d[./-]?(?:0[1-9]|1[0-2])[./-]?[0-3]\d",
    "phone_grouping": r"\d{3}\)?[ .-]\d{3}[ .-]\d{4}$",
    "upper_case": "[A-Z]",
    "lower_case": "[a-z]",
    "hexadecimal": r"^\p{XDigit}++$",
    "joined_words": r"(?:^|[-_])[a-z]{3,}+[-_][a-z]{3,}+(?:$|[-_])",
    "key_prefix": "^(?:AKIA|gh[pousr]_|[sp]k[-_]|xox[abp]-)",
    "domain_ending": r"(?:\.|dot\W{1,2})[A-Za-z]{2,12}$",
}
BEFORE_FEATURES = {
    "contact_cue": r"(?iu)\b(?:call|phone|tel|tél|telefon|teléfono|mobile|cell|fax|contact|reach|e?-?mail|write)\b",
    "payment_cue": r"(?iu)\b(?:card|visa|mastercard|amex|iban|account|pay|karte|konto|carte|tarjeta)\b",
    "network_cue": r"(?iu)\b(?:ip|host|server|client|address|login)\b",
    "identity_cue": r"(?iu)\b(?:ssn|social security|taxpayer)\b",
    "secret_cue": r"(?i)(?:token|secret|key|password|passwd|bearer)\W{1,5}$",
    "harmless_cue": (
        r"(?iu)\b(?:order|invoice|tracking|serial|part|isbn|version|build|release|section|commit|checksum|sha\d*|md5"
        r"|request|timestamp|total|population|ticket)\b"
    ),
    "assigned": r"""[=:] ?["']?$""",
    "continues_number": r"\d[ .,/-]$",
    "in_path": r"[/#$€£]$",
}
AFTER_FEATURES = {
    "number_continues": r"^[ .,/-]\d",
    "unit": r"(?iu)^ ?(?:bytes|ms|km|people|views|usd|eur)\b",
    "file_ending": r"^\.[a-z]{2,4}\b",
}
DIGIT_COUNTS = (8, 9, 10, 11, 13, 14, 15, 16, 17)


def find_matches(text: Column, patterns: Sequence[Pattern]) -> Column:
    """Return each pattern's leftmost non-overlapping matches: `kind`, `start`, `end`, `value`, `before` and `after`.

    Character offsets are zero-based and derived from the lengths of the matches and the gaps between
    them. Matches of different patterns may overlap.
    """

    def search_pattern(pattern: Pattern) -> Column:
        values_expr = F.when(
            text.rlike(pattern.hint),
            F.regexp_extract_all(text, F.lit(pattern.regex), 0),
        )
        gaps = F.split(text, pattern.regex).alias("gaps")
        kind = F.lit(pattern.kind).alias("kind")
        return let(
            values_expr,
            lambda values: F.when(
                F.size(values) > 0, F.struct(kind, values.alias("values"), gaps)
            ),
        )

    def locate_matches(search_result: Column) -> Column:
        values = search_result["values"]
        gaps = search_result["gaps"]

        def make_match_builder(ends: Column) -> Callable[[Column, Column], Column]:
            return lambda value, i: F.struct(
                search_result["kind"].alias("kind"),
                (ends[i + 1] - F.length(value)).alias("start"),
                ends[i + 1].alias("end"),
                value.alias("value"),
                F.right(
                    F.concat_ws("", F.get(values, i - 1), gaps[i]),
                    F.lit(CONTEXT_BEFORE),
                ).alias("before"),
                F.left(
                    F.concat_ws("", gaps[i + 1], F.get(values, i + 1)),
                    F.lit(CONTEXT_AFTER),
                ).alias("after"),
            )

        strides = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return let(
            running(strides, lambda end, stride: end + stride),
            lambda ends: F.transform(values, make_match_builder(ends)),
        )

    return F.flatten(
        F.transform(
            F.filter(F.array(*map(search_pattern, patterns)), F.isnotnull),
            locate_matches,
        )
    )


def is_valid(match: Column) -> Column:
    """Return whether a `CERTAIN_PATTERNS` match passes validation for its kind."""
    kind, value = match["kind"], match["value"]
    digits = _extract_digits(value)
    return (
        F.when(
            kind == "ip",
            F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255),
        )
        .when(kind == "card", F.length(digits).between(14, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(True)
    )


def features(match: Column) -> Column:
    """Encode a candidate's kind, format and context features as a bitmask."""

    def build_bitmask(digits: Column) -> Column:
        regexes_by_field = {
            "value": FORMAT_FEATURES,
            "before": BEFORE_FEATURES,
            "after": AFTER_FEATURES,
        }
        flags = [
            *(match["kind"] == kind for kind in KINDS),
            *(F.length(digits) >= count for count in DIGIT_COUNTS),
            F.length(digits).between(13, 19) & _passes_luhn(digits),
            *(
                match[field].rlike(regex)
                for field, regexes in regexes_by_field.items()
                for regex in regexes.values()
            ),
        ]
        return F.aggregate(
            F.array(*flags),
            F.lit(0).cast("bigint"),
            lambda bits, flag: 2 * bits + flag.cast("bigint"),
        )

    return let(_extract_digits(match["value"]), build_bitmask)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_value(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    luhn_values = F.transform(F.split(F.reverse(digits), ""), to_luhn_value)
    return (
        F.aggregate(luhn_values, F.lit(0), lambda total, value: total + value) % 10 == 0
    )

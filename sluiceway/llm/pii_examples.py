"""Synthetic labeled sentences for training the default PII detector when no annotated corpus is available.

Each sentence consists of a prefix, a value generated from a template, and a suffix. Many templates
appear in both positive and negative examples, so only the context distinguishes them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.llm.arrays import nested_literal

# Template placeholders. Each is replaced by a random character from its alphabet.
ALPHABETS = {
    "#": string.digits,
    "~": string.digits + "abcdef",
    "`": string.digits + "ABCDEF",
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}

_NEUTRAL_PREFIXES = ("", "and ", "it was ", "see below.\n", "| ")
_PHONE_PREFIXES = (
    "call ",
    "Phone: ",
    "Tel. ",
    "reach me on ",
    "fax ",
    "Telefon ",
    "mobile ",
)
_EMAIL_PREFIXES = ("write to ", "Email: ", "contact ")
_PAYMENT_PREFIXES = (
    "card ",
    "Visa: ",
    "pay to ",
    "account number ",
    "Karte ",
    "tarjeta ",
)
_NETWORK_PREFIXES = ("IP ", "host: ", "login from ", "client ")
_SECRET_PREFIXES = (
    'token = "',
    "api_key=",
    "Bearer ",
    "password: ",
    "secret '",
    'TOKEN = "',
)
_REFERENCE_PREFIXES = (
    "order ",
    "Invoice no. ",
    "tracking number: ",
    "serial ",
    "part ",
    "ticket #",
    "/items/",
)
_DIGEST_PREFIXES = (
    "commit ",
    "checksum: ",
    "sha1 ",
    "request id ",
    "/files/",
    'md5 = "',
)
_SUFFIXES = ("", ".", ", thanks", " and so on", "\n", '" then', "!!", " | more")

_NATIONAL_PHONE_TEMPLATES = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0## #### ####",
    "0# ## ## ## ##",
    "0###/######",
)
_INTERNATIONAL_PHONE_TEMPLATES = (
    "+1 (###) ###-####",
    "+## ## #### ####",
    "+## ### ### ###",
)
_CARD_TEMPLATES = (
    "################",
    "#### #### #### ####",
    "####-####-####-####",
    "####.####.####.####",
    "3### ###### #####",
)
_IBAN_TEMPLATES = (
    "^^## #### #### #### #### ##",
    "^^##^^^^##############",
    "^^####################",
)
_KEY_TEMPLATES = (
    "~" * 40,
    "`" * 40,
    "~" * 32,
    "*" * 24,
    "*" * 40,
    "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
)
_OBFUSCATED_EMAIL_TEMPLATES = (
    "????.??? [at] ????? [dot] ???",
    "?????(at)??????.??",
    "???? at ????? dot ???",
    "????## @ ?????.???",
)

# Each entry is (PII kind, templates, prefixes, suffixes). The kind is None for negative examples.
TEMPLATE_FAMILIES = (
    (
        "email",
        (*_OBFUSCATED_EMAIL_TEMPLATES, "?????.##@?????.???"),
        _NEUTRAL_PREFIXES + _EMAIL_PREFIXES,
        _SUFFIXES,
    ),
    ("email", ("??????@???????",), _EMAIL_PREFIXES, _SUFFIXES),
    (
        None,
        ("???? @??????", "????? @ ##", "?????@#.#.##", "????? @ #.##", "?????@??????"),
        _NEUTRAL_PREFIXES,
        _SUFFIXES,
    ),
    (
        "ip",
        ("1##.##.#.1##", "1##[.]##[.]#[.]##", "##.1##.##[.]#"),
        _NEUTRAL_PREFIXES + _NETWORK_PREFIXES,
        _SUFFIXES,
    ),
    (
        "ip",
        ("2###:~~~~::~~~:~~~~", "2###:~~~:~~~~:~:~~~~:~~~~:~~:~~~~"),
        _NEUTRAL_PREFIXES + _NETWORK_PREFIXES,
        _SUFFIXES,
    ),
    (
        None,
        ("#.#.#.##", "##.#.###.#"),
        ("version ", "build ", "release ", "section "),
        _SUFFIXES,
    ),
    (
        None,
        ("#.9##.###.###", "##.#.4##.##", "1#:##:##", "#:##:##:##"),
        _NEUTRAL_PREFIXES + _NETWORK_PREFIXES,
        _SUFFIXES,
    ),
    (
        "card",
        _CARD_TEMPLATES,
        _NEUTRAL_PREFIXES + _PAYMENT_PREFIXES + ("2031 ",),
        (*_SUFFIXES, " 12/29", " 4021"),
    ),
    ("card", ("4############", "3##############"), _PAYMENT_PREFIXES, _SUFFIXES),
    (
        None,
        (*_CARD_TEMPLATES, "##################", "#############"),
        _REFERENCE_PREFIXES,
        _SUFFIXES,
    ),
    (
        None,
        ("978##########", "17###########", "202#0#1#######", "#" * 18, "#" * 19),
        _NEUTRAL_PREFIXES,
        _SUFFIXES,
    ),
    (
        "phone",
        _NATIONAL_PHONE_TEMPLATES,
        _NEUTRAL_PREFIXES + _PHONE_PREFIXES,
        _SUFFIXES,
    ),
    (
        "phone",
        _INTERNATIONAL_PHONE_TEMPLATES,
        _NEUTRAL_PREFIXES + _PHONE_PREFIXES + ("2031 ",),
        (*_SUFFIXES, " 10.20.30.40", " 4021"),
    ),
    ("phone", ("##########", "0##########", "### ### ###"), _PHONE_PREFIXES, _SUFFIXES),
    (
        None,
        ("##########", "###-###-####", "###-##-####", "####-####-###"),
        _REFERENCE_PREFIXES,
        _SUFFIXES,
    ),
    (
        None,
        ("#" * 8, "#" * 9, "#" * 10, "#" * 12, "202#0#1#", "### ### ###", "##.###.###"),
        _NEUTRAL_PREFIXES,
        _SUFFIXES,
    ),
    (
        None,
        ("##########", "################", "###.###.###"),
        ("total ", "$", "0."),
        (" bytes", " EUR", " views", ""),
    ),
    (
        "iban",
        _IBAN_TEMPLATES,
        _NEUTRAL_PREFIXES + _PAYMENT_PREFIXES + ("IBAN ",),
        _SUFFIXES,
    ),
    (None, _IBAN_TEMPLATES, _REFERENCE_PREFIXES, _SUFFIXES),
    ("ssn", ("###-##-####",), _NEUTRAL_PREFIXES, _SUFFIXES),
    (
        "ssn",
        ("###-##-####", "### ## ####", "#########"),
        ("SSN: ", "social security number ", "taxpayer "),
        _SUFFIXES,
    ),
    ("secret", _KEY_TEMPLATES, _SECRET_PREFIXES, _SUFFIXES),
    (
        "secret",
        ("AKIA^^^#^^^^#^^^^^^^", "ghp_#" + "*" * 35, "sk-#" + "*" * 31),
        _NEUTRAL_PREFIXES + _SECRET_PREFIXES,
        _SUFFIXES,
    ),
    (None, _KEY_TEMPLATES, _NEUTRAL_PREFIXES + _DIGEST_PREFIXES, (*_SUFFIXES, ".png")),
    (
        None,
        ("??????-????-???????-202#", "?????_??????_????_v#_???"),
        _NEUTRAL_PREFIXES + _DIGEST_PREFIXES + ("key: ",),
        _SUFFIXES,
    ),
)


def generate_synthetic_examples(spark: SparkSession, count: int = 16_000) -> DataFrame:
    """Deterministically generate `count` sentences as `text`, each labeled with its PII `spans` (kind, start, end)."""

    def choose_by_hash(options: Column, *salt: Column) -> Column:
        return options[F.pmod(F.xxhash64("id", *salt), F.size(options)).cast("int")]

    alphabets = nested_literal(
        {char: list(alphabet) for char, alphabet in ALPHABETS.items()},
        "map<string, array<string>>",
    )

    def fill_placeholder(char: Column, position: Column) -> Column:
        return F.coalesce(
            choose_by_hash(F.try_element_at(alphabets, char), position), char
        )

    fields = ("formats", "lead_ins", "endings")
    families = nested_literal(
        [dict(zip(("kind", *fields), family)) for family in TEMPLATE_FAMILIES],
        "array<struct<kind: string, formats: array<string>, lead_ins: array<string>, endings: array<string>>>",
    )
    family = F.col("family")
    template, prefix, suffix = (
        choose_by_hash(family[field], F.lit(field)) for field in fields
    )
    start = F.length(prefix)
    span = F.struct(
        family["kind"].alias("kind"),
        start.alias("start"),
        (start + F.length(template)).alias("end"),
    )
    return (
        spark.range(count)
        .withColumn("family", choose_by_hash(families))
        .select(
            F.concat(
                prefix,
                F.array_join(F.transform(F.split(template, ""), fill_placeholder), ""),
                suffix,
            ).alias("text"),
            F.filter(
                F.array(span), lambda annotation: annotation["kind"].isNotNull()
            ).alias("spans"),
        )
    )

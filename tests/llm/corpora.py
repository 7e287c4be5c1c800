"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.helpers import make_df

DOCS_SCHEMA = "doc_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, label int"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "  leading and trailing  \n\n",
    "they're here, we'll see; it's O'Neil's 'r' 'll''d",
    "tab\tand no-break   space  　\n end\x1c \x85 x",
    "ÉCOLE Straße İstanbul ΟΔΟΣ é ́ ﬁn",
    "漢字とかなが空白なしで続く文章です。" * 9,
    "emoji 🙂👩‍👩‍👧 and \x00 nul \U0010ffff",
    "a <|endoftext|> b<|endoftext|><|endoftext|>\n<|endof <s> </s> <unk> <0x41>",
    "a" + " " * 300 + "b",
    "a" * 700,
    "=" * 333 + "\r\n" + "0123456789" * 30,
]


def generate_prose(
    draw: random.Random, words: int, syllables: str = "ka lo mi ne su ta ri vo"
) -> str:
    """Generate sentences of pseudo-words built from random syllables."""
    syllable_list = syllables.split()
    tokens = [
        "".join(draw.choices(syllable_list, k=draw.randint(1, 3))) for _ in range(words)
    ]
    return " ".join(
        " ".join(tokens[i : i + 8]).capitalize() + "." for i in range(0, words, 8)
    )


def documents(spark, texts: Sequence[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, list(enumerate(texts)), DOCS_SCHEMA)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's own column names, plus one whose name needs quoting."""
    return df.withColumns({name: F.lit("clash") for name in (*names, "odd. name")})

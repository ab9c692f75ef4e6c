"""Small test corpora and helpers. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from flightlake.sources.literals import create_local_df

# Names that the operators use for intermediate or output columns.
CLASHING_COLUMNS = (
    "row id digest size rows count n start turn copies draw expected target weight fingerprint component first "
    "bucket token pieces number piece length offset ids shard seed phrase chains tiles cut passages removed_words "
    "verdict kept n_words guess score lang_pred host path rule trust blocked node rank query unit a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two words",
    "  Outer  spaces\r\nand\ttabs \n\n",
    "no break and wide\u0085spaces \x1c stay inside words",
    "ÉCOLE İstanbul ΟΔΟΣ straße 😀😀 漢字かな é ́x",
    "12345 6.7 #*$%&|<> \x00 it's x^ ^",
    "<s> a</s><unk> <|endoftext|>b ▁mark ▁ a▁▁b",
]


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_local_df(spark, list(rows), StructType.fromDDL(schema)).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CLASHING_COLUMNS
            if name not in df.columns
        ),
    )


def make_prose(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(n_words)
    )


def make_clean_prose(seed: int, n_words: int) -> str:
    """Generate text in which every fifth word is a stop word."""
    return " ".join(
        "the" if i % 5 == 2 else word
        for i, word in enumerate(make_prose(seed, n_words).split())
    )


def make_edge_case_documents(long_doc_words: int = 40_000) -> list[tuple]:
    """Return rows covering the edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, make_prose(1, long_doc_words), make_prose(2, 80)])
    )
    return [
        *rows,
        rows[-1],
        (rows[-1][0], make_prose(3, 70)),
        (None, make_prose(4, 60)),
        (None, None),
    ]


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def get_physical_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out

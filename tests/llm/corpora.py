"""Small test corpora. All texts are synthetic."""

import os
import random
from functools import cache
from pathlib import Path

from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import create_df

DOCS_SCHEMA = "doc_id long, text string, lang string, source string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

SYLLABLES = {
    "north": "ka ri to mu sen val or ith".split(),
    "south": "zé qua lló ñi bá ço pü".split(),
    "east": "да ро ми ске ну ля".split(),
}
TOXIC_WORDS = ["grobnax", "grobnaxes", "grobnaxy", "snurlp"]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row row_key score label fingerprint doc position term start ids host path count figures content
    response text_hash origin vector part _draw _stratum _salt""".split()


def random_text(rng: random.Random, n_words: int, lang: str = "north") -> str:
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    ]
    return " ".join(
        word + rng.choice(["", "", "", "", "", ",", "."]) for word in words
    ).capitalize()


def insert_toxic_words(rng: random.Random, text: str, toxic_words=TOXIC_WORDS) -> str:
    words = text.split()
    for _ in range(2 + len(words) // 50):
        words.insert(rng.randrange(len(words) + 1), rng.choice(toxic_words))
    return " ".join(words)


def random_low_quality_text(rng: random.Random, n_words: int) -> str:
    words = random_text(rng, n_words).split()
    return rng.choice(
        [
            " ".join(f"{word.upper()}!!" for word in words),
            " | ".join(words),
            f"{words[0]} " * n_words,
        ]
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, a duplicate row and a duplicate id."""
    rng = random.Random(1)
    duplicate_row = (5, random_text(rng, 30), "north", "a")
    return [
        (1, None, None, None),
        (2, "", "north", "a"),
        (3, " \n\t ", "north", None),
        (4, random_text(rng, 70_000), "north", "b"),
        duplicate_row,
        duplicate_row,
        (6, random_text(rng, 20), None, "a"),
        (6, random_text(rng, 25, "east"), "east", "a"),
        (None, random_text(rng, 15, "south"), "south", "b"),
        (-7, "Ünï 字 😀\x00 <|endoftext|>  x  y\r\n", "north", "b"),
    ]


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def edge_case_docs(spark):
    return with_conflicting_columns(create_df(spark, DOCS_SCHEMA, edge_case_rows()))


@cache
def tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], file)))


def token_ids(file: str, text: str | None, end_id: int) -> list[int]:
    return [*tokenizer(file).encode(text or "", add_special_tokens=False).ids, end_id]


def explain_plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )

"""Small test corpora. All texts, names, numbers and keys are synthetic."""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.builders import create_df

SYLLABLES = {
    "north": "ka ri to mu sen la ve or ni ta".split(),
    "south": "schu ber ung keit ach lö wei pf ß ent".split(),
    "east": "жи ло ва ми ру ст но ка ть пе".split(),
}


def words(rng: Random, num_words: int, language: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: Random, num_words: int, language: str = "north") -> str:
    """Generate random text with sentences of about ten words."""
    separators = rng.choices([" ", ", ", ". ", ".\n"], [16, 2, 1, 1], k=num_words)
    return "".join(
        word + sep for word, sep in zip(words(rng, num_words, language), separators)
    ).strip()


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_df(
        spark, "doc_id long, text string", list(enumerate(texts))
    ).coalesce(3)


LONG_TEXT = generate_text(Random(0), 330_000)
REPEATED_TEXT = (
    "Write to Ann.Lee@mail.example.org, token = 0123456789abcdef0123 and say hello."
)

# The standard columns, plus some whose names collide with the operators' output and helper columns.
EDGE_CASE_COLUMNS = (
    "doc_id long, text string, lang string, source string, n_chars long, score string, Spans int, "
    "key int, document string, ids double, fingerprint string, leaks int, size string, "
    "shard string, `a.b` int"
)
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "north", "a", 0, "kept", 1, 2, "kept", 3.0, "kept", 4, "kept", "kept", 5),
    (3, " \t\n", "north", None, 3),
    (4, "12345 !?", None, "a", 99),
    (5, "́́", "north", "a", 2),
    (6, "É😀\x00İ ǅ\x1c<|endoftext|> x", "south", "b", None),
    (7, REPEATED_TEXT, "north", "a", len(REPEATED_TEXT)),
    (7, REPEATED_TEXT, "north", "a", len(REPEATED_TEXT)),
    (None, "A row without id, from 10.0.0.1", "north", "a", 31),
    (-(2**63), "one", "north", "b", 3),
    (2**63 - 1, LONG_TEXT + " " + REPEATED_TEXT, "north", "b", None),
]

"""Small test corpora and related helpers. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": "th ing er sh ly wh ed ou".split(),
    "de": "sch ung keit ei ü pf tz ß".split(),
    "fr": "eau é oi que ç ment è ai".split(),
    "ru": "ст ов ни ко ра ый ще жи".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "12345 !!! 678",
    "It's  two spaces,\n\n\ttabs \x0b\x0c and a\x00null  ",
    "no\xa0break\u2003em\u3000wide\x85next\x1cfile\u200bzero",
    "İSTANBUL ΟΔΟΣ ǅ ß ﬁ e\u0301 \u0301 J\u030c 한국어 日本語のテキスト 👩‍👩‍👧 𝒜",
    "<|endoftext|> and<|startoftext|>x <|ENDOFTEXT|> ` `` a`b",
]

# Column names that the operators add or use internally, plus some that require quoting.
CLASHING_COLUMNS = (
    "row group lane key start number count score SHARD slot lang_pred ids decoded host path rule verdict fit page doc "
    "id vector point position block size set tokens root place origin rank offset sequence_id url_length a.b `q`"
).split()


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    """Generate sentences of random words built from the syllables for `lang`."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(
        word.capitalize() if n % 9 == 0 else word + "." * (n % 9 == 8)
        for n, word in enumerate(words)
    )


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with at most three partitions."""
    return spark.createDataFrame(rows, schema).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each column in `CLASHING_COLUMNS` with the literal value `extra`."""
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def assert_clashing_columns_preserved(rows: list, *overwritten: str) -> None:
    """Assert that each clashing column appears once and is unchanged unless listed in `overwritten`."""
    for row in rows:
        assert len({name.lower() for name in row.__fields__}) == len(row)
        assert all(
            row[name] == "extra"
            for name in CLASHING_COLUMNS
            if name.lower() not in overwritten
        )


def brute_force_components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the smallest ID in its connected component, using brute force."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()

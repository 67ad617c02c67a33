"""Small test corpora. All texts in this directory are synthetic."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Names that the operators use internally for temporary columns.
CONFLICTING_COLUMNS = (
    "row",
    "text_key",
    "size",
    "score",
    "root",
    "draw",
    "copies",
    "label",
    "words",
    "found",
)
_SYLLABLES = {
    "en": "th er an in ing ed st ou wh ly".split(),
    "de": "sch ein ung keit ü ö ch pf ge ver".split(),
    "ru": "ст но ка ов пр ли ть ый же да".split(),
}


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    syllables = _SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents(spark, rows):
    """Create a DataFrame from tuples of up to four fields, padding missing fields with nulls."""
    return spark.createDataFrame(
        [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    )


def edge_case_rows():
    """Return rows covering nulls in every column, blank and very long texts, and duplicate rows and ids."""
    rng = random.Random(5)
    duplicate_row = (7, generate_text(rng, 30), "en", "a")
    return [
        (1, None, "en", "a"),
        (2, "", None, "a"),
        (3, " \t\n", "de", None),
        (4, "12 + 34 😀", "en", "b"),
        (None, generate_text(rng, 25, "de"), "de", "b"),
        (6, generate_text(rng, 60_000), "en", None),
        duplicate_row,
        duplicate_row,
        (7, generate_text(rng, 30, "ru"), "ru", "B"),
        (None, None, None, None),
    ]


def edge_case_documents(spark, extra_rows=()):
    """Create a DataFrame of :func:`edge_case_rows` and ``extra_rows``, adding conflicting columns."""
    extra_columns = (f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return make_documents(spark, [*edge_case_rows(), *extra_rows]).selectExpr(
        "*", *extra_columns
    )


def assert_columns_preserved(result):
    """Assert that the columns from :func:`edge_case_documents` are unchanged."""
    assert result.columns == ["doc_id", "text", "lang", "source", *CONFLICTING_COLUMNS]
    assert {tuple(row) for row in result.select(*CONFLICTING_COLUMNS).collect()} == {
        ("mine",) * len(CONFLICTING_COLUMNS)
    }


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

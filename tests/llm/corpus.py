"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from demandcast.llm.plans import DOCUMENTS
from tests.helpers import make_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing tion ble wh sh ly".split(),
    "de": "sch ung keit ein ach ber ver ge ä ö ü ß pf tz lich heit".split(),
    "ru": "ов ск ий на ст то ен по ко ра ли ть ого".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "12345 67.89 #*$%&|<>",
    "one",
    "two words",
    "Two  WORDS\n",
    "no break space\u0085here\x1cand\x00nul",
    "İstanbul Kelvin ÉCOLE école 🎁🎁 日本語のテキスト é",
    "<|endoftext|> <s>a</s><unk> <0x41> ▁▁marks▁ it's",
    "a b c a b c a b\r\nsame\nsame\n same\n\n\nsame",
    "x" * 70_000,
    " " * 300 + "indented" + "\n" * 50,
]

# Internal and output column names used by operators, including case variants and a name that needs quoting.
CONFLICTING_COLUMN_NAMES = "words Lines key site hits lane piece offset score tree seed target removed _input_0 _input_1 a.b`c".split()


def generate_text(
    seed: int, n_words: int, lang: str = "en", line_words: int = 20
) -> str:
    """Generate text from synthetic words with a Zipf-like frequency distribution."""
    vocabulary_rng = random.Random(lang)
    rng = random.Random(seed)
    vocabulary = [
        "".join(vocabulary_rng.choices(SYLLABLES[lang], k=1 + n % 3))
        for n in range(600)
    ]
    words = rng.choices(vocabulary, [1 / (5 + n) for n in range(600)], k=n_words)
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, n_words, line_words)
    )


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_corpus_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, DOCUMENTS, rows)


def create_corpus_from_texts(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_corpus_df(spark, [make_document(*pair) for pair in enumerate(texts)])


def make_edge_case_documents() -> list[tuple]:
    """Return rows with unique IDs covering edge-case texts, a very long text and regular texts with duplicates."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *(generate_text(1 + n % 9, 80 + 20 * (n % 9)) for n in range(12)),
    ]
    sources = ["b", "B", "é", "🎁", "Ｋ", "", None, "a", "z"]
    return [
        make_document(3 * n - 7, text, None if n % 5 == 0 else "en", sources[n % 9])
        for n, text in enumerate(texts)
    ]


def create_dirty_corpus(spark: SparkSession) -> DataFrame:
    """Return the edge-case corpus plus duplicate rows, a reused ID, null IDs, an all-null row and conflicting columns."""
    rows = make_edge_case_documents()
    rows += [
        rows[-1],
        rows[-1],
        make_document(rows[-2][0], "another text"),
        make_document(None, generate_text(77, 90)),
        (None,) * 5,
    ]
    return make_corpus_df(spark, rows).select(
        "*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def assert_input_preserved(
    result_df: DataFrame, input_df: DataFrame, *added_columns: str
) -> None:
    """Assert that all input rows and columns are unchanged, except for columns the operator replaces."""
    preserved_columns = [
        name for name in input_df.columns if name.lower() not in added_columns
    ]
    result_table = result_df.toArrow()
    assert sorted(result_table.column_names) == sorted(
        [*preserved_columns, *added_columns]
    )
    before, after = (
        sorted(map(repr, table.select(preserved_columns).to_pylist()))
        for table in (input_df.toArrow(), result_table)
    )
    assert after == before


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}

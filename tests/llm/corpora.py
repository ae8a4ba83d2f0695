"""Small test corpora. All texts, addresses and numbers in them are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
COMMON_WORDS = {
    "en": "the of and to a in is that for it as was with be by on".split(),
    "fr": "de la le et les des en un du une que est pour qui dans à".split(),
}
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es or ing ly".split(),
    "fr": "é è ou en an le ai oi eau ment que tre ier elle ç ê".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "a",
    "A  b",
    "a b",
    "\x00\x1c\x85\xa0 　",
    "Ünïcode İß ǅ 中文没有空格 😀👩‍👩‍👧 é",
    "it's <|endoftext|>  <|endoftext|>\n\n\n they'll, ... ",
    "▁marked ▁▁ spaces" + " " * 47 + "end",
    "line\nline\nline\r\n\n \nline",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key node root set region bytes count first match file notices leak batch".split()
)


def generate_prose(rng: random.Random, n_words: int, lang: str = "en") -> str:
    """Generate synthetic sentences in which about a third of the words are stop words."""
    words = []
    for _ in range(n_words):
        if rng.random() < 0.33:
            word = rng.choices(COMMON_WORDS[lang], [1 / rank for rank in range(1, 17)])[
                0
            ]
        else:
            word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        if not words or words[-1].endswith("."):
            word = word.capitalize()
        words.append(word + rng.choice([""] * 9 + ["."]))
    return " ".join(words)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Randomly replace, delete or insert words in a text."""
    words = text.split(" ")
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randrange(2)] = [generate_prose(rng, 1)] * rng.randrange(2)
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None, lang=None
) -> DataFrame:
    """Create a multi-partition DataFrame of documents, numbered from 0 unless ``ids`` is given."""
    langs = lang if isinstance(lang, list) else [lang] * len(texts)
    lengths = [None if text is None else len(text) for text in texts]
    columns = [
        list(ids or range(len(texts))),
        texts,
        langs,
        [None] * len(texts),
        lengths,
    ]
    return spark.createDataFrame(pa.table(columns, schema=DOCUMENT_SCHEMA)).repartition(
        3
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})

"""Synthetic test documents: randomly generated text and edge-case rows."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "aa": ["the", "ing", "wh", "ou", "ed", "ly", "sh", "at", "or"],
    "bb": ["sch", "ung", "keit", "ä", "pf", "zu", "ein", "ö", "ge"],
    "cc": ["жи", "то", "вра", "ск", "ие", "на", "ль", "по", "ст"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "Two Words",
    "  leading and   trailing  ",
    "12 345 6.7 #$% <|>",
    "no\xa0break wide\x1cunit\x85next 　 line",
    "nul\x00byte and � replacement",
    "İstanbul ẞ É é ǅ 🙂🙂 𝔘𝔫𝔦 中文没有空格的句子",
    "▁marked ▁▁ spaces▁",
    "<s> </s> <unk> <0x41> a  <|endoftext|> b<|endoftext|>",
    "line\r\nline\r\nline\nline\n \n \nline",
    "a a a a a a",
    "it's they'll   we've\n's",
]

# Output and intermediate column names used by the operators, plus some names that need quoting.
CONFLICTING_COLUMN_NAMES = """
    row result result_ key weight range document count fingerprint minimum precedence lines line positions site label
    draw span source_key id vector rank _route Size SHARD slot spans target source_size score lang_pred matches license
    dice n_lines n_removed ids decoded kept rejected_by n_words n_bytes n_tokens component_id a.b back`tick
""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int = 60, lang: str = "aa") -> str:
    """Generate random text in one of three synthetic languages, with twenty words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 20]) for start in range(0, n_words, 20)
    )


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "aa",
    source: str | None = "s0",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_clean_documents(count: int = 150) -> list[tuple]:
    langs = list(SYLLABLES)
    return [
        make_document(
            n, generate_text(n, 30 + n % 70, langs[n % 3]), langs[n % 3], f"s{n % 11}"
        )
        for n in range(count)
    ]


def make_edge_case_documents() -> list[tuple]:
    """Build clean rows plus edge cases: nulls in every column, duplicate ids/rows/texts, boilerplate and a long text."""
    return [
        *make_clean_documents(),
        *(make_document(1000 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
        *(
            make_document(
                2000 + n,
                f"{generate_text(2000 + n)}\n  Sign in to comment ",
                source=f"s{n}",
            )
            for n in range(11)
        ),
        *(make_document(3000 + n, generate_text(3000), source="s1") for n in range(5)),
        *[make_document(4000, generate_text(4000))] * 3,
        *[(None, None, None, None, None)] * 2,
        make_document(4001, generate_text(4001)),
        make_document(4001, generate_text(4002, lang="bb"), "bb"),
        make_document(None, generate_text(4003)),
        make_document(4004, generate_text(4004), lang=None),
        make_document(4005, generate_text(4005), source=None),
        make_document(-(2**63), generate_text(4006), source=""),
        make_document(2**63 - 1, generate_text(4007, 40_000), source="é"),
    ]


def table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row, strict=True)) for row in rows], SCHEMA
    )


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(table(rows))


def create_df_from_texts(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_documents_df(
        spark, [make_document(n, text) for n, text in enumerate(texts)]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("foreign")))


def write_dataset(data_dir: Path, rows: list[tuple], vectors: list[tuple] = ()) -> str:
    pq.write_table(table(rows), data_dir / "documents.parquet")
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    embeddings = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in vectors], schema
    )
    pq.write_table(embeddings, data_dir / "embeddings.parquet")
    return str(data_dir)


def read_documents(data_dir: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]

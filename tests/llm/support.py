"""Small corpora for the tests. All text is synthetic."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = "ka lo mi ren tu sa vo ne pil dor é ñu sch ai".split()
# Names that operators use for their temporary columns.
COLLIDING_COLUMN_NAMES = "row row_id _0 _1 _lane count n index id block bytes spans cut rank root lane word number part unit a.b".split()


def generate_text(seed, n_words, syllables=SYLLABLES):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


def make_edge_case_texts():
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "nul\x00 and no-break space,   　 漢字 😀 é İ \x1c\x85",
        "a" * 700,
        "la " * 300,
        generate_text("long", 30_000),
        generate_text("twice", 60),
        generate_text("twice", 60),
    ]


def make_edge_case_rows():
    """Return ``(doc_id, text)`` rows with null, negative and duplicate ids, a duplicate row, and null, empty and long texts."""
    id_edge_cases = [
        (None, generate_text("no id", 50)),
        (-(2**62), generate_text("low", 50)),
        (3, generate_text("same id", 50)),
    ]
    return [
        *enumerate(make_edge_case_texts()),
        *id_edge_cases,
        (99, generate_text("row", 50)),
        (99, generate_text("row", 50)),
    ]


def make_document_table(rows):
    """Build a ``documents`` Arrow table from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": (*source, None)[0],
            "n_chars": None if text is None else len(text),
        }
        for doc_id, text, *source in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def make_documents_df(spark, rows):
    return spark.createDataFrame(make_document_table(rows))


def with_colliding_columns(df, *output_columns):
    """Add columns whose names collide with temporary or output columns. Each holds its own name as its value."""
    return df.selectExpr(
        "*",
        *(
            f"'{name}' AS `{name}`"
            for name in dict.fromkeys([*COLLIDING_COLUMN_NAMES, *output_columns])
        ),
    )


def assert_colliding_columns_preserved(rows, *overwritten_columns):
    assert rows and all(
        row[name] == name
        for row in rows
        for name in COLLIDING_COLUMN_NAMES
        if name not in overwritten_columns
    )


def load_sample_rows(data_dir):
    table = pq.read_table(os.path.join(data_dir, "documents.parquet"))
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))

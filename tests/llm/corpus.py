"""Small test corpora. All words, texts and addresses are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema

from shoalmark.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES, URL_LABELS

SYLLABLES = {
    "aa": "ka lo mi ra tu ne so ba ki ma".split(),
    "bb": "schw ör eck ung zer pf äu ich gt ß".split(),
    "cc": "же ни ко ва ду ст ры ль ощ ям".split(),
}

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "row id_order text_hash spans lines remaining origin rank digest content lead piece pieces "
    "kept run node label bytes score margin found matches draw number copies order shard ids "
    "summary runs start end period low leaf proof first width position change words item key"
).split()


def words(count, seed, lang="aa"):
    rng = random.Random(f"{lang}{seed}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    ]


def generate_text(count, seed, lang="aa", per_line=12):
    tokens = words(count, seed, lang)
    return "\n".join(
        " ".join(tokens[i : i + per_line]) for i in range(0, count, per_line)
    )


def generate_templated_pages(count, fields=16, values=10, seed=0):
    """Yield pages from one template in which every 25th word is a low-cardinality field."""
    rng = random.Random(seed)
    page = words(25 * fields, "template")
    for _ in range(count):
        page[12::25] = [f"field{i}value{rng.randrange(values)}" for i in range(fields)]
        yield " ".join(page)


def _apply_random_edits(item, edits, chance):
    item = item.copy()
    for _ in range(edits):
        pos = chance.randrange(len(item))
        item[pos : pos + 1] = chance.choice([[], ["other"], ["extra", item[pos]]])
    return item


def _make_evenly_spaced_edit(edit_word):
    """Return a function that spaces edits evenly, leaving as few n-grams intact as possible."""

    def edit(item, edits, chance):
        offset = chance.randrange(5)
        positions = range(offset, offset + 5 * edits, 5)
        parts = (
            edit_word(word) if i in positions else [word] for i, word in enumerate(item)
        )
        return [word for part in parts for word in part]

    return edit


def _make_contiguous_edit(removed, added):
    def edit(item, edits, chance):
        start = (len(item) - edits) // 2
        return (
            item[:start]
            + words(edits * added, "added")
            + item[start + edits * removed :]
        )

    return edit


# Strategies for applying a given number of edits to a list of words.
EDIT_PATTERNS = {
    "scattered": _apply_random_edits,
    "evenly replaced": _make_evenly_spaced_edit(lambda word: [f"not{word}"]),
    "evenly inserted": _make_evenly_spaced_edit(lambda word: ["extra", word]),
    "evenly deleted": _make_evenly_spaced_edit(lambda word: []),
    "block replaced": _make_contiguous_edit(removed=True, added=True),
    "block inserted": _make_contiguous_edit(removed=False, added=True),
    "block deleted": _make_contiguous_edit(removed=True, added=False),
    "start cut off": lambda item, edits, chance: item[edits:],
    "end cut off": lambda item, edits, chance: item[: len(item) - edits],
}

VERY_LONG_TEXT = generate_text(150_000, "very long")

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\n\n\x0b\x0c"),
    (903, "12 345 … !!"),
    (904, "x" * 200_000),
    (905, VERY_LONG_TEXT),
    (906, "İstanbul ΟΔΟΣ é z   世界 \U0001f41f \x00 <|endoftext|> it's"),
    (907, generate_text(40, "twice")),
    (907, generate_text(40, "twice")),
    (908, generate_text(40, "one id")),
    (908, generate_text(40, "two texts")),
    (None, generate_text(40, "no id")),
    (None, None),
    (-(2**63), generate_text(40, "least id")),
]


def documents(spark, rows, partitions=3):
    """Create a DataFrame from (doc_id, text) rows."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(partitions)


def with_clashing_columns(df):
    return df.withColumns({name: lit("mine") for name in CLASHING_COLUMNS})


def assert_other_columns_preserved(row, *output_columns):
    assert {row[name] for name in CLASHING_COLUMNS if name not in output_columns} == {
        "mine"
    }


def write_corpus(folder, **tables):
    """Write the five tables as Parquet from rows in schema order; omitted tables are empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table in (DOCUMENTS, LABELS, BENCHMARK, PAGES, URL_LABELS):
        rows = [
            dict(zip(table.schema.names, row)) for row in tables.get(table.name, [])
        ]
        arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(table.schema))
        pq.write_table(arrow_table, f"{folder}/{table.name}.parquet")
    return str(folder)


def stored(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()

"""Builders for small survey test tables. All names, places and numbers are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shoalmark.sources.schemas import (
    CATALOGUE,
    COUNT_UPLOADS,
    COUNTS,
    COVARIATES,
    LENGTH_UPLOADS,
    LENGTHS,
    METADATA,
    REVIEWS,
    REVISIONS,
)
from shoalmark.survey import SAMPLE_NAME_KEY

TABLES = {
    "metadata": METADATA,
    "counts": COUNTS,
    "lengths": LENGTHS,
    "catalogue": CATALOGUE,
    "covariates": COVARIATES,
    "count_uploads": COUNT_UPLOADS,
    "length_uploads": LENGTH_UPLOADS,
    "revisions": REVISIONS,
    "reviews": REVIEWS,
}
TREVALLY = ("F1", "Pseudocaranx", "spp")


def taxon(name):
    """Build the taxon columns from a (family, genus, species) tuple or a species name."""
    taxon_names = name if isinstance(name, tuple) else ("F", "G", name)
    return dict(zip(("family", "genus", "species"), taxon_names))


def make_timestamp(day_offset):
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=day_offset)


def sample(url, **changes):
    """Build a metadata row with valid defaults, overridden by ``changes``."""
    return {
        "sample_url": url,
        "synthesis_id": "21",
        "campaignid": "A",
        "sample": url,
        "latitude_dd": "-32.0",
        "longitude_dd": "115.0",
        "date_time": "2020-02-01T08:00:00+08:00",
        "location": "Bay",
        "status": "Fished",
        "depth_m": 10.0,
        "successful_count": "TRUE",
        "successful_length": "TRUE",
        "observer_count": "o1",
        "observer_length": "o2",
    } | changes


def count(url, name, value, code=1, **changes):
    row = {"sample_url": url, "synthesis_id": "21", "caab_code": code, "count": value}
    return row | taxon(name) | changes


def length(url, name, length_mm, number=1, code=1, **changes):
    row = {"sample_url": url, "synthesis_id": "21", "caab_code": code, "number": number}
    return row | {"length_mm": length_mm} | taxon(name) | changes


def catalogued(name, code="1", max_cm=90.0, **changes):
    """Build a catalogue row that defaults to a large-bodied carnivore."""
    return {
        "caab_code": code,
        "class": "Actinopterygii",
        "order": "Perciformes",
        "fb_trophic_level": 3.9,
        "length_max_cm": max_cm,
        "fb_length_at_maturity_cm": 30.0,
        **taxon(name),
    } | changes


def uploaded(row, upload_id, day_offset, **changes):
    sample_key = {"campaignid": "A", "sample": row["sample_url"]}
    return (
        row
        | {"upload_id": upload_id, "uploaded_at": make_timestamp(day_offset)}
        | sample_key
        | changes
    )


def make_revision(url, revision_id, day_offset, withdrawn=False, **changes):
    revision_fields = {
        "revision_id": revision_id,
        "revised_at": make_timestamp(day_offset),
        "withdrawn": withdrawn,
    }
    return sample(url, **changes) | revision_fields


def make_arrow_table(table_key, rows):
    return pa.Table.from_pylist(
        list(rows), schema=to_arrow_schema(TABLES[table_key].schema)
    )


def make_df(spark, table_key, rows):
    return spark.createDataFrame(make_arrow_table(table_key, rows))


def write_survey_tables(folder, **tables):
    """Write all survey tables as Parquet, using empty tables for any not provided."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table_key, table in TABLES.items():
        pq.write_table(
            make_arrow_table(table_key, tables.get(table_key, [])),
            f"{folder}/{table.name}.parquet",
        )
    return str(folder)


def append_file(folder, table_key, rows):
    """Add a Parquet part file to a table's directory."""
    path = Path(folder, f"{TABLES[table_key].name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_key, rows),
        path / f"part-{len(list(path.iterdir()))}.parquet",
    )


# Synthetic test values, some deliberately corrupted. Each pair is (typical values, edge cases).
_METADATA_VALUES = {
    "synthesis_id": (
        ["21", "21", "021"],
        ["", "a/b=c %", "Île", "__HIVE_DEFAULT_PARTITION__"],
    ),
    "campaignid": (list("ABCDEF"), [None, "", "a"]),
    "latitude_dd": (
        ["-32.0", "-32.001", "-32.003", " -3.202e1 ", "-32.04"],
        [
            None,
            "",
            "NaN",
            "90",
            "-90.",
            "91",
            "-0",
            "0",
            "12d",
            "0x10",
            "−32",
            "-32.0\n",
            ".5",
        ],
    ),
    "longitude_dd": (
        ["115.0", "+115.00", "115.002", "115.03"],
        [None, "180", "-180", "179.9995", "180.1", "Infinity", "115,2", "0", "١١٥"],
    ),
    "date_time": (
        [
            "2019-03-04T08:15:00+08:00",
            "2023-12-31T23:59:59Z",
            "2020-02-29T00:00:00-14:00",
        ],
        [
            None,
            "",
            "2019",
            "2019-02-29T08:15:00Z",
            "2019-03-04T24:00:00Z",
            "2019-03-04T08:15:60Z",
            "2019-03-04T08:15:00+14:01",
            "2019-03-04T08:15:00+08:60",
            "2019-03-04T08:15:00.5Z",
            "2019-03-04T08:15:00Z\n",
            "0000-01-01T00:00:00Z",
            "1582-10-10T12:00:00-00:30",
        ],
    ),
    "site": (["x"], [None, "note\n" * 300]),
    "location": (["Bay", "Reef", "Île"], [None, ""]),
    "status": (
        ["Fished", "No-Take", "Fished", "No-Take", "II"],
        [None, "No-take", "VI", ""],
    ),
    "depth_m": ([5.0, 12.5, 12.5001, 30.0, 80.25], [None, nan, 0.0, -0.0, -4.0, inf]),
    "successful_count": (["TRUE"], [None, "FALSE", "true", "Yes"]),
    "successful_length": (["TRUE"], [None, "FALSE", "No"]),
    "observer_count": (["ana", "bø"], [None, "Unknown", ""]),
    "observer_length": (["ana", "bø"], [None, "Unknown", "unknown"]),
}
_TAXA = (
    [
        TREVALLY,
        ("F1", "Pseudocaranx", "alba"),
        ("F2", "Beta", "una"),
        ("F2", "Beta", "duo"),
    ],
    [
        (None, "Pseudocaranx", "spp"),
        ("F1", "Pseudocaranx", None),
        ("F1", "Pseudocaranx", "NA"),
        ("F1", "Pseudocaranx", "spp "),
        ("F2", None, "una"),
        (None, None, None),
        ("", "", ""),
        ("F3", "Zeta", "\U0001f41f"),
        ("F3", "Zeta", "ｚ"),
    ],
)
_CATALOGUE_VALUES = {
    "caab_code": (["1", " 1 ", "01", "1.9"], [None, "2", "pending", "3e10", "-0.5"]),
    "class": (["Actinopterygii"], [None, "actinopterygii"]),
    "order": (["Perciformes", None], ["Zeiformes"]),
    "fb_trophic_level": ([3.5], [None, nan, 2.8]),
    "length_max_cm": ([45.0, 60.0], [None, nan, 40.0, inf]),
    "fb_length_at_maturity_cm": ([20.0, 30.0], [None, nan]),
}


def make_messy_survey(seed, num_samples=300):
    """Generate all tables except reviews, with nulls, NaNs, duplicates, ties, name collisions and orphans."""
    rng = random.Random(seed)

    def pick_value(typical_values, edge_cases, edge_case_rate=0.2):
        return rng.choice(
            edge_cases if rng.random() < edge_case_rate else typical_values
        )

    def duplicate_and_shuffle(rows):
        rows = [row for row in rows for _ in range(pick_value([1], [2, 3]))]
        rng.shuffle(rows)
        return rows

    def make_metadata_row(url):
        row = {name: pick_value(*values) for name, values in _METADATA_VALUES.items()}
        if row["campaignid"] == "F":
            row["successful_length"] = "No"
        return row | {"sample_url": url, "sample": pick_value([url], [None, "", "s1"])}

    def make_fact_row(url):
        synthesis_id = pick_value(
            [metadata_by_url[url]["synthesis_id"]], ["21", "7"], 0.05
        )
        code = pick_value([1], [None, 2, 0])
        row = {"sample_url": url, "synthesis_id": synthesis_id, "caab_code": code}
        return row | taxon(pick_value(*_TAXA))

    def make_count_rows(url):
        values = [
            pick_value([1, 1, 2, 3, 5, 0, -1, 40, 60_000], [None], 0.01)
            for _ in range(6)
        ]
        return [
            make_fact_row(url) | {"count": value}
            for value in values[: rng.randrange(7)]
        ]

    def make_length_rows(url):
        typical_lengths = [
            450.0,
            600.0,
            *(round(rng.lognormvariate(5.8, 0.3), 1) for _ in range(6)),
        ]
        return [
            make_fact_row(url)
            | {
                "length_mm": pick_value(
                    typical_lengths, [None, None, nan, 0.0, -5.0, inf, 9000.0]
                )
            }
            | {
                "number": pick_value([1, 1, 1, 2, 7, 0, -1], [None], 0.005),
                "scientific_name": "x",
            }
            for _ in range(rng.randrange(9))
        ]

    def make_upload_rows(make_rows):
        rows = []
        for url in rng.choices(urls, k=num_samples // 2):
            sample_key = {
                key: pick_value([metadata_by_url[url][key]], [None, "typo"], 0.1)
                for key in SAMPLE_NAME_KEY
            }
            upload_args = (rng.randrange(8), rng.randrange(6) / 2)
            rows += [
                uploaded(row, *upload_args, **sample_key) for row in make_rows(url)
            ]
        return duplicate_and_shuffle(rows)

    def make_covariate():
        return pick_value([rng.random()], [None, nan, inf], 0.05)

    urls = [f"u{i}" for i in range(num_samples)]
    metadata_by_url = {url: make_metadata_row(url) for url in urls}
    catalogue_taxa = _TAXA[0] * 2 + rng.sample(_TAXA[1], 4)
    return {
        "metadata": duplicate_and_shuffle(
            metadata_by_url[url] for url in urls[num_samples // 10 :]
        ),
        "counts": duplicate_and_shuffle(
            row for url in urls for row in make_count_rows(url)
        ),
        "lengths": duplicate_and_shuffle(
            row for url in urls for row in make_length_rows(url)
        ),
        "catalogue": duplicate_and_shuffle(
            taxon(name)
            | {key: pick_value(*values) for key, values in _CATALOGUE_VALUES.items()}
            for name in catalogue_taxa
        ),
        "covariates": duplicate_and_shuffle(
            {"sample_url": url}
            | {name: make_covariate() for name in COVARIATES.schema.names[1:]}
            for url in urls[:-5]
        ),
        "count_uploads": make_upload_rows(make_count_rows),
        "length_uploads": make_upload_rows(make_length_rows),
        "revisions": duplicate_and_shuffle(
            make_revision(url, revision_id, rng.randrange(3), rng.random() < 0.3)
            | make_metadata_row(url)
            for revision_id, url in enumerate(
                rng.choices(urls[: num_samples // 3], k=num_samples // 3)
            )
        ),
    }

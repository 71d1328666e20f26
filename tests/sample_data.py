"""Small test tables. All values, including the malformed ones, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast import schema
from holdfast.schema import ENTITIES, PARENTS, Entity

EDGE_CASE_TEXT = [
    *(
        None,
        "",
        " ",
        "\t",
        "\xa0",
        "　 ",
        "NULL",
        "null",
        "NaN",
        "nan",
        "None",
        "N/A",
        "NA",
        "na",
        " NULL",
    ),
    *(
        "Finance",
        "None of us",
        " padded ",
        "\xa0padded\t",
        "a,b",
        'say "hi"',
        '"',
        "back\\slash\\",
        "#hash",
    ),
    *("two\nlines", "cr\r\nlf", "\r", "Hôtel 商事 🙂", "～", "12.0", "x" * 40_000),
]
EDGE_CASE_FLAGS = [
    *(
        "True",
        "FALSE",
        "1",
        "0",
        "Yes",
        "no",
        "y",
        "N",
        " 1 ",
        "\t0",
        "\xa0yes",
        "1.0",
        "0.0",
        "1.00",
        "true.0",
    ),
    *("t", "maybe", "2", "-1", "0.5", "1\n", "1 .0", ".0", "", " ", "NULL", None),
]
EDGE_CASE_NUMBERS = [
    *(
        "0",
        "3",
        "12",
        "12.0",
        "12.5",
        "-12.5",
        "4.45",
        "0.005",
        "-0",
        "-0.4",
        "+7",
        "007",
        " 5 ",
        "5\t",
        "\xa05",
    ),
    *(
        "99.94",
        "99.95",
        "2147483647",
        "2147483647.5",
        "2147483648",
        "-2147483648",
        "9999999999.995",
        "99999999999",
    ),
    *(
        "9" * 50,
        "12.",
        ".5",
        "1e3",
        "1d",
        "inf",
        "NaN",
        "1,200",
        "$49.00",
        "12 pcs",
        "٣",
        "5\n",
        "",
        None,
    ),
]
EDGE_CASE_DATES = [
    *(
        "2025-03-07",
        "2025-3-7",
        "3/7/2025",
        "03/07/2025",
        "2025/03/07",
        "2025/3/7",
        "20250307",
        "20250307.0",
    ),
    *(
        "2025-03-09 02:30:00",
        "2025-03-07 09:05",
        "2025-03-07 9:05",
        "2025-03-07  09:05:59",
        "2025-03-07T09:05:00",
    ),
    *(
        "3/7/2025 9:05",
        "3/7/2025 9:05:30",
        "3/7/2025\xa09:05",
        "3/7/2025T9:05",
        "2025-03-07 24:00",
        "2025-03-07 9:60",
    ),
    *(
        "1741338300",
        "1741338300123",
        "9999999999",
        "45723",
        "45723.0",
        "45723.378472",
        "45723.9999999999",
        "+45723",
    ),
    *(
        "20000",
        "60000",
        "19999",
        "60000.5",
        "0",
        "-1.5",
        "999999",
        "1677-12-31",
        "1678-01-01",
        "2262-01-01",
    ),
    *(
        "1500-01-01",
        "2024-02-29",
        "2025-02-30",
        "25/3/2025",
        "0000-00-00",
        "3/4/25",
        "05.03.2025",
        "soon",
        "soon.0",
    ),
    *(
        " 2025-03-07 ",
        "\t2025-03-07\xa0",
        "2025-03-07\n",
        "2025-03-07.0",
        "N/A",
        "NULL",
        " nan ",
        "",
        None,
    ),
]
_RAW_VALUES_BY_TYPE = {
    schema.TEXT: EDGE_CASE_TEXT,
    schema.FLAG: EDGE_CASE_FLAGS,
    schema.DATE: EDGE_CASE_DATES,
    schema.TIMESTAMP: EDGE_CASE_DATES,
}
_ROW_COUNTS = {
    "accounts": 70,
    "subscriptions": 240,
    "feature_usage": 900,
    "support_tickets": 200,
    "churn_events": 90,
}


def _generate_typed_value(
    rng: random.Random, column_name: str, data_type: object
) -> object:
    if rng.random() < 0.1:
        return None
    if column_name == "feature_name":
        return f"feature_{rng.randrange(rng.choice([5, 150]))}"
    if column_name == "satisfaction_score":
        return rng.choice([0, 0, 0, 1, 2, 3, 4, 5, 5, -1, 9])
    if column_name == "usage_duration_secs":
        return rng.choice([0, -5, 2**31 - 1, *[rng.randrange(5_000)] * 30])
    return {
        schema.TEXT: lambda: rng.choice(
            ["Team", "Team", "Scale", "tEAM", "", "NA", 'a,\n"b"', "🙂", "～"]
        ),
        schema.FLAG: lambda: rng.random() < 0.3,
        schema.INTEGER: lambda: rng.choice([0, 1, rng.randrange(60)]),
        schema.MONEY: lambda: rng.choice(
            [0, 10, 120, -3, Decimal(rng.randrange(99_999)) / 100]
        ),
        schema.HOURS: lambda: Decimal(rng.randrange(9_999)) / 100,
        schema.DATE: lambda: date(rng.choice([2025, 2026]), rng.randint(2, 5), 9),
        schema.TIMESTAMP: lambda: datetime(
            rng.choice([2025, 2026]), rng.randint(2, 5), 9, 2, 30
        ),
    }[data_type]()


def _generate_id(
    rng: random.Random, entity: Entity, hot_key_fraction: float
) -> str | None:
    prefix = entity.name[0].upper()
    if rng.random() < hot_key_fraction:
        return f"{prefix}-1"
    if rng.random() < 0.15:
        return rng.choice(
            [
                None,
                None,
                "",
                "NULL",
                "gone",
                f"{prefix.lower()}-2",
                f" {prefix}-2",
                f"{prefix}-2\t",
            ]
        )
    return f"{prefix}-{rng.randrange(_ROW_COUNTS[entity.name])}"


def _rows(rng: random.Random, entity: Entity, raw: bool) -> list[dict]:
    pools = {
        name: _RAW_VALUES_BY_TYPE.get(data_type, EDGE_CASE_NUMBERS)
        for name, data_type in entity.columns.items()
    }
    raw_value_iters = {
        name: cycle(rng.sample(pool, len(pool))) for name, pool in pools.items()
    }
    has_unique_key = entity in PARENTS and not raw
    rows = []
    for index in range(_ROW_COUNTS[entity.name]):
        row = {
            name: (
                next(raw_value_iters[name])
                if raw
                else _generate_typed_value(rng, name, data_type)
            )
            for name, data_type in entity.columns.items()
        }
        row[entity.key] = (
            f"{entity.name[0].upper()}-{index}"
            if has_unique_key
            else _generate_id(rng, entity, 0.04)
        )
        if entity.parent:
            row[entity.parent.key] = _generate_id(rng, entity.parent, 1 / 3)
        rows.append(row)
    return rows if has_unique_key else [*rows, *rng.choices(rows, k=8), {}, {}]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        (entity.raw_name if raw else entity.name): _rows(rng, entity, raw)
        for raw in (False, True)
        for entity in ENTITIES
    }


def write_file(
    data_dir: Path, table_name: str, rows: Sequence[Mapping], part: int = 0
) -> None:
    """Write a Parquet part file for ``table_name``. Columns missing from a row are written as null."""
    schemas = {entity.name: entity.clean_schema for entity in ENTITIES}
    schemas.update({entity.raw_name: entity.raw_schema for entity in ENTITIES})
    path = Path(data_dir) / f"{table_name}.parquet" / f"part-{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schemas[table_name])), path
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all ten tables. Any table missing from ``tables`` is written empty."""
    for entity in ENTITIES:
        for table_name in (entity.name, entity.raw_name):
            write_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)

"""Tests for CSV I/O, stored tables and upserts. The malformed files and values are synthetic."""

from __future__ import annotations

import csv
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit
from pyspark.sql.types import StructType

from holdfast.operators.profiling import value_profile
from holdfast.plans.ingestion import load_analysis_tables
from holdfast.schema import ACCOUNTS, CHURN_EVENTS, ENTITIES
from holdfast.sources.csv import (
    HeaderMismatchError,
    read_csv_raw,
    read_csv_typed,
    write_csv,
)
from holdfast.sources.files import Folder
from holdfast.sources.keyed import KeyedTable
from holdfast.sources.store import Store
from holdfast.sources.tables import read_raw_tables, read_tables
from tests.comparison import assert_same_rows, rows, values
from tests.sample_data import EDGE_CASE_TEXT

TWO_STRING_SCHEMA = "a string, b string"


def test_csv_round_trip_preserves_text_in_first_and_last_columns(spark, table, output):
    data = list(product(EDGE_CASE_TEXT, repeat=2))
    write_csv(table(TWO_STRING_SCHEMA, *data), output)
    assert_same_rows(read_csv_raw(spark, output), [(a or "", b or "") for a, b in data])


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_lf_and_crlf_files_preserve_embedded_newlines(spark, tmp_path, ending):
    data = [("cr\r\nlf", "lf\n"), ("cr\r", "plain")]
    with open(tmp_path / "sent.csv", "w", newline="") as file:
        csv.writer(file, lineterminator=ending).writerows([("a", "b"), *data])
    assert (
        rows(read_csv_raw(spark, str(tmp_path), StructType.fromDDL(TWO_STRING_SCHEMA)))
        == data
    )


def test_mixed_line_endings_across_files_fail_read(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(b'a,b\r\n1,"x"\r\n2,y\r\n')
    (tmp_path / "2.csv").write_bytes(b"a,b\n3,z")
    with pytest.raises(Exception, match="FAILED_READ_FILE|has the columns"):
        read_csv_raw(
            spark, str(tmp_path), StructType.fromDDL(TWO_STRING_SCHEMA)
        ).collect()


def test_header_mismatch_raises(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(HeaderMismatchError):
        read_csv_raw(spark, str(tmp_path), StructType.fromDDL(TWO_STRING_SCHEMA))


@pytest.mark.parametrize("second_file", ["b,a\n1,2\n", "a,b\n1,2,3\n"])
def test_one_malformed_file_fails_entire_read(spark, tmp_path, second_file):
    (tmp_path / "1.csv").write_text("a,b\n" + "1,2\n" * 100)
    (tmp_path / "2.csv").write_text(second_file)
    with pytest.raises(Exception, match="FAILED_READ_FILE|has the columns"):
        read_csv_raw(
            spark, str(tmp_path), StructType.fromDDL(TWO_STRING_SCHEMA)
        ).collect()


def test_schema_is_inferred_from_all_values(spark, tmp_path):
    (tmp_path / "cells.csv").write_text(
        "whole,fraction,flag,spoilt\n1,1,TRUE,1\nN/A,2.5,false,1 pc\n"
    )
    typed_df = read_csv_typed(spark, str(tmp_path))
    assert [data_type for _, data_type in typed_df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
    ]
    assert rows(typed_df) == [(1, 1.0, True, "1"), (None, 2.5, False, "1 pc")]


def test_explicit_schema_converts_invalid_values_to_null(spark, tmp_path):
    (tmp_path / "cells.csv").write_text("seats,day\n3,2025-03-07\nmany,NULL\n")
    typed_df = read_csv_typed(
        spark, str(tmp_path), StructType.fromDDL("seats int, day date")
    )
    assert rows(typed_df) == [(3, date(2025, 3, 7)), (None, None)]


def test_export_round_trip_preserves_types(store, table):
    data = [
        (date(1678, 1, 1), datetime(2025, 3, 9, 2, 30), Decimal("-0.01"), 1 / 3, True),
        (None,) * 5,
    ]
    typed_df = table(
        "day date, moment timestamp_ntz, amount decimal(12,2), share double, flag boolean",
        *data,
    )
    assert_same_rows(store.export("sample", typed_df), data)


def test_table_can_be_replaced_by_query_on_itself(spark, store):
    original_df = store.replace("numbers", spark.range(3))
    original_path = store.location("numbers")
    assert sorted(
        values(store.replace("numbers", original_df.select(col("id") + 10)))
    ) == [10, 11, 12]
    assert sorted(values(original_df)) == [0, 1, 2]
    assert store.superseded("numbers") == [original_path]


def test_failed_write_preserves_previous_version(spark, store):
    store.replace("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        store.replace(
            "numbers", spark.range(100).filter(assert_true(col("id") < 99).isNull())
        )
    assert store.read("numbers").count() == 3
    assert store.replace("numbers", spark.range(5)).count() == 5


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(FileNotFoundError, match="marts/absent"):
        store.read("marts/absent")


def test_upserts_keep_latest_row_per_key_before_and_after_compaction(store, table):
    schema = StructType.fromDDL("key string, step int")
    keyed_table = KeyedTable(store, "latest", "key", schema, max_overlays=2)
    expected = {}
    assert keyed_table.read().count() == 0
    for step, keys in enumerate([["a", None], ["b"], ["a"], [None, "c"], ["b"]]):
        keyed_table.upsert(table(schema, *[(key, step) for key in keys]), step=step)
        expected.update(dict.fromkeys(keys, step))
        assert_same_rows(keyed_table.read(), expected.items())
        assert keyed_table.notes["step"] == step
    assert len(store.superseded("latest")) == 3


def test_read_tables_is_consistent_across_parquet_csv_and_store(
    spark, awkward, store, tmp_path
):
    source_tables = read_tables(spark, awkward)
    for entity in ENTITIES:
        cleaned_df = source_tables[entity].replace(
            ["", "NULL", "null", "NaN", "nan", "None", "N/A", "n/a"], None
        )
        write_csv(
            cleaned_df.withColumn("remark", lit("ignored")),
            f"{tmp_path}/{entity.name}.csv",
        )
        assert_same_rows(read_tables(spark, str(tmp_path))[entity], cleaned_df)

    store.replace(f"layer/{ACCOUNTS.name}", source_tables.accounts)
    assert_same_rows(
        read_tables(spark, store.folder.path("layer")).accounts, source_tables.accounts
    )


def test_csv_ingestion_preserves_newlines_and_text_and_converts_null_tokens(
    spark, tmp_path, output
):
    raw_rows = [
        (
            "C-1",
            "NA",
            "2025-03-07",
            " None",
            "-1.50",
            "True",
            "False",
            "NA",
            "a\r\nb\\",
        ),
        ("C-2", "nan", "N/A", "", "NULL", "n/a", "None", "null", "NULL"),
    ]
    for entity, name in [
        (entity, name) for entity in ENTITIES for name in (entity.name, entity.raw_name)
    ]:
        with open(tmp_path / f"{name}.csv", "w", newline="") as file:
            csv.writer(file).writerows(
                [list(entity.columns), *(raw_rows if entity is CHURN_EVENTS else [])]
            )

    assert (
        rows(read_raw_tables(spark, str(tmp_path)).churn_events.fillna("")) == raw_rows
    )
    profile_df = (
        load_analysis_tables(spark, str(tmp_path), output)
        .filter("table_name = 'churn_events'")
        .drop("table_name")
    )
    expected_row = (
        "C-1",
        "NA",
        date(2025, 3, 7),
        " None",
        Decimal("-1.50"),
        True,
        False,
        None,
        "a\r\nb\\",
    )
    assert rows(read_tables(spark, output).churn_events) == [
        expected_row,
        ("C-2", *[None] * 8),
    ]
    expected_stats = [
        (0, 2, 6),
        *[(1, 1, total) for total in (2, 20_154, 5, -1.5, 1, 0)],
        (2, 0, 0),
        (1, 1, 5),
    ]
    assert {name: tuple(stats) for name, _, *stats in rows(profile_df)} == dict(
        zip(CHURN_EVENTS.columns, expected_stats)
    )


def test_timestamp_sum_ignores_session_time_zone(table):
    dst_timestamp_df = table(
        "moment timestamp_ntz", (datetime(1970, 7, 1, microsecond=1),), (None,)
    )
    assert rows(value_profile(dst_timestamp_df)) == [
        ("moment", 2, 1, 1, 181 * 86_400_000_000 + 1)
    ]


def test_store_lists_table_directory_once_and_detects_external_writes(
    spark, store, output, monkeypatch
):
    Store(spark, output).note("marker", step=0)
    original_entries, list_calls = Folder.entries, []
    with monkeypatch.context() as patch:
        patch.setattr(
            Folder,
            "entries",
            lambda *args: list_calls.append(args) or original_entries(*args),
        )
        for step in range(1, 6):
            store.note("marker", step=step)
    Store(spark, output).note("marker", step=6)
    assert len(list_calls) == 1 and store.current("marker").manifest["step"] == 6

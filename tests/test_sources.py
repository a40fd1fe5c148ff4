"""Tests for reading and writing events, the city lookup table, marts and scratch tables."""

import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from geomarts.schemas import MissingFieldsError
from geomarts.sources.cities import ingest_raw_cities, read_cities, write_cities
from geomarts.sources.events import (
    append_to_date_partitions,
    read_core_events,
    read_events,
    write_date_partitions,
)
from geomarts.sources.files import Location
from geomarts.sources.marts import IncompleteTableError, read_mart, write_mart
from geomarts.sources.scratch import materialize, scratch_path
from tests.support import (
    CITY_SCHEMA,
    assert_rows,
    day,
    events,
    make_dataframe,
    make_message,
    collect_sorted_rows,
)

READERS = pytest.mark.parametrize("read", [read_events, read_core_events])


@READERS
def test_date_range_is_inclusive_and_prunes_other_partitions(spark, tmp_path, read):
    write_date_partitions(
        events(*(make_message(1, day_num) for day_num in (1, 2, 21, 22))), str(tmp_path)
    )
    # Add a corrupt file so that any read of this partition fails.
    (tmp_path / f"date={day(22)}" / "broken.parquet").write_text("not Parquet")
    result_df = read(spark, str(tmp_path), day(1), day(21))
    assert_rows(result_df.select("date"), [(day(1),), (day(2),), (day(21),)])
    empty_df = read(spark, str(tmp_path), day(5), day(6))
    assert empty_df.isEmpty() and empty_df.dtypes == result_df.dtypes


@READERS
def test_reports_missing_fields(spark, tmp_path, read):
    incomplete_df = events(make_message(1, 1)).withColumn(
        "event", col("event").dropFields("message_to")
    )
    write_date_partitions(incomplete_df.drop("lon"), str(tmp_path))
    with pytest.raises(MissingFieldsError, match="lon, event.message_to"):
        read(spark, str(tmp_path))


@READERS
def test_reports_field_missing_from_one_batch_in_middle_partition(
    spark, tmp_path, read
):
    write_date_partitions(
        events(*(make_message(1, day_num) for day_num in (1, 2, 3))), str(tmp_path)
    )
    append_to_date_partitions(events(make_message(2, 2)).drop("lat"), str(tmp_path))
    with pytest.raises(MissingFieldsError, match=f"date={day(2)}.*: lat"):
        read(spark, str(tmp_path))
    assert read(spark, str(tmp_path), start=day(3)).count() == 1


@pytest.mark.parametrize("on", [1, 2])
def test_read_events_merges_schemas_across_partitions(spark, tmp_path, on):
    write_date_partitions(events(make_message(1, 3 - on)), str(tmp_path))
    event_with_client = col("event").withField("client", lit("app"))
    append_to_date_partitions(
        events(make_message(2, on)).withColumn("event", event_with_client),
        str(tmp_path),
    )
    (tmp_path / f"date={day(3)}").mkdir()
    for end in (2, 3):
        result_df = read_events(spark, str(tmp_path), end=day(end)).select(
            "date", "event.client"
        )
        assert_rows(result_df, [(day(on), "app"), (day(3 - on), None)])


def test_failed_write_preserves_previous_mart(spark, tmp_path):
    write_mart(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="stop"):
        write_mart(
            spark.range(9).selectExpr("if(id = 5, raise_error('stop'), id)"),
            str(tmp_path),
        )
    assert_rows(read_mart(spark, str(tmp_path)), [(0,), (1,)])


def test_read_events_raises_on_invalid_path(spark, tmp_path):
    (tmp_path / "something else").mkdir()
    for path in (tmp_path, tmp_path / "absent"):
        with pytest.raises(FileNotFoundError):
            read_events(spark, str(path))


def test_cities_round_trip_through_csv(spark, tmp_path):
    names = [
        ' a, "b" ',
        "back\\slash\\",
        "two\nlines",
        "Ōé",
        "#1",
        "",
        "null",
        "city",
        None,
    ]
    city_rows = [(name, -33.123456789012345, 1e-7, "UTC") for name in names]
    city_rows += [("odd", math.nan, math.inf, ""), (None, None, None, None)]
    write_cities(make_dataframe(CITY_SCHEMA, city_rows), str(tmp_path))
    assert_rows(read_cities(spark, str(tmp_path)), city_rows)


def test_read_cities_resolves_columns_by_name(spark, tmp_path):
    file = tmp_path / "cities.csv"
    file.write_bytes(b"id,timezone,city,city_lon,city_lat\r\n1,UTC,A,151.5,unknown\r\n")
    assert collect_sorted_rows(read_cities(spark, str(file))) == [
        ("A", None, 151.5, "UTC")
    ]
    file.write_text("city,lat,lng\nA,1,2\n")
    with pytest.raises(MissingFieldsError, match="city_lat, city_lon, timezone"):
        read_cities(spark, str(file))


def test_ingest_raw_cities_skips_only_headers_and_blank_lines(spark, tmp_path):
    file = tmp_path / "raw.csv"
    file.write_text(
        "city;lat;lng\nA;-33,87;151,21;extra\n  \ncity;lat;lng\nBad;x;y\n;1\n"
    )
    assert_rows(
        ingest_raw_cities(spark, str(file)),
        [("A", -33.87, 151.21), ("Bad", None, None), (None, 1.0, None)],
    )


def test_mart_is_fully_overwritten_and_requires_success_marker(spark, tmp_path):
    write_mart(spark.range(5), str(tmp_path))
    write_mart(spark.range(1), str(tmp_path))
    assert collect_sorted_rows(read_mart(spark, str(tmp_path))) == [(0,)]
    (tmp_path / "_SUCCESS").unlink()
    with pytest.raises(IncompleteTableError):
        read_mart(spark, str(tmp_path))


def test_listing_preserves_special_characters_and_create_json_never_overwrites(
    spark, tmp_path
):
    directory = Location(spark, str(tmp_path / "a, b"))
    names = ["1,2", "x y", "é%3A"]
    assert directory.names() == []
    for name in names:
        (directory / name).create_json({"name": name})
    with pytest.raises(FileExistsError):
        (directory / "x y").create_json({})
    assert directory.names() == names
    assert (directory / "x y").read_json() == {"name": "x y"}


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(
        Path(checkpoint_dir).name in Path(file).parts for file in files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "rows")

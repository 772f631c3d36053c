import gzip
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error

from deedbook.sources import scratch
from deedbook.sources.batches import TableSet, UnfinishedBatchError
from deedbook.sources.documents import parse_envelopes, parse_mixed
from deedbook.sources.lines import UnknownMonthError, read_lines
from tests.builders import frame, lines
from tests.compare import collect_sorted_rows


@pytest.mark.parametrize("split_bytes", [700, 1 << 27])
def test_line_numbers_are_independent_of_partition_size(
    spark, settings, tmp_path, split_bytes
):
    texts = [f"line {n}" * (n % 4) for n in range(900)]
    (tmp_path / "b.csv").write_text("\r\n".join(texts[400:800]) + "\r\n")
    (tmp_path / "a.csv").write_text("\n".join(texts[:400]))
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress("\n".join(texts[800:]).encode()))
    with settings({"spark.sql.files.maxPartitionBytes": split_bytes}):
        numbered_rows = read_lines(spark, str(tmp_path)).orderBy("seq").collect()
    assert numbered_rows == list(enumerate(texts, start=1))


def test_line_filter_preserves_numbering_and_applies_before_write(
    spark, settings, tmp_path
):
    texts = [f"{'wanted' if n % 100 == 7 else 'other'} {n}" for n in range(1, 2_001)]
    (tmp_path / "complete.csv").write_text("\n".join(texts))
    with settings({"spark.sql.files.maxPartitionBytes": 3_000}):
        filtered_df = read_lines(
            spark, str(tmp_path), wanted=col("raw_line").contains("wanted")
        )
    assert sorted(filtered_df.collect()) == [
        (n, f"wanted {n}") for n in range(7, 2_000, 100)
    ]
    assert (
        sum(spark.read.parquet(file).count() for file in filtered_df.inputFiles()) < 50
    )


def test_file_month_is_inferred_from_path(spark, tmp_path):
    (tmp_path / "2022-12").mkdir()
    months = {
        "part-0.txt": (2022, 12),
        "sales_2023_04.csv": (2023, 4),
        "May 2023.txt": (2023, 5),
    }
    for name in months:
        (tmp_path / "2022-12" / name).write_text(name)
    rows = read_lines(spark, str(tmp_path), monthly=True).orderBy("seq").collect()
    assert [row[1:] for row in rows] == [
        (date(*year_month, 1), 1, name) for name, year_month in months.items()
    ]
    (tmp_path / "dismay_2023.csv").write_text("some month")
    with pytest.raises(UnknownMonthError, match="dismay_2023.csv"):
        read_lines(spark, str(tmp_path), monthly=True)
    explicit_month_df = read_lines(
        spark, str(tmp_path / "dismay_2023.csv"), month=date(2023, 7, 9)
    )
    assert collect_sorted_rows(explicit_month_df, "file_month") == [(date(2023, 7, 1),)]


@pytest.mark.parametrize("tail", [',"y":1', ',"complete":true}', "]", "],[1", ",{}"])
def test_json_line_with_trailing_content_is_malformed(spark, tail):
    envelope = '{"key":"7,,ELM ROAD,,B1","value":{"Price":1}}'
    for parse, text in ((parse_mixed, '{"Tran_uid":"x"}'), (parse_envelopes, envelope)):
        parsed_df = parse(lines(spark, text, text + tail))
        assert collect_sorted_rows(parsed_df, "seq", "reason") == [
            (1, None),
            (2, "malformed"),
        ]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_special_characters_round_trip_in_every_format(spark, tmp_path, file_format):
    texts = [
        "",
        None,
        " x ",
        '"',
        'a,"b"\\',
        "two\nlines",
        "a\r\nb",
        "#",
        "\\N",
        "\N{SNOWMAN}",
    ]
    df = frame(spark, [(text, None) for text in texts], "text STRING, day DATE")
    tables = TableSet(spark, tmp_path, file_format)
    tables.save("first", texts=df)
    assert collect_sorted_rows(tables.read("texts")) == collect_sorted_rows(df)


def test_failed_batch_changes_nothing_and_blocks_writes_until_abandoned(
    spark, tmp_path
):
    tables = TableSet(spark, tmp_path)
    tables.save("first", a=spark.range(1), b=spark.range(1))
    failing_df = spark.range(2).filter(raise_error("lost").isNull())
    with pytest.raises(Exception, match="lost"):
        tables.save("second", a=spark.range(2), b=failing_df)
    assert (tables.read("a").count(), tables.unfinished_batch()) == (1, "second")
    with pytest.raises(UnfinishedBatchError):
        tables.begin("third")

    tables.abandon_unfinished()
    tables.save("third", a=spark.range(3))
    assert (tables.read("a").count(), tables.read("b").count()) == (3, 1)
    assert tables.last_commit().batches == ["first", "third"]


def test_second_concurrent_commit_is_rejected(spark, tmp_path):
    tables = TableSet(spark, tmp_path)
    first_batch = tables.begin("one")
    second_batch = tables.begin("other")
    first_batch.append("numbers", spark.range(1))
    second_batch.append("numbers", spark.range(5))
    first_batch.commit()
    with pytest.raises(FileExistsError):
        second_batch.commit()
    assert tables.read("numbers").count() == 1


def test_overwrite_keeps_previous_snapshot_readable(spark, tmp_path):
    tables = TableSet(spark, tmp_path)
    tables.save("numbers", numbers=spark.range(2))
    previous_df = tables.read("numbers")
    tables.save("numbers", numbers=previous_df.union(previous_df))
    assert (previous_df.count(), tables.read("numbers").count()) == (2, 4)


def test_batch_name_with_path_traversal_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="batch name"):
        TableSet(spark, tmp_path).begin("../elsewhere")


def test_intermediate_tables_are_written_to_shared_folder(spark):
    (file,) = scratch.materialise(spark.range(1).coalesce(1)).inputFiles()
    assert scratch.shared_folder(spark).removeprefix("file:") in file


def test_run_cleanup_removes_only_its_own_intermediate_tables(spark):
    existing_df = scratch.materialise(spark.range(1))
    with scratch.tidy_run(spark):
        intermediate_df = scratch.materialise(spark.range(2))
        output = TableSet.at(spark, None, "output")
        output.save("first", numbers=intermediate_df)
    assert not any(
        Path(file.removeprefix("file:")).exists()
        for file in intermediate_df.inputFiles()
    )
    assert (existing_df.count(), output.read("numbers").count()) == (1, 2)


def mock_session_without_checkpoint_dir(master: str):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_only_local_session_falls_back_to_temp_dir():
    assert Path(
        scratch.shared_folder(mock_session_without_checkpoint_dir("local[2]"))
    ).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(mock_session_without_checkpoint_dir("yarn"))

"""Tests for reading, writing and splitting labelled reviews. Review texts and malformed records are synthetic."""

import csv
import io
import json
import math
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from staylens.jobs.splitting import split_by_header, split_dataset
from staylens.operators.csv_profile import profile_columns, profile_records
from staylens.operators.datasets import with_copy_number, split_exact, split_by_hash
from staylens.plans import datasets, datasets_sql
from staylens.sources import text_files
from tests.support import (
    assert_same_rows,
    make_df,
    records,
    run_sql,
    read_table_rows,
    to_sorted_tuples,
)

LABELLED_SCHEMA = "review string, rating int"


def make_input_dir(tmp_path, **files):
    input_dir = tmp_path / "raw"
    input_dir.mkdir()
    for name, text in files.items():
        (input_dir / f"{name}.csv").write_bytes(text.encode())
    return str(input_dir)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_fields_are_read_verbatim_by_position(spark, tmp_path, line_end):
    expected = {
        '"x, ""y"" z",4': ('x, "y" z', 4),
        '"a\r\nb\nc",+5,surplus': ("a\r\nb\nc", 5),
        " back\\ ,4.0": (" back\\ ", None),
        "#1, 2": ("#1", None),
        'big,"3000000000"': ("big", None),
        '"",-1': (None, -1),
        ",": (None, None),
        '""': (None, None),
        "bare": ("bare", None),
        "  ": ("  ", None),
        '"ends in\r"': ("ends in\r", None),
    }
    path = make_input_dir(
        tmp_path, odd=(2 * line_end).join(["", '"Text","Stars"', *expected])
    )
    assert Counter(
        to_sorted_tuples(text_files.read_labelled_csv(spark, path))
    ) == Counter(expected.values())
    assert text_files.read_labelled_csv(spark, path).count() == len(expected)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.none() | st.text('a ,"\\\r\n\t#é😍', min_size=1),
            st.none() | st.integers(-9, 9),
        ),
        min_size=30,
    )
)
def test_csv_round_trip_preserves_rows(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("csv") / "reviews")
    text_files.write_csv(make_df(spark, rows, LABELLED_SCHEMA), path)
    assert Counter(
        to_sorted_tuples(text_files.read_labelled_csv(spark, path))
    ) == Counter(rows)


def test_read_raw_csv_uses_header_and_infers_schema(spark, tmp_path):
    raw_df = text_files.read_raw_csv(
        spark, make_input_dir(tmp_path, raw='Review,Rating\n"two\nlines",4\n')
    )
    assert raw_df.dtypes == [("Review", "string"), ("Rating", "int")]
    assert to_sorted_tuples(raw_df) == [("two\nlines", 4)]


@pytest.mark.parametrize("archived", [False, True], ids=["files", "archived texts"])
def test_profiles_each_file_independently(spark, tmp_path, archived):
    path = make_input_dir(
        tmp_path,
        numbers=f'a,"b,""c""",d,e\r\n+1,{2**63},.5, 1\r\n\r\n"-2",,1e-3\r\n',
        long='a\n"' + 'x""\n' * 50_000 + '"',
        header="a",
        nothing="\n",
    )
    files = [(file.name, file.read_bytes().decode()) for file in Path(path).iterdir()]
    files_df = make_df(spark, files, "file_name string, csv_text string")
    profile_df = (
        profile_columns(files_df)
        if archived
        else profile_records(text_files.read_csv_records(spark, path))
    )
    assert to_sorted_tuples(profile_df) == [
        ("header.csv", 1, "a", "string", 0, 0),
        ("long.csv", 1, "a", "string", 1, 0),
        ("numbers.csv", 1, "a", "bigint", 2, 0),
        ("numbers.csv", 2, 'b,"c"', "double", 2, 1),
        ("numbers.csv", 3, "d", "double", 2, 0),
        ("numbers.csv", 4, "e", "string", 2, 1),
    ]


@pytest.mark.parametrize(
    ("rows", "share", "held_out"),
    [
        (0, 0.2, 0),
        (1, 0.2, 1),
        (11, 0.2, 3),
        (15, 0.2, 3),
        (9, 0, 0),
        (9, 1, 9),
        (1_000_001, 0.3, 300_001),
    ],
)
def test_split_exact_rounds_test_size_up(spark, rows, share, held_out):
    split_counts = dict(
        to_sorted_tuples(
            split_exact(spark.range(rows), share, key="id").groupBy("split").count()
        )
    )
    assert (split_counts.get("test", 0), split_counts.get("train", 0)) == (
        held_out,
        rows - held_out,
    )


def test_split_exact_depends_on_seed_not_partitioning(spark):
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("value")
    )
    assignments = to_sorted_tuples(split_exact(df))
    assert assignments == to_sorted_tuples(
        split_exact(df.repartition(7).sortWithinPartitions(F.desc("value")))
    )
    assert assignments != to_sorted_tuples(split_exact(df, seed=1))
    assert assignments.count((None, "test")) == pytest.approx(200, abs=50)


def test_with_copy_number_spreads_skewed_duplicates_across_partitions(spark):
    df = make_df(spark, [("common", 1)] * 95 + [("rare", None)] * 2, LABELLED_SCHEMA)
    numbered = to_sorted_tuples(
        with_copy_number(df, copies_per_task=10).select(
            "review", "copy_no", F.spark_partition_id()
        )
    )
    assert [row[:2] for row in numbered] == [
        *(("common", n) for n in range(1, 96)),
        ("rare", 1),
        ("rare", 2),
    ]
    assert (
        len(
            {partition_id for review, _, partition_id in numbered if review == "common"}
        )
        > 1
    )


def test_split_exact_rejects_out_of_range_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        split_exact(spark.range(3), 20)


def test_hash_split_is_stable_when_rows_are_added(spark):
    superset_assignments = set(
        to_sorted_tuples(split_by_hash(spark.range(-500, 5000).repartition(3), "id"))
    )
    assert (
        set(to_sorted_tuples(split_by_hash(spark.range(0, 1000, 3), "id")))
        <= superset_assignments
    )


def test_hash_split_holds_out_about_20_percent_of_each_group(spark, data_dir):
    rows = to_sorted_tuples(datasets.stable_seeded_split(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        (row["review_id"], row["rating"])
        for row in read_table_rows(data_dir, "train_reviews")
    )
    midpoint = len(rows) // 2
    for group in [
        rows,
        rows[:midpoint],
        rows[midpoint:],
        *([row for row in rows if row[1] == rating] for rating in range(1, 6)),
    ]:
        assert abs(
            sum(row[2] == "test" for row in group) - len(group) / 5
        ) <= 2 * math.sqrt(len(group))


@pytest.mark.parametrize("dataset", ["data_dir", "awkward_dir", "empty_dir"])
def test_split_job_preserves_all_records(spark, request, dataset):
    dataset_dir = request.getfixturevalue(dataset)
    rows = to_sorted_tuples(datasets.dataset_split_job(spark, dataset_dir))
    assert Counter(row[1:] for row in rows) == Counter(
        row[1:3]
        for row in to_sorted_tuples(
            run_sql(dataset_dir, datasets_sql.READ_LABELLED_CSV)
        )
    )
    assert sum(row[0] == "test" for row in rows) == -(-len(rows) // 5)


def test_split_job_writes_standard_csv_and_json_lines(spark, tmp_path):
    input_dir = make_input_dir(
        tmp_path, raw='Review,Rating\n"say ""hi""\nnow",5\n,4\né,\n'
    )
    output_dirs = split_dataset(spark, input_dir, str(tmp_path / "out"), test_share=1)
    csv_rows = [
        row
        for file in Path(output_dirs.test).glob("*.csv")
        for row in csv.DictReader(file.read_text("utf-8").splitlines(True))
    ]
    assert sorted((row["review"], row["rating"]) for row in csv_rows) == [
        ("", "4"),
        ('say "hi"\nnow', "5"),
        ("é", ""),
    ]
    json_rows = [
        json.loads(line)
        for file in Path(output_dirs.unlabelled).glob("*.json")
        for line in file.read_text("utf-8").splitlines()
    ]
    assert sorted(json_rows, key=str) == [
        {"review": 'say "hi"\nnow'},
        {"review": "é"},
        {"review": None},
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        split_dataset(spark, input_dir, str(tmp_path / "out"))


def test_split_with_explicit_label_preserves_columns_and_header_names(spark, tmp_path):
    input_dir = make_input_dir(
        tmp_path, raw='Review,Hotel No.,Rating\n"two\nlines",7,4\n'
    )
    with pytest.raises(ValueError, match="no label column Stars"):
        split_dataset(spark, input_dir, str(tmp_path / "out"), label="Stars")
    output_dirs = split_dataset(
        spark, input_dir, str(tmp_path / "out"), test_share=1, label="Rating"
    )
    assert_same_rows(
        text_files.read_raw_csv(spark, output_dirs.test),
        text_files.read_raw_csv(spark, input_dir),
    )
    assert records(spark.read.json(output_dirs.unlabelled)) == [
        {"review": "two\nlines", "hotel no.": 7}
    ]


def parse_csv_fields(csv_text):
    """Return each record's non-empty fields as (lowercase column name, value) pairs, sorted by name."""
    header, *rows = [
        row for row in csv.reader(io.StringIO(csv_text, newline="")) if row
    ] or [[]]
    index_by_name = {
        name.lower(): idx for idx, name in reversed(list(enumerate(header)))
    }
    return [
        tuple(
            (name, row[idx])
            for name, idx in sorted(index_by_name.items())
            if idx < len(row) and row[idx]
        )
        for row in rows
    ]


@pytest.mark.parametrize("dataset", ["data_dir", "awkward_dir", "empty_dir"])
def test_header_split_job_preserves_all_values(spark, request, dataset):
    dataset_dir = request.getfixturevalue(dataset)
    rows = to_sorted_tuples(datasets.header_split_job(spark, dataset_dir))
    expected = Counter(
        record
        for file in read_table_rows(dataset_dir, "review_files")
        for record in parse_csv_fields(file["csv_text"])
    )
    assert (
        Counter(tuple(zip(names, values, strict=True)) for _, names, values in rows)
        == expected
    )
    assert sum(row[0] == "test" for row in rows) == -(-len(rows) // 5)


def test_split_by_header_matches_columns_by_name_across_files(spark, tmp_path):
    files = {
        "first": 'Rating,Hotel No.,REVIEW,review\r\n4.5,007,"two\r\nlines",ignored,surplus\r\n\r\n 2,,"cr\r"\r\n,\r\n',
        "second": 'review,Split\n"cr\r",\n""\nlast,n/a',
        "wide": ",".join(f"c{idx}" for idx in range(40)) + "\n" + "," * 39 + "far\n",
    }
    input_dir = make_input_dir(tmp_path, **files)
    output_dirs = split_by_header(spark, input_dir, str(tmp_path / "out"), test_share=1)
    csv_rows = [
        row
        for file in Path(output_dirs.test).glob("*.csv")
        for row in parse_csv_fields(file.read_bytes().decode())
    ]
    assert Counter(csv_rows) == Counter(
        record for text in files.values() for record in parse_csv_fields(text)
    )
    assert {"review", "hotel no.", "split", "rating"} - set(
        spark.read.json(output_dirs.unlabelled).columns
    ) == {"rating"}


def test_split_by_header_requires_label_and_accepts_label_only_input(spark, tmp_path):
    input_dir = make_input_dir(tmp_path, raw='Rating\n4\n""\n')
    with pytest.raises(ValueError, match="no label column stars"):
        split_by_header(spark, input_dir, str(tmp_path / "out"), label="Stars")
    output_dirs = split_by_header(spark, input_dir, str(tmp_path / "out"), test_share=1)
    assert to_sorted_tuples(text_files.read_csv_as_text(spark, output_dirs.test)) == [
        (None,),
        ("4",),
    ]
    assert to_sorted_tuples(spark.read.text(output_dirs.unlabelled)) == [("{}",)] * 2

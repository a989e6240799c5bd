"""End-to-end tests for the corpus CLI, chaining each command's output into the next."""

import math

import pytest

from staylens.llm.commands import main
from tests.support import make_df, to_sorted_tuples


@pytest.fixture
def run(spark, small_data_dir, tmp_path, monkeypatch):
    """Return a command runner that expands ``{data}`` to the dataset path and ``{out}`` to a temporary directory."""
    monkeypatch.setattr("staylens.cli.arguments.build_session", lambda *_: spark)
    return lambda command: main(
        command.format(data=small_data_dir, out=tmp_path).split()
    )


@pytest.fixture
def written(spark, tmp_path):
    return lambda subdir, *columns: to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/{subdir}").select(*columns)
    )


def test_commands_round_trip_text_through_token_shards(run, written):
    run("filter-quality {data}/documents.parquet {out}/good")
    run("drop-near-duplicates {out}/good {out}/unique --bits 3")
    run("mask-secrets {out}/unique {out}/masked --owner lang")
    run("mix {out}/masked {out}/mixed --weight src1=1 --weight *=9 --block-size 2")
    run("remove-repeats {out}/mixed {out}/novel --window 12")
    run("score {out}/good {out}/novel {out}/scored")
    run("shard {out}/scored {out}/map 3 {out}/shards")
    run("encode {out}/shards {out}/encoded --alpha 0.2")
    run("decode {out}/encoded {out}/decoded")
    sources = written("mixed", "source")
    src1_blocks, other_blocks = (
        math.ceil(row_count / 2)
        for row_count in (
            sources.count(("src1",)),
            len(sources) - sources.count(("src1",)),
        )
    )
    assert abs(src1_blocks - (src1_blocks + other_blocks) / 10) < 1
    assert (
        written("decoded", "doc_id", "text") == written("novel", "doc_id", "text") != []
    )
    assert set(written("decoded", "shard")) == {(0,), (1,), (2,)}


def test_search_returns_k_neighbours_from_saved_index(run, written):
    run("index {data}/embeddings.parquet {out}/index")
    run("search {out}/index {data}/embeddings.parquet {out}/found --k 2")
    assert len(written("found", "rank")) == 2 * len(written("index", "node"))


def test_classifies_urls_using_rules_and_labels(spark, tmp_path, run, written):
    # Synthetic URLs.
    labelled_urls = [
        ("http://casino.example/en/", True),
        ("http://casino.example/", True),
        ("http://books.example/", False),
    ]
    make_df(spark, labelled_urls, "url string, blocked boolean").write.parquet(
        f"{tmp_path}/urls"
    )
    run("judge-urls {out}/urls {out}/urls {out}/judged --rule allow=casino.example/en/")
    assert [verdict for _, verdict in written("judged", "url", "verdict")] == [
        "allow",
        "block",
        "allow",
    ]

"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random

import pytest
import xxhash

from staylens.llm import covering, queries, simhash
from staylens.llm.components import EDGE_SCHEMA, connected_components
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    words,
)
from tests.support import make_df, to_sorted_tuples


def reference_fingerprint(text):
    tokens = words(ascii_lower(text))
    shingles = [
        tokens[start : start + 4] for start in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_connected_components(fingerprints, max_distance=4):
    """Return the lowest index in each fingerprint's connected component, linking by Hamming distance."""
    root_by_node = {}
    for root in range(len(fingerprints)):
        frontier = [] if root in root_by_node else [root]
        while frontier:
            root_by_node[node := frontier.pop()] = root
            distances = (
                (fingerprint ^ fingerprints[node]).bit_count()
                for fingerprint in fingerprints
            )
            neighbours = (
                other
                for other, distance in enumerate(distances)
                if distance <= max_distance
            )
            frontier = list({*frontier, *neighbours} - root_by_node.keys())
    return [root_by_node[i] for i in range(len(fingerprints))]


def signed(bits):
    return int.from_bytes(bits.to_bytes(8), signed=True)


@pytest.mark.parametrize("block_threshold", [0, 1, 2])
@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 9])
def test_blocks_cover_all_bits_and_codes_cover_all_values(
    max_distance, block_threshold
):
    blocks = covering.blocks(max_distance, block_threshold)
    assert [
        bit for block in blocks for bit in range(block.shift, block.shift + block.width)
    ] == list(range(64))
    assert sum(block.threshold + 1 for block in blocks) > max_distance
    assert all(
        flips[0].bit_count() <= block.radius
        for block in blocks
        for flips in block.flips()
    )


def test_block_threshold_increases_with_corpus_size():
    assert [
        covering.choose_block_threshold(4, row_count)
        for row_count in (0, 10**7, 10**9, 10**11)
    ] == [1, 1, 2, 2]
    for block in covering.blocks(4, 1) + covering.blocks(4, 2):
        assert block.visits() == sum(map(len, block.flips())) / len(block.flips())


@pytest.mark.parametrize(
    "nearness",
    [
        simhash.SimHashConfig(),
        simhash.SimHashConfig(tile_size=8),
        simhash.SimHashConfig(block_threshold=2),
        simhash.SimHashConfig(4, 1),
    ],
    ids=["standard", "small tiles", "two blocks", "one bit"],
)
def test_similarity_edges_yield_same_components_as_brute_force(spark, nearness):
    rng = random.Random(3)

    def flip_random_bits(fingerprint, bits):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), bits))

    centres = [rng.getrandbits(64) for _ in range(300)]
    neighbours = [
        flip_random_bits(centre, rng.choice([1, 2, 4, 4, 4, 5])) for centre in centres
    ]
    fingerprints = sorted(
        {
            *centres,
            *neighbours,
            *(flip_random_bits(centres[0], rng.randint(1, 4)) for _ in range(150)),
        },
        key=signed,
    )
    df = make_df(
        spark,
        [(signed(fingerprint),) for fingerprint in fingerprints],
        "fingerprint bigint",
    )
    groups = zip(
        fingerprints,
        reference_connected_components(fingerprints, nearness.max_distance),
        strict=True,
    )
    expected = [
        (signed(fingerprint), signed(fingerprints[root]))
        for fingerprint, root in groups
        if fingerprint != fingerprints[root]
    ]
    assert (
        to_sorted_tuples(
            connected_components(simhash.build_similarity_edges(df, nearness))
        )
        == expected
    )


def test_connected_components_merges_chain_split_across_tasks(spark):
    nodes = random.Random(1).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:], strict=False)]
    assert to_sorted_tuples(
        connected_components(make_df(spark, edges, EDGE_SCHEMA), links_at_once=7)
    ) == [(n, 0) for n in range(1, 60)]


def test_drops_near_duplicates_and_keeps_distinct_texts(spark):
    original = generate_text(1, 3000)
    texts = [
        generate_text(2, 100),
        original,
        f"{original} postscript",
        *[original.replace(" ", "\t")] * 40,
        generate_text(3, 100),
    ]
    assert to_sorted_tuples(
        simhash.drop_near_duplicates(documents(spark, texts)).select("doc_id")
    ) == [(0,), (1,), (43,)]


def test_edge_case_rows_are_grouped_by_text(odd_docs):
    fingerprints = [reference_fingerprint(text) for _, text, *_ in EDGE_CASE_ROWS]
    components = [1, 1, 1, 4, 4, 5, 5, None, 1, -(2**63), 6, 7, 4]
    expected = zip(
        [row[0] for row in EDGE_CASE_ROWS],
        map(signed, fingerprints),
        components,
        strict=True,
    )
    assert sorted(
        to_sorted_tuples(simhash.find_near_duplicate_groups(odd_docs)), key=str
    ) == sorted(expected, key=str)


def test_keeps_exactly_one_edge_case_row_per_group(odd_docs):
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert [row[0] for row in to_sorted_tuples(deduplicated_df)] == [
        None,
        -(2**63),
        1,
        4,
        5,
        5,
        6,
        7,
    ]


def test_empty_input_returns_no_groups(no_docs):
    assert to_sorted_tuples(simhash.find_near_duplicate_groups(no_docs)) == []


def test_near_duplicates_query_matches_brute_force(spark, data_dir, stored_docs):
    fingerprints = [reference_fingerprint(doc["text"]) for doc in stored_docs]
    groups = zip(
        stored_docs,
        fingerprints,
        reference_connected_components(fingerprints),
        strict=True,
    )
    expected = [
        (doc["doc_id"], f"{fingerprint:016x}", stored_docs[root]["doc_id"])
        for doc, fingerprint, root in groups
    ]
    assert to_sorted_tuples(queries.near_duplicates(spark, data_dir)) == expected

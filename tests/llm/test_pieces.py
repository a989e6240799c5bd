"""Tests for subword sampling: the sampled distribution, per-key determinism and lossless decoding."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from staylens.llm import pieces, queries
from staylens.llm.lattice import SegmentationSampler, decode_pieces
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import make_df, records, to_sorted_tuples

TOY_PIECES = {
    " ": -2.0,
    "a": -1.5,
    "b": -2.0,
    " a": -2.5,
    "ab": -2.0,
    "ba": -3.0,
    " aba": -4.0,
    "aé": -3.0,
}


@pytest.fixture(scope="module")
def lexicon():
    return pieces.load_vocabulary()


@pytest.fixture(scope="module")
def sampler(lexicon):
    return SegmentationSampler(lexicon, alpha=0.5)


def enumerate_segmentations(text):
    """Yield (IDs, log probability) for every segmentation into ``TOY_PIECES``, with byte fallback for unknown characters."""
    if not text:
        yield (), 0.0
        return
    candidates = [
        ((256 + index,), piece, score)
        for index, (piece, score) in enumerate(TOY_PIECES.items())
    ]
    if text[0] not in TOY_PIECES:
        candidates.append((tuple(text[0].encode()), text[0], 0.0))
    for ids, piece, score in candidates:
        if text.startswith(piece):
            yield from (
                (ids + suffix_ids, score + suffix_score)
                for suffix_ids, suffix_score in enumerate_segmentations(
                    text[len(piece) :]
                )
            )


@pytest.mark.parametrize("alpha", [0.0, 0.7, 40.0])
def test_samples_match_exact_segmentation_distribution(alpha):
    vocabulary = pieces.build_vocabulary(
        dict(enumerate(TOY_PIECES.items(), 256)), range(256)
    )
    text, num_samples = "aba aba baé", 40_000
    weights = {
        ids: math.exp(alpha * score)
        for ids, score in enumerate_segmentations(f" {text}")
    }
    observed = Counter(
        map(
            tuple,
            SegmentationSampler(vocabulary, alpha)
            .sample(pa.array([text] * num_samples), np.arange(num_samples))
            .to_pylist(),
        )
    )
    assert observed.keys() <= weights.keys()
    for ids, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(observed[ids] - expected) <= 5 * math.sqrt(expected) + 1


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text()
        | st.text("▁ \r\nthe<0x41></s>")
        | st.text("é😍a", max_size=3).map(lambda chars: chars * 400)
    )
)
def test_arbitrary_text_round_trips(lexicon, sampler, texts):
    ids = sampler.sample(pa.array(texts, pa.string()), np.arange(len(texts)))
    assert [text.decode() for text in decode_pieces(lexicon, ids).to_pylist()] == texts


def test_ids_depend_on_key_and_seed_not_partitioning(spark, lexicon):
    docs_df = documents(spark, [generate_text(1, 100)] * 20)
    encoded_rows = to_sorted_tuples(pieces.encode(docs_df, lexicon))
    assert len({tuple(row[-2]) for row in encoded_rows}) == 20
    assert (
        to_sorted_tuples(
            pieces.encode(docs_df.filter("doc_id >= 5").repartition(3), lexicon)
        )
        == encoded_rows[5:]
    )
    assert (
        to_sorted_tuples(pieces.encode(docs_df, lexicon, seed=1))[0] != encoded_rows[0]
    )


def test_edge_case_rows_and_empty_input_round_trip(odd_docs, no_docs, lexicon):
    rows = records(
        pieces.decode(pieces.encode(odd_docs, lexicon).drop("text"), lexicon)
    )
    assert [row["text"] for row in rows] == [row[1] for row in EDGE_CASE_ROWS]
    assert [row["piece_ids"] for row in rows[:2]] == [None, []] and rows[3] == rows[4]
    assert all(row["lossless"] and row["row"] == "own" for row in rows)
    assert (
        to_sorted_tuples(pieces.decode(pieces.encode(no_docs, lexicon), lexicon)) == []
    )


def test_decode_skips_control_and_invalid_ids(spark, lexicon):
    ids = [1, None, -5, 10**6, *lexicon.byte_pieces[[0x41, 0xFF]].tolist()]
    assert (
        pieces.decode(make_df(spark, [(ids,)], "piece_ids array<int>"), lexicon)
        .first()
        .text
        == "A\ufffd"
    )


def test_sentencepiece_decodes_query_output(spark, data_dir, stored_docs):
    model = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL_FILE)
    )
    rows = to_sorted_tuples(queries.sampled_pieces(spark, data_dir))
    assert model.decode([ids for _, _, ids, _ in rows], num_threads=1) == [
        doc["text"] for doc in stored_docs
    ]
    assert all(lossless and count == len(ids) for _, count, ids, lossless in rows)

"""SentencePiece encoding with subword sampling, and lossless decoding.

Sampling exposes a model to many segmentations of the same words, which makes it more robust. It is seeded by
each row's key, so the ids are stable across task retries and repartitioning. Change the seed for each epoch.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.buffers import flatten_bytes, to_struct_array, chunk_texts
from staylens.llm.frames import pack_rows, unpack_rows
from staylens.llm.lattice import Vocabulary, SegmentationSampler, decode_pieces

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
# The symbol that represents a space in a SentencePiece model file.
_SPACE_MARKER = "▁"
# Forward filtering runs once per distinct word in a chunk, so larger chunks reuse more work.
_CHUNK_BYTES = 2 << 20


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model with byte fallback, by default ``DEFAULT_MODEL_FILE`` in ``$TOKENIZER_DIR``.

    Unigram scores are log probabilities. BPE scores are merge ranks, so BPE pieces are assigned
    probabilities by Zipf's law. The model's normalisation is skipped because it is not reversible.
    """
    model_path = model_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE
    )
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = list(range(len(model)))
    byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(model.is_byte(byte_pieces)):
        raise ValueError(
            f"{model_path} has no byte fallback, so it cannot encode every text"
        )
    is_special = np.any(
        [
            check(ids)
            for check in (
                model.is_byte,
                model.is_control,
                model.is_unknown,
                model.is_unused,
            )
        ],
        0,
    )
    regular_ids = np.flatnonzero(~is_special).tolist()
    scores = np.array(model.get_score(regular_ids))
    if (scores == np.round(scores)).all():
        zipf_weights = 1 / np.arange(1, len(regular_ids) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum())
    piece_texts = [
        piece.replace(_SPACE_MARKER, " ") for piece in model.id_to_piece(regular_ids)
    ]
    return build_vocabulary(
        dict(zip(regular_ids, zip(piece_texts, scores, strict=True), strict=True)),
        byte_pieces,
    )


def build_vocabulary(
    pieces: Mapping[int, tuple[str, float]], byte_pieces: Sequence[int]
) -> Vocabulary:
    """Build a vocabulary from each piece id's text and log probability, and the 256 byte-fallback ids."""
    piece_bytes = [b""] * (max(*pieces, *byte_pieces) + 1)
    # An out-of-vocabulary character falls back to bytes on every path, so byte probabilities cancel out.
    log_probabilities = np.zeros(len(piece_bytes))
    suffix_links = np.full(len(piece_bytes), -1)
    for byte, piece_id in enumerate(byte_pieces):
        piece_bytes[piece_id] = bytes([byte])
    text_to_id = {text: piece_id for piece_id, (text, _) in pieces.items()}
    trie_edges, edge_to_piece = {}, {}
    for piece_id, (text, log_probability) in pieces.items():
        if " " in text.lstrip(" "):
            raise ValueError(f"the piece {text!r} reaches over the end of a word")
        piece_bytes[piece_id], log_probabilities[piece_id] = (
            text.encode(),
            log_probability,
        )
        if len(text) > 1:
            suffix_ids = (
                text_to_id[text[start:]]
                for start in range(1, len(text))
                if text[start:] in text_to_id
            )
            suffix_links[piece_id] = next(
                suffix_ids, byte_pieces[piece_bytes[piece_id][-1]]
            )
        edge = -1
        for byte in reversed(piece_bytes[piece_id]):
            edge = trie_edges.setdefault(256 * (edge + 1) + byte, len(trie_edges))
        edge_to_piece[edge] = piece_id
    edge_pieces = np.array(
        [edge_to_piece.get(edge, -1) for edge in range(len(trie_edges))]
    )
    data, offsets = flatten_bytes(pa.array(piece_bytes))
    return Vocabulary(
        data,
        offsets,
        log_probabilities,
        suffix_links,
        np.array(byte_pieces),
        np.array(list(trie_edges)),
        edge_pieces,
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    alpha: float = 0.5,
    seed: int = 42,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``piece_ids``, a sampled segmentation of each full text, and ``lossless``, a round-trip decoding check.

    ``alpha`` 0 samples segmentations uniformly; a large value always picks the most likely one. Runs without
    a space are split every 1,024 bytes, and no piece spans a split. A null text gives null ids and an empty
    text an empty list. Rows with equal texts and equal or null keys get equal ids. Existing columns with the
    output names are replaced. There is no shuffle, so this also works on streaming DataFrames.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def encode_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        local_vocabulary = Vocabulary(*broadcast_vocabulary.value)
        sampler = SegmentationSampler(local_vocabulary, alpha)
        for texts, seeds in batches:
            for chunk in chunk_texts(texts, _CHUNK_BYTES):
                ids = sampler.sample(texts[chunk], seeds[chunk].to_numpy())
                lossless = pc.equal(
                    decode_pieces(local_vocabulary, ids),
                    texts[chunk].cast(pa.large_binary()),
                ).fill_null(True)
                yield to_struct_array(
                    piece_ids=pc.if_else(texts[chunk].is_valid(), ids, None),
                    lossless=lossless,
                )

    encoded = F.arrow_udf(encode_batches, "piece_ids array<int>, lossless boolean")(
        text_col, F.xxhash64(F.lit(seed), key_col)
    )
    return unpack_rows(
        pack_rows(docs, encoded=encoded).select("row", "encoded.*"),
        "piece_ids",
        "lossless",
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "piece_ids"
) -> DataFrame:
    """Decode each list of piece ids into a ``text`` column, replacing any existing column of that name.

    A null list gives a null text. Null, special and unknown ids are skipped, and invalid UTF-8 bytes
    become U+FFFD; :func:`encode` never produces such ids or bytes.
    """
    broadcast_vocabulary = df.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def decode_batch(piece_ids: pa.Array) -> pa.Array:
        texts = decode_pieces(
            Vocabulary(*broadcast_vocabulary.value), piece_ids
        ).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in texts],
            pa.string(),
            np.asarray(piece_ids.is_null()),
        )

    return unpack_rows(
        pack_rows(df, text=F.arrow_udf(decode_batch, "string")(ids_col)), "text"
    )

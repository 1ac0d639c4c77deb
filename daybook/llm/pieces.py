"""SentencePiece encoding and decoding, matching the output of the ``sentencepiece`` library."""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from daybook.llm.batches import ChunkCache, to_struct_array, with_fields
from daybook.llm.piece_lattice import PieceLattice
from daybook.llm.ragged import Ragged

# The character SentencePiece uses to represent a space.
_SPACE_MARK = "▁"
_SLICE_BYTES = 2 * 1024**2
_ROWS_PER_BATCH = 512


class Encoder:
    """Splits texts into words at boundaries no piece can span, and segments each distinct word once."""

    def __init__(self, lattice: PieceLattice, prefix: str) -> None:
        self._words = ChunkCache(lattice.segment, pa.list_(pa.int32()))
        self._lattice, self._prefix = lattice, prefix

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        prefixed = pc.binary_join_element_wise(
            self._prefix, pc.replace_substring(texts, _SPACE_MARK, " "), ""
        )
        text_bytes = Ragged.of_bytes(pc.if_else(pc.equal(texts, ""), "", prefixed))
        encoded_words, offsets = self._words.values(
            text_bytes, self._lattice.safe_cuts(text_bytes.values)
        )
        ids = Ragged.of_lists(encoded_words)
        return Ragged(ids.values, ids.offsets[offsets]).to_lists()


class Decoder:
    """Decodes token ids to text.

    ``surfaces`` holds the bytes for each id, and ``initial_surfaces`` the bytes to use at the start of a text.
    """

    def __init__(self, surfaces: list[bytes], initial_surfaces: list[bytes]) -> None:
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.binary())
        self._visible = np.array([bool(surface) for surface in surfaces])

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = Ragged.of_lists(id_lists)
        vocab_size = len(self._visible)
        is_valid = (ids.values >= 0) & (ids.values < vocab_size)
        invalid_rows = ids.holding(~is_valid).reduce(
            np.logical_or
        ) | id_lists.is_null().to_numpy(zero_copy_only=False)
        safe_ids = np.where(is_valid, ids.values, 0).astype(np.int32, copy=False)
        visible_ids = ids.holding(safe_ids).where(self._visible[safe_ids])
        visible_ids.values[
            visible_ids.offsets[:-1][visible_ids.lengths > 0]
        ] += vocab_size
        tokens = Ragged.of_bytes(self._surfaces.take(visible_ids.values))
        return pc.if_else(
            invalid_rows,
            None,
            _decode_utf8(
                Ragged(tokens.values, tokens.offsets[visible_ids.offsets]).to_binary()
            ),
        )


def _decode_utf8(data: pa.BinaryArray) -> pa.Array:
    """Decode UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return data.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (value.decode(errors="surrogateescape") for value in data.to_pylist())
        return pa.array(
            [re.sub(r"[\udc80-\udcff]", "�", value) for value in escaped], pa.string()
        )


def load_model(path: str | Path) -> tuple[Encoder, Decoder]:
    """Load an encoder and decoder from a model file. Executors do not need access to the file.

    The model must be BPE or unigram, with byte fallback and without normalisation or user-defined pieces.
    Unigram scores are summed per word in double precision. The library sums them over the whole text in
    single precision, so results may differ when two segmentations have nearly equal scores.
    """
    model = ModelProto.FromString(Path(path).read_bytes())
    piece_types = ModelProto.SentencePiece
    trainer_spec = model.trainer_spec
    normalizer_spec = model.normalizer_spec
    vocab = [piece.piece.replace(_SPACE_MARK, " ") for piece in model.pieces]
    normal_ids = [
        piece_id
        for piece_id, piece in enumerate(model.pieces)
        if piece.type == piece_types.NORMAL
    ]
    scores = {vocab[piece_id]: model.pieces[piece_id].score for piece_id in normal_ids}
    if (
        trainer_spec.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM)
        or not (trainer_spec.byte_fallback and normalizer_spec.escape_whitespaces)
        or normalizer_spec.precompiled_charsmap
        or normalizer_spec.remove_extra_whitespaces
        or any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in model.pieces
        )
        or trainer_spec.treat_whitespace_as_suffix
        or not set("".join(scores)) <= scores.keys()
    ):
        raise ValueError(
            f"{path} is not a plain BPE or unigram model with byte fallback and without normalisation"
        )

    prefix = " " if normalizer_spec.add_dummy_prefix else ""
    surfaces = [
        trainer_spec.unk_surface.encode() if piece.type == piece_types.UNKNOWN else b""
        for piece in model.pieces
    ]
    byte_ids = [vocab.index(f"<0x{byte:02X}>") for byte in range(256)]
    for byte, piece_id in enumerate(byte_ids):
        surfaces[piece_id] = bytes([byte])
    initial_surfaces = surfaces.copy()
    for piece_id in normal_ids:
        surfaces[piece_id], initial_surfaces[piece_id] = (
            vocab[piece_id].encode(),
            vocab[piece_id].removeprefix(prefix).encode(),
        )
    lattice = PieceLattice(
        scores,
        normal_ids,
        byte_ids,
        unigram=trainer_spec.model_type == TrainerSpec.UNIGRAM,
    )
    return Encoder(lattice, prefix), Decoder(surfaces, initial_surfaces)


def encode_pieces(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Encode each full text, adding or replacing the ``token_ids``, ``n_tokens`` and ``round_trip`` columns.

    ``round_trip`` is true if decoding the ids reproduces the text. It is false only for texts containing U+2581,
    which the model treats as a space. Null and empty texts have no tokens, and no BOS or EOS token is added.
    Duplicate rows are each encoded, and empty input yields empty output. No shuffle is required.
    """
    encode, decode = load_model(model_file)

    def encode_and_verify(texts: pa.Array) -> pa.StructArray:
        ids = encode(texts)
        return to_struct_array(
            token_ids=ids,
            n_tokens=ids.value_lengths(),
            round_trip=pc.equal(decode(ids), texts),
        )

    return with_fields(
        docs,
        encode_and_verify,
        "token_ids array<int>, n_tokens long, round_trip boolean",
        _SLICE_BYTES,
    )


def decode_pieces(df: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode each row's ``token_ids``, adding or replacing the ``text`` column.

    BOS and EOS tokens decode to empty strings. The text is null if the array is null, or if it contains
    a null or an out-of-vocabulary id.
    """
    _, decode = load_model(model_file)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        chunks = [
            decode(id_lists[start : start + _ROWS_PER_BATCH])
            for start in range(0, len(id_lists), _ROWS_PER_BATCH)
        ]
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    return df.withColumn(
        "text", arrow_udf(decode_batch, "string")(col("token_ids").cast("array<long>"))
    )

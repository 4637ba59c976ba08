"""SentencePiece encoding and decoding of whole texts, for unigram and BPE models.

The sentencepiece library supplies a model's vocabulary and applies its normalization rules. A text falls into segments,
mostly words, at the places that no piece can span. ``piece_search`` cuts each distinct segment of a task once, which
gives the ids that the library gives.
"""

import itertools
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.llm.piece_search import PieceAutomaton
from starloom.llm.texts import apply_in_chunks, valid_utf8_text, to_list_array
from starloom.llm.vocabularies import read_vocabulary

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
SEGMENT_CACHE_SIZE = 300_000
MAX_CACHED_SEGMENT_LENGTH = 64

# Field numbers and values in SentencePiece's model file format.
_PIECES = 1
_PIECE_TEXT = 1
_PIECE_TYPE = 3
_USER_DEFINED = 4
_TRAINER_SPEC = 2
_MODEL_TYPE = 3
_UNIGRAM = 1
_BPE = 2
_NORMALIZER_SPEC = 3
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4


def encode_pieces(
    documents: DataFrame,
    model_path: str,
    *,
    text_column: str = "text",
    ids_column: str = "piece_ids",
) -> DataFrame:
    """Add a column with each text's piece ids, without BOS or EOS tokens.

    Null and empty texts get an empty list. An out-of-vocabulary character falls back to byte pieces if the model has
    them, and to the unknown piece otherwise. Score ties go to the segmentation with the longer last piece; in the
    library, such ties in a unigram model depend on rounding. Rows are encoded independently, so duplicate rows and
    nulls in other columns do not affect the result.
    """
    encoder = PieceEncoder(read_vocabulary(documents.sparkSession, model_path))
    return documents.withColumn(
        ids_column, apply_in_chunks(encoder, valid_utf8_text(text_column), "array<int>")
    )


def decode_pieces(
    encoded: DataFrame,
    model_path: str,
    *,
    ids_column: str = "piece_ids",
    text_column: str = "text",
) -> DataFrame:
    """Add a column with the text decoded from each list of ids.

    The result is the original text after the model's normalization, with U+2581 always treated as a space. Null lists
    and control ids decode to the empty string, null or out-of-range ids decode as the unknown piece, and invalid UTF-8
    bytes become replacement characters.
    """
    decoder = PieceDecoder(read_vocabulary(encoded.sparkSession, model_path))
    return encoded.withColumn(
        text_column, apply_in_chunks(decoder, col(ids_column), "string")
    )


def encode_and_check(
    documents: DataFrame,
    model_path: str,
    *,
    text_column: str = "text",
    ids_column: str = "piece_ids",
) -> DataFrame:
    """Encode like ``encode_pieces`` and add ``round_trip``: whether the ids decode to the input text (null as empty).

    Both steps run in one Python worker, which uses less memory than ``decode_pieces`` after ``encode_pieces``.
    """
    model = read_vocabulary(documents.sparkSession, model_path)
    encoder = PieceEncoder(model)
    decoder = PieceDecoder(model)

    def check_round_trip(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(decoder(ids), texts)], ["ids", "same"]
        )

    result = apply_in_chunks(
        check_round_trip,
        valid_utf8_text(text_column),
        "struct<ids: array<int>, same: boolean>",
    )
    output_columns = {
        ids_column: col(ids_column)["ids"],
        "round_trip": col(ids_column)["same"],
    }
    return documents.withColumn(ids_column, result).withColumns(output_columns)


class PieceEncoder:
    """Encodes texts as lists of piece ids. Each task builds the automaton lazily on first use."""

    def __init__(self, model: bytes):
        model_type = _read_model_section(model, _TRAINER_SPEC).get(
            _MODEL_TYPE, _UNIGRAM
        )
        if model_type not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models are supported")
        pieces = (
            dict(_iter_protobuf_fields(piece))
            for field_number, piece in _iter_protobuf_fields(model)
            if field_number == _PIECES
        )
        self._symbols = [
            piece[_PIECE_TEXT].decode()
            for piece in pieces
            if piece.get(_PIECE_TYPE) == _USER_DEFINED
        ]
        self._model = model
        self._by_merging = model_type == _BPE
        self._search = None

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._search is None:
            self._load()
        normalized = [self._normalize(text).encode() for text in texts.to_pylist()]
        segments, segment_counts = self._segments(normalized)
        distinct = pc.dictionary_encode(segments)
        if len(self._remembered) > SEGMENT_CACHE_SIZE:
            self._remembered.clear()
        packed_ids = pa.array(
            list(map(self._encode_segment, distinct.dictionary.to_pylist())),
            pa.binary(),
        )
        packed_per_text = pc.binary_join(
            to_list_array(packed_ids.take(distinct.indices), segment_counts), b""
        )
        encoded = [self._unpack(packed) for packed in packed_per_text.to_pylist()]
        return to_list_array(
            pa.array(np.concatenate([np.empty(0, np.int32), *encoded])),
            list(map(len, encoded)),
        )

    def _load(self) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=self._model)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        all_ids = list(range(len(processor)))
        regular_ids = np.flatnonzero(
            ~np.any([check(all_ids) for check in reserved_checks], axis=0)
        ).tolist()
        pieces = processor.id_to_piece(regular_ids)
        self._ids = {
            piece: struct.pack("=i", piece_id)
            for piece, piece_id in zip(pieces, regular_ids)
        }
        self._search = PieceAutomaton(
            dict(zip(pieces, processor.get_score(regular_ids))),
            self._by_merging,
            self._symbols,
        )
        self._normalize, self._unknown = processor.normalize, processor.unk_id()
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self._remembered: dict[str, bytes] = {}
        # Never split two bytes that are adjacent in some piece, or before a UTF-8 continuation byte.
        self._together = np.zeros((256, 256), bool)
        self._together[:, 0x80:0xC0] = True
        for pair in {
            pair for piece in self._ids for pair in itertools.pairwise(piece.encode())
        }:
            self._together[pair] = True

    def _segments(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Split texts at boundaries that no piece can span; return the segments and the segment count per text."""
        joined = b"".join(texts)
        data = np.frombuffer(joined, np.uint8)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._together.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(joined)
        )
        return segments, np.diff(offsets.searchsorted(text_offsets))

    def _encode_segment(self, segment: str) -> bytes:
        packed = self._remembered.get(segment)
        if packed is None:
            pieces = self._search.best_pieces(segment)
            packed = b"".join(
                [
                    self._ids.get(piece)
                    or self._byte_ids[list(piece.encode())].tobytes()
                    for piece in pieces
                ]
            )
            if len(segment) <= MAX_CACHED_SEGMENT_LENGTH:
                self._remembered[segment] = packed
        return packed

    def _unpack(self, packed: bytes) -> np.ndarray:
        ids = np.frombuffer(packed, np.int32)
        if self._byte_ids[0] != self._unknown:
            return ids
        # Without byte fallback, consecutive out-of-vocabulary characters collapse into one unknown piece.
        return ids[(ids != self._unknown) | (np.diff(ids, prepend=-1) != 0)]


class PieceDecoder:
    """Decodes lists of piece ids into texts."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._unknown = processor.unk_id()
        self._spellings = pa.array(
            [
                _piece_to_bytes(processor, piece_id)
                for piece_id in range(len(processor))
            ],
            pa.binary(),
        )
        normalizer_spec = _read_model_section(model, _NORMALIZER_SPEC)
        self._added_space = (
            " "
            if normalizer_spec.get(_ADD_DUMMY_PREFIX, 1)
            or normalizer_spec.get(_REMOVE_EXTRA_WHITESPACES, 1)
            else ""
        )

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown)
        piece_bytes = to_list_array(
            self._spellings.take(ids),
            pc.list_value_length(id_lists).fill_null(0).to_numpy(),
        )
        texts = (
            raw.decode(errors="replace")
            for raw in pc.binary_join(piece_bytes, b"").to_pylist()
        )
        return pa.array(
            [text.removeprefix(self._added_space) for text in texts], pa.string()
        )


def _piece_to_bytes(
    processor: sentencepiece.SentencePieceProcessor, piece_id: int
) -> bytes:
    if processor.is_byte(piece_id):
        return bytes.fromhex(processor.id_to_piece(piece_id)[3:5])
    if processor.is_control(piece_id) or processor.is_unknown(piece_id):
        return processor.decode([piece_id]).encode()
    return processor.id_to_piece(piece_id).replace(SPACE_MARKER, " ").encode()


def _read_model_section(model: bytes, section: int) -> dict[int, int | bytes]:
    """Parse the fields of one section of a model file, since the library does not expose them."""
    return dict(
        _iter_protobuf_fields(
            b"".join(
                value
                for field_number, value in _iter_protobuf_fields(model)
                if field_number == section
            )
        )
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    stream = iter(message)

    def read_varint(byte: int) -> int:
        return byte if byte < 128 else byte - 128 + (read_varint(next(stream)) << 7)

    for byte in stream:
        field_number, wire_type = divmod(read_varint(byte), 8)
        if wire_type == 0:
            yield field_number, read_varint(next(stream))
        else:
            yield field_number, bytes(
                itertools.islice(
                    stream, {1: 8, 5: 4}.get(wire_type) or read_varint(next(stream))
                )
            )

"""Vectorized SentencePiece encoding and decoding of text columns, matching the ``sentencepiece`` library exactly.

Texts are split into words at boundaries that no piece can span. Each task segments only the distinct words in a batch,
using the batched Viterbi search in ``piece_lattice``, and copies the resulting ids to every occurrence.
"""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from flagfall.llm import arrays
from flagfall.llm.piece_lattice import NO_PIECE, Lattice
from flagfall.llm.texts import (
    apply_kernel,
    to_binary_array,
    to_struct_array,
    is_utf8_start_byte,
    code_points,
    to_bytes_and_offsets,
)

SPACE_MARK = "▁"
INVALID_UTF8_BYTE = re.compile("[\udc80-\udcff]")
# Sentinel bytes that never occur in UTF-8. The first represents a control piece, so adjacent bytes decode separately.
CONTROL_MARK, OTHER_STRAY_BYTE = b"\xff", b"\xfe"


class PieceModel:
    """A BPE or unigram tokenizer. Only the driver reads the ``.model`` file; lookup tables are shipped with tasks."""

    def __init__(self, path: str | Path):
        model_bytes = Path(path).read_bytes()
        model = ModelProto.FromString(model_bytes)
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        piece_types = ModelProto.SentencePiece
        surfaces, piece_to_id, byte_ids = [], {}, {}
        for piece_id, entry in enumerate(model.pieces):
            if entry.type == piece_types.BYTE:
                surfaces.append(bytes.fromhex(entry.piece[3:5]))
                byte_ids[surfaces[-1][0]] = piece_id
            elif entry.type == piece_types.NORMAL:
                piece_to_id[entry.piece.replace(SPACE_MARK, " ")] = piece_id
                surfaces.append(entry.piece.replace(SPACE_MARK, " ").encode())
            else:
                surfaces.append(
                    trainer.unk_surface.encode()
                    if entry.type == piece_types.UNKNOWN
                    else b""
                )
        if (
            trainer.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM)
            or trainer.treat_whitespace_as_suffix
            or not normalizer.escape_whitespaces
            or model.denormalizer_spec.precompiled_charsmap
            or any(
                entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
                for entry in model.pieces
            )
            or not set("".join(piece_to_id)) <= piece_to_id.keys()
        ):
            raise ValueError(
                f"{path} is not a plain BPE or unigram model that marks spaces at the start of pieces."
            )

        scores = np.array([entry.score for entry in model.pieces])
        self._encoder = _Encoder(
            Lattice(
                piece_to_id,
                scores,
                trainer.unk_id,
                by_merges=trainer.model_type == TrainerSpec.BPE,
            ),
            [surfaces[piece_id] for piece_id in piece_to_id.values()],
            (
                np.array([byte_ids[byte] for byte in range(256)], np.int32)
                if trainer.byte_fallback
                else None
            ),
            (
                model_bytes
                if normalizer.precompiled_charsmap
                or normalizer.remove_extra_whitespaces
                else None
            ),
            normalizer.add_dummy_prefix,
        )
        strips_space = (
            normalizer.add_dummy_prefix or normalizer.remove_extra_whitespaces
        )
        strip_prefix = [
            strips_space and entry.piece.startswith(SPACE_MARK)
            for entry in model.pieces
        ]
        self._decoder = _Decoder(
            surfaces, strip_prefix, trainer.unk_id, normalizer.remove_extra_whitespaces
        )

    def encode(self, text: Column | str) -> Column:
        """Encode each text as piece ids, without truncation or BOS/EOS tokens. Null or empty text gives an empty array.

        This is a column expression, so duplicate rows, other columns and empty DataFrames are unaffected.
        """
        return apply_kernel(
            self._encoder, _as_column(text).cast("string"), "array<int>"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode each array of piece ids to text. A null or empty array gives an empty string.

        Control pieces are dropped. Null or out-of-range ids decode as the unknown piece, and invalid bytes as U+FFFD.
        """
        return apply_kernel(self._decoder, _as_column(ids), "string")

    def encode_checked(self, text: Column | str) -> Column:
        """Return a struct of the encoded ``piece_ids`` and ``round_trips``, true if they decode back to the input.

        Unlike ``encode`` followed by ``decode``, this uses one Python worker per task and transfers the ids only once.
        """
        encoder, decoder = self._encoder, self._decoder

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            return to_struct_array(
                piece_ids=ids, round_trips=pc.equal(decoder(ids), texts.fill_null(""))
            )

        return apply_kernel(
            encode_and_verify,
            _as_column(text).cast("string"),
            "piece_ids array<int>, round_trips boolean",
        )


class _Encoder:
    def __init__(
        self,
        lattice: Lattice,
        surfaces: list[bytes],
        byte_ids: np.ndarray | None,
        normalizing_model: bytes | None,
        add_dummy_prefix: bool,
    ):
        self.lattice, self.byte_ids = lattice, byte_ids
        self.normalizing_model = normalizing_model
        self.adds_space = add_dummy_prefix
        # Word boundary lookup by byte pair: true if the second byte starts a character and no piece contains the pair.
        self.cuts = np.tile(is_utf8_start_byte(np.arange(256)), 256)
        self.cuts[
            [
                left << 8 | right
                for surface in surfaces
                for left, right in zip(surface, surface[1:])
            ]
        ] = False

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_bytes_and_offsets(
            self._normalize(_to_valid_utf8(texts.fill_null("")))
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
        if self.byte_ids is None:
            # Collapse consecutive unknown characters into a single unknown piece.
            keep_mask = np.ones(len(ids) + 1, bool)
            keep_mask[1:-1] = (ids[1:] != self.lattice.unknown_id) | (
                ids[1:] != ids[:-1]
            )
            keep_mask[offsets] = True
            ids = ids[keep_mask[:-1]]
            offsets = arrays.lengths_to_offsets(keep_mask)[offsets]
        return arrays.to_list_array(ids, np.diff(offsets))

    def _normalize(self, texts: pa.Array) -> pa.Array:
        if self.normalizing_model:
            normalizer = SentencePieceProcessor(model_proto=self.normalizing_model)
            texts = pa.array(map(normalizer.normalize, texts.to_pylist()), pa.string())
        elif self.adds_space:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        return pc.replace_substring_regex(texts, SPACE_MARK, " ")

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_bytes_and_offsets(words)
        char_starts = np.flatnonzero(is_utf8_start_byte(data))
        characters = code_points(data.tobytes().decode())
        pieces = self.lattice.segment(
            characters, np.diff(np.searchsorted(char_starts, offsets))
        )
        ids = np.full(len(data), NO_PIECE, np.int32)
        ids[char_starts] = pieces
        if self.byte_ids is not None:
            unknown = np.flatnonzero(pieces == self.lattice.unknown_id)
            fallback_indices = arrays.concat_ranges(
                char_starts[unknown], np.diff(char_starts, append=len(data))[unknown]
            )
            ids[fallback_indices] = self.byte_ids[data[fallback_indices]]
        piece_starts = np.flatnonzero(ids != NO_PIECE)
        return arrays.to_list_array(
            ids[piece_starts], np.diff(np.searchsorted(piece_starts, offsets))
        )


class _Decoder:
    def __init__(
        self,
        surfaces: list[bytes],
        strip_prefix: list[bool],
        unknown_id: int,
        remove_extra_whitespaces: bool,
    ):
        leading_surfaces = [
            surface[1:] if strip else surface
            for surface, strip in zip(surfaces, strip_prefix)
        ]
        self.begins_text = np.array(
            list(map(bool, leading_surfaces if remove_extra_whitespaces else surfaces))
        )
        self.size = len(surfaces)
        self.unknown_id = unknown_id
        # The second half of the table holds the surface forms used at the start of a text.
        surface_table = [
            surface.replace(CONTROL_MARK, OTHER_STRAY_BYTE)
            for surface in surfaces + leading_surfaces
        ]
        surface_table[: self.size] = [
            surface or CONTROL_MARK for surface in surface_table[: self.size]
        ]
        self.surfaces = pa.array(surface_table, pa.large_binary())

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < self.size), ids, self.unknown_id).astype(
            np.int32
        )
        offsets = arrays.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        content_indices = np.flatnonzero(np.append(self.begins_text[ids], True))
        prefix_ends = np.minimum(
            content_indices[np.searchsorted(content_indices, offsets[:-1])] + 1,
            offsets[1:],
        )
        ids[arrays.concat_ranges(offsets[:-1], prefix_ends - offsets[:-1])] += self.size
        data, byte_offsets = to_bytes_and_offsets(self.surfaces.take(ids))
        return _to_valid_utf8(
            to_binary_array(data, byte_offsets[offsets]), CONTROL_MARK
        )


def _as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def _to_valid_utf8(column: pa.Array, separator: bytes | None = None) -> pa.Array:
    """Decode the column as UTF-8, removing ``separator`` and replacing each invalid byte with U+FFFD."""
    raw = column.cast(pa.binary())
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        rows = (
            text.split(separator) if separator else [text] for text in raw.to_pylist()
        )
        escaped = (
            "".join(part.decode(errors="surrogateescape") for part in parts)
            for parts in rows
        )
        return pa.array(
            [
                INVALID_UTF8_BYTE.sub("\N{REPLACEMENT CHARACTER}", text)
                for text in escaped
            ]
        )

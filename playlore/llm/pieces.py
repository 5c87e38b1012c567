"""SentencePiece encoding and decoding as column expressions, with ids that match the library's.

Both run on the executors without a shuffle. The library is used only to load the model and
normalise text; segmentation is done by ``piece_lattice``.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from playlore.llm.arrays import (
    binary_array,
    iter_chunks,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from playlore.llm.piece_lattice import Lattice
from playlore.llm.piece_model import SPACE_MARK, parse_model
from playlore.session import configure

# Each worker caches the ids of the first text segments it sees, up to this many bytes of text.
MAX_CACHE_BYTES = 2_000_000

_ID_LIST_TYPE = pa.list_(pa.int32())


class PieceTokenizer:
    """A SentencePiece tokenizer whose model is broadcast to the executors.

    All methods operate row by row, so duplicate rows get identical results and empty input gives
    empty output. Long texts are encoded whole, using memory proportional to their length.
    """

    def __init__(self, spark: SparkSession, model_file: str):
        proto = Path(model_file).read_bytes()
        self.vocabulary_size = len(parse_model(proto).scores)
        self._shared = configure(spark).sparkContext.broadcast({"proto": proto})

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, without BOS or EOS. Null or empty text gives an empty array."""
        return self._column(PieceCodec.encode, "array<int>", text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. Null gives an empty string; an out-of-range id is an error.

        Decoding inverts encoding up to the model's normalisation, which treats U+2581 as a space.
        """
        return self._column(PieceCodec.decode, "string", ids)

    def encode_checked(self, text: Column | str) -> Column:
        """Return ``token_ids`` and ``round_trip`` (whether they decode to the text) in one UDF."""
        schema = "token_ids array<int>, round_trip boolean"
        return self._column(PieceCodec.encode_checked, schema, text)

    def _column(self, method, return_type: str, input_col: Column | str) -> Column:
        broadcast = self._shared

        def apply_codec(values: pa.Array) -> pa.Array:
            # Workers keep broadcast values between tasks, so a codec cached there is reused.
            if "codec" not in broadcast.value:
                broadcast.value["codec"] = PieceCodec(broadcast.value["proto"])
            return method(broadcast.value["codec"], values)

        return arrow_udf(apply_codec, return_type)(input_col)


class PieceCodec:
    """Encodes and decodes Arrow batches on a single worker."""

    def __init__(self, proto: bytes):
        self._model = model = parse_model(proto)
        self._normalize = SentencePieceProcessor(model_proto=proto).normalize
        self._lattice = Lattice(model)
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], _ID_LIST_TYPE)
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._opens_word = np.zeros(len(model.surfaces), bool)
        self._opens_word[
            [i for piece, i in model.pieces.items() if piece.startswith(b" ")]
        ] = True
        # Lookup table of the byte pairs that can be adjacent within a piece or a UTF-8 character.
        self._is_joint = np.zeros((256, 256), bool)
        self._is_joint[:, 0x80:0xC0] = True
        for left, right in {
            pair for piece in model.pieces for pair in zip(piece, piece[1:])
        }:
            self._is_joint[left, right] = True

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        encoded = [
            self._encode_chunk(chunk)
            for chunk in iter_chunks(texts.cast(pa.large_string()))
        ]
        return pa.chunked_array(encoded, _ID_LIST_TYPE).combine_chunks()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        ids = id_lists.flatten()
        id_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        data, offsets = flatten_bytes(self._surfaces.take(ids))
        starts = offsets[id_offsets[:-1]]
        stops = offsets[id_offsets[1:]]
        if self._model.hides_first_space:
            [non_empty] = np.nonzero(starts < stops)
            leading_ids = ids.take(
                np.searchsorted(offsets, starts[non_empty], "right") - 1
            )
            starts[non_empty] += self._opens_word[leading_ids.to_numpy()]
        texts = (
            data[a:b].tobytes().decode(errors="replace") for a, b in zip(starts, stops)
        )
        return pa.array(texts, pa.string())

    def encode_checked(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text and whether they decode back to that text."""
        ids = self.encode(texts)
        round_trips = pc.equal(self.decode(ids), texts.fill_null(""))
        return pa.StructArray.from_arrays(
            [ids, round_trips], ["token_ids", "round_trip"]
        )

    def _encode_chunk(self, texts: pa.Array) -> pa.Array:
        """Split texts at boundaries no piece can span, and encode each uncached segment once."""
        escaped = map(self._normalize, texts.fill_null("").to_pylist())
        normalized = [text.replace(SPACE_MARK, " ") for text in escaped]
        data, offsets = flatten_bytes(pa.array(normalized, pa.large_string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._is_joint.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = self._ids_of(binary_array(data, boundaries))
        id_offsets = encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        ids = encoded.flatten().to_numpy()
        if not self._model.byte_ids:
            # Collapse consecutive unknown characters into a single unknown piece.
            keep_mask = np.ones(len(ids) + 1, bool)
            keep_mask[1:-1] = (ids[1:] != self._model.unknown_id) | (
                ids[1:] != ids[:-1]
            )
            keep_mask[id_offsets] = True
            ids = ids[keep_mask[:-1]]
            id_offsets = lengths_to_offsets(keep_mask[:-1])[id_offsets]
        return list_array(pa.array(ids, pa.int32()), id_offsets)

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        n_cached = len(self._known)
        dict_array = pc.dictionary_encode(pa.concat_arrays([self._known, segments]))
        new_ids = self._encode_stretches(dict_array.dictionary[n_cached:])
        ids = pa.concat_arrays([self._known_ids, new_ids])
        n_to_cache = np.searchsorted(
            flatten_bytes(dict_array.dictionary)[1][1:], MAX_CACHE_BYTES
        )
        self._known, self._known_ids = (
            dict_array.dictionary[:n_to_cache],
            ids[:n_to_cache],
        )
        return ids.take(dict_array.indices[n_cached:])

    def _encode_stretches(self, segments: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(segments)
        ids, boundaries = self._lattice.best_cut(data, offsets)
        id_offsets = np.searchsorted(boundaries, offsets)
        if self._model.byte_ids:
            is_unknown = ids == self._model.unknown_id
            n_ids = np.where(is_unknown, np.diff(boundaries), 1)
            byte_ids = np.array(self._model.byte_ids)[
                data[concat_ranges(boundaries[:-1], n_ids)]
            ]
            ids = np.where(is_unknown.repeat(n_ids), byte_ids, ids.repeat(n_ids))
            id_offsets = lengths_to_offsets(n_ids)[id_offsets]
        return list_array(pa.array(ids, pa.int32()), id_offsets)

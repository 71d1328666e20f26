"""SentencePiece encoding and decoding of a corpus with :mod:`holdfast.llm.transducer`, without a shuffle.

The transducer is back in one known state between pre-tokens. So each batch is cut into them and
dictionary-encoded by Arrow, a path is found once for each different one, and Arrow joins the results.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from holdfast.llm.corpus import (
    limit_arrow_batch_size,
    text_bytes,
    tokenizer_file,
    with_derived,
)
from holdfast.llm.pretokens import BoundedCache, as_strings, different, split_pretokens
from holdfast.llm.transducer import PieceTransducer, compile_model
from holdfast.runtime import register_module_by_value

register_module_by_value(__name__)

DEFAULT_MODEL = "piece_bpe_32k.model"


def load_transducer(path: str | None = None) -> PieceTransducer:
    """Compile a SentencePiece ``.model`` file. The file is only required on the machine that submits the job."""
    return compile_model(Path(path or tokenizer_file(DEFAULT_MODEL)).read_bytes())


def _concat_selected_parts(
    parts: pa.Array, indices: np.ndarray, offsets: np.ndarray
) -> list[bytes]:
    """Select ``parts`` by ``indices`` and concatenate each group delimited by consecutive ``offsets``."""
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, parts.take(indices)), b""
    ).to_pylist()


def _splittable_byte_pairs(transducer: PieceTransducer) -> np.ndarray:
    """Return a mask of the byte pairs that occur in no piece, where every path returns to the lexicon root."""
    # Without byte fallback, consecutive unknown characters form a single piece and must not be split.
    split_mask = np.full((256, 256), bool(transducer.byte_ids))
    pieces = np.frombuffer(
        b"\xff".join(
            text.encode() for text in transducer.pieces | transducer.user_pieces
        ),
        np.uint8,
    )
    split_mask[pieces[:-1], pieces[1:]] = False
    # The normaliser needs the context around spaces, and multi-byte characters must not be split.
    split_mask[ord(" ")] = split_mask[:, ord(" ")] = split_mask[:, 0x80:0xC0] = False
    return split_mask


def _encode_batch(
    transducer: PieceTransducer,
    split_mask: np.ndarray,
    cache: BoundedCache,
    texts: list[str],
) -> pa.Array:
    mapped_texts = (
        list(map(transducer.character_map.rewrite, texts))
        if transducer.character_map
        else texts
    )
    pretokens, offsets = split_pretokens(mapped_texts, split_mask)
    dictionary = different(pretokens)
    indices = pretokens.indices.to_numpy().copy()
    encoded = list(map(cache.__getitem__, dictionary))
    # Only the first pre-token of each text is encoded from the normaliser's start state.
    for first in offsets[:-1][np.diff(offsets) > 0].tolist():
        encoded.append(
            array(
                "i",
                transducer.shortest_path(dictionary[indices[first]], opens_text=True),
            ).tobytes()
        )
        indices[first] = len(encoded) - 1
    ids = [
        np.frombuffer(packed, np.int32)
        for packed in _concat_selected_parts(
            pa.array(encoded, pa.binary()), indices, offsets
        )
    ]
    for row in np.flatnonzero(np.diff(offsets) == 0).tolist():
        if texts[row]:
            ids[row] = np.int32(transducer.erased_path())
    return pa.array(ids, pa.list_(pa.int32()))


def _decode_batch(
    surfaces: pa.Array, unknown: int, adds_prefix: bool, sequences: pa.Array
) -> pa.Array:
    """Decode id sequences by concatenating their surface forms and stripping the normaliser's dummy prefix."""
    ids = sequences.flatten().fill_null(unknown).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(surfaces)), ids, unknown)
    offsets = np.append(0, np.cumsum(sequences.value_lengths().fill_null(0).to_numpy()))
    texts = (
        text.removeprefix(b" " * adds_prefix)
        for text in _concat_selected_parts(surfaces, ids, offsets)
    )
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _make_decoder(transducer: PieceTransducer) -> Callable[[pa.Array], pa.Array]:
    surfaces = pa.array(transducer.surfaces, pa.binary())
    return partial(
        _decode_batch, surfaces, transducer.unknown_id, transducer.adds_prefix
    )


def encode_pieces(
    docs: DataFrame,
    transducer: PieceTransducer,
    output: str = "piece_ids",
    verify: bool = False,
) -> DataFrame:
    """Encode ``text`` into an ``output`` column of piece ids, excluding control pieces.

    The ids match those of the SentencePiece library. If ``verify`` is set, they are decoded in the same
    pass, and a ``round_trips`` column indicates whether the result equals the original text.

    Each row is encoded independently, without truncation and in linear time, so null document ids and
    duplicate rows are allowed. Null and empty texts produce no pieces. Existing columns with the output
    names are overwritten, and empty input returns an empty DataFrame.
    """
    limit_arrow_batch_size(docs.sparkSession)
    split_mask = _splittable_byte_pairs(transducer)
    decode = _make_decoder(transducer)

    @arrow_udf("ids array<int>, same boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = BoundedCache(
            lambda pretoken: array("i", transducer.shortest_path(pretoken)).tobytes()
        )
        for texts in batches:
            ids = _encode_batch(transducer, split_mask, cache, as_strings(texts))
            round_trips = (
                pc.equal(decode(ids).cast(texts.type), texts)
                if verify
                else pa.nulls(len(ids), pa.bool_())
            )
            yield pa.StructArray.from_arrays([ids, round_trips], ["ids", "same"])

    def build_columns(encoded: Column) -> dict[str, Column]:
        return {output: encoded["ids"]} | (
            {"round_trips": encoded["same"]} if verify else {}
        )

    return with_derived(docs, encode(text_bytes()), build_columns)


def decode_pieces(
    docs: DataFrame,
    transducer: PieceTransducer,
    ids_col: str = "piece_ids",
    output: str = "decoded",
) -> DataFrame:
    """Decode the piece ids in ``ids_col`` into an ``output`` text column.

    Decoding inverts encoding, except that U+2581 decodes to a space, and character mapping and
    whitespace collapsing are not reversed.
    Control pieces are omitted, null and unknown ids decode to the model's unknown marker, and
    invalid UTF-8 bytes become U+FFFD. A null array decodes to an empty string.
    """
    limit_arrow_batch_size(docs.sparkSession)
    decode_batch = _make_decoder(transducer)

    @arrow_udf("string")
    def decode(sequences: pa.Array) -> pa.Array:
        return decode_batch(sequences)

    return with_derived(docs, decode(ids_col), lambda text: {output: text})

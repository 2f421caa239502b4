"""Byte-level BPE encoding and decoding of a corpus, with exact incremental encoding of appends and edits.

All operations are row-wise with no shuffle, so null and duplicate document ids are safe, and empty input
produces empty output. Each function preserves the input columns, overwriting any that share an output name.
"""

import base64
import os
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from cinemetry.functions.names import quoted_col
from cinemetry.llm.columns import temp_column_names, sanitize_text
from cinemetry.llm.prefix_encoder import PrefixEncoder
from cinemetry.llm.tasks import (
    bounded_ranges,
    apply_batch_udf,
    apply_text_udf,
    struct_array,
)
from cinemetry.llm.words import counts_to_offsets

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern for the default vocabulary: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ID_BYTES = 4
_MAX_IDS_PER_BATCH = 1 << 20

# Lookup tables indexed by byte value. In UTF-8, all non-ASCII whitespace starts with one of four lead bytes.
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_MAY_START_SPACE = np.array(
    [byte <= 0x20 or byte in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer: the rank file contents (one base64 token and its rank per line) and a split pattern."""

    rank_file: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if not self.ranks().keys() >= {bytes([byte]) for byte in range(256)}:
            raise ValueError("a byte-level vocabulary must hold all 256 bytes")
        if regex.compile(self.pattern).groups:
            raise ValueError("the split pattern must not capture groups")

    @classmethod
    def load(
        cls, path: str | Path | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load the rank file at ``path``, defaulting to ``DEFAULT_RANK_FILE`` in ``$TOKENIZER_DIR``.

        The contents are broadcast, so executors do not need a copy of the file.
        """
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_RANK_FILE
            ).read_bytes(),
            pattern,
        )

    def ranks(self) -> dict[bytes, int]:
        """Return a mapping from each token to its rank, which is also its token id."""
        lines = filter(None, map(bytes.split, self.rank_file.splitlines()))
        return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` for each full text, empty for null text. No string is treated as a special token."""
    tokenizer_bc = _broadcast_tokenizer(docs, tokenizer)
    ids = apply_text_udf(
        lambda texts: _encode_texts(tokenizer_bc.value, texts),
        "array<int>",
        sanitize_text(text_col),
    )
    return docs.withColumn("token_ids", ids)


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the number of token ids that ``encode`` would produce."""
    tokenizer_bc = _broadcast_tokenizer(docs, tokenizer)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return _encode_texts(tokenizer_bc.value, texts).value_lengths().cast(pa.int64())

    return docs.withColumn(
        "n_tokens", apply_text_udf(count_batch_tokens, "long", sanitize_text(text_col))
    )


def decode(
    encoded: DataFrame, tokenizer: Tokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Add the ``decoded`` bytes of each id list, or null if the list is null or contains a null or unknown id."""
    tokenizer_bc = _broadcast_tokenizer(encoded, tokenizer)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ranges = bounded_ranges(_list_lengths(id_lists), _MAX_IDS_PER_BATCH)
        return pa.concat_arrays(
            [
                _decode_lists(tokenizer_bc.value, id_lists[start:end])
                for start, end in ranges
            ]
        )

    return encoded.withColumn(
        "decoded", apply_batch_udf(decode_batch, "binary", quoted_col(ids_col))
    )


def encode_and_decode(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Combine ``encode`` and ``decode`` in a single UDF, using one Python worker per task instead of two."""
    tokenizer_bc = _broadcast_tokenizer(docs, tokenizer)

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        ids = _encode_texts(tokenizer_bc.value, texts)
        return struct_array(
            token_ids=ids, decoded=_decode_lists(tokenizer_bc.value, ids)
        )

    return _expand_struct(
        docs,
        apply_text_udf(
            round_trip_batch,
            "token_ids array<int>, decoded binary",
            sanitize_text(text_col),
        ),
    )


def encode_for_editing(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``last_tokens``, the per-byte prefix table ``revise`` uses for incremental encoding."""
    return _encode_with_prefix_tables(
        docs, tokenizer, sanitize_text(text_col), lit(""), lit(None).cast("array<int>")
    )


def revise(
    encoded: DataFrame, tokenizer: Tokenizer, new_text: Column, text_col: str = "text"
) -> DataFrame:
    """Replace the text in the output of ``encode_for_editing``, e.g. to append to it, and update its encoding.

    The result matches a full re-encode, but only the bytes near the change are encoded. Rows without
    a prefix table are encoded in full.
    """
    (new_text_col,) = temp_column_names(encoded, "new")
    with_new_text = encoded.withColumn(new_text_col, new_text)
    revised = _encode_with_prefix_tables(
        with_new_text,
        tokenizer,
        sanitize_text(new_text_col),
        sanitize_text(text_col),
        col("last_tokens"),
    )
    return revised.withColumn(text_col, col(new_text_col)).drop(new_text_col)


def _encode_with_prefix_tables(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text: Column,
    old_text: Column,
    old_table: Column,
) -> DataFrame:
    tokenizer_bc = _broadcast_tokenizer(docs, tokenizer)

    def encode_batch(*columns: pa.Array) -> pa.Array:
        encoder = _get_encoder(tokenizer_bc.value)
        ids = []
        tables = []
        for new_text, prev_text, prev_table in zip(*columns, strict=True):
            table = encoder.table(
                new_text.as_py(),
                *(
                    (prev_text.as_py(), prev_table.as_py())
                    if prev_table.is_valid
                    else ()
                )
            )
            ids.append(np.array(encoder.ids(table), np.int32).tobytes())
            tables.append(np.array(table, np.int32).tobytes())
        return struct_array(
            token_ids=_unpack_token_ids(ids), last_tokens=_unpack_token_ids(tables)
        )

    result = apply_batch_udf(
        encode_batch,
        "token_ids array<int>, last_tokens array<int>",
        text,
        old_text,
        old_table,
    )
    return _expand_struct(docs, result)


def _expand_struct(docs: DataFrame, struct: Column) -> DataFrame:
    (struct_col,) = temp_column_names(docs, "made")
    df = docs.withColumn(struct_col, struct)
    return df.withColumns(
        {name: col(struct_col)[name] for name in df.schema[struct_col].dataType.names}
    ).drop(struct_col)


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encoder = _get_encoder(tokenizer)
    if tokenizer.pattern != SPLIT_PATTERN:
        return _unpack_token_ids(list(map(encoder.encode, texts.to_pylist())))
    fragments = _split_into_fragments(texts)
    dict_array = fragments.values.dictionary_encode()
    ids = _unpack_token_ids(
        encoder.encode_fragments(dict_array.dictionary.to_numpy(zero_copy_only=False))
    ).take(dict_array.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(fragments.offsets), ids.values)


def _split_into_fragments(texts: pa.Array) -> pa.ListArray:
    """Split texts at guaranteed ``SPLIT_PATTERN`` boundaries, so the regex runs only once per distinct fragment.

    These fall between an ASCII letter and a following ASCII non-letter, and before a space not followed by whitespace.
    """
    text_bytes = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b"".join(text_bytes), np.uint8)
    text_offsets = counts_to_offsets(np.fromiter(map(len, text_bytes), np.int64))
    is_letter = _IS_ASCII_LETTER.take(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    spaces = np.flatnonzero(data[:-1] == 0x20)
    is_boundary[spaces[~_MAY_START_SPACE[data[spaces + 1]]]] = is_boundary[
        text_offsets
    ] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    fragments = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, text_offsets), fragments
    )


def _decode_lists(tokenizer: Tokenizer, id_lists: pa.Array) -> pa.Array:
    vocab = _get_tokens_by_id(tokenizer)
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = vocab.take(pa.array(ids, mask=(ids < 0) | (ids >= len(vocab))))
    return pc.binary_join(
        pa.ListArray.from_arrays(
            counts_to_offsets(_list_lengths(id_lists)), tokens, mask=id_lists.is_null()
        ),
        b"",
    )


def _broadcast_tokenizer(df: DataFrame, tokenizer: Tokenizer) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(tokenizer)


@lru_cache(maxsize=1)
def _get_encoder(tokenizer: Tokenizer) -> PrefixEncoder:
    return PrefixEncoder(tokenizer.ranks(), tokenizer.pattern)


@lru_cache(maxsize=1)
def _get_tokens_by_id(tokenizer: Tokenizer) -> pa.Array:
    tokens_by_id = {rank: token for token, rank in tokenizer.ranks().items()}
    return pa.array(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)], pa.binary()
    )


def _unpack_token_ids(packed: list[bytes]) -> pa.Array:
    offsets = counts_to_offsets(np.fromiter(map(len, packed), np.int64)) // _ID_BYTES
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), np.int32))


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()

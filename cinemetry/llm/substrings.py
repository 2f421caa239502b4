"""Substring deduplication: remove spans that occur in an earlier document, using fixed-size blocks as anchors.

Documents are partitioned into batches and hashes into shards, both of bounded size, which exchange packed messages:

1. *Index and probe.* Each document is split into non-overlapping blocks of half the minimum span length,
   so every span that is long enough contains a full block. Each shard indexes its blocks and probes them
   with a block-length sliding window at every word of every document.
2. *Extend.* Each hit and its matching block are extended to the minimum span length at every alignment, from
   fully right to mostly left. Each shard finds the earliest document containing each extension.
   A span shared by a million documents therefore costs a million extensions rather than one per document pair.
3. *Chain.* Adjacent extensions from the same earlier document are merged into a maximal span, which is removed.

A batch emits each hash at most three times, so neither duplicates nor boilerplate cause shard skew. Messages
reference hashes rather than rows, so task retries are deterministic. The texts are shuffled once,
and all three steps reuse that shuffle.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from cinemetry.functions.names import quoted_col
from cinemetry.llm import parcels
from cinemetry.llm.columns import sanitize_text
from cinemetry.llm.tasks import positions_in, add_library_to_worker_path, struct_array
from cinemetry.llm.words import Words, counts_to_offsets
from cinemetry.operators.joins import lookup_join
from cinemetry.session import task_slots

# 31 bits of a window's hash, followed by an is-block flag. The upper bits of the hash determine the shard.
_ANCHOR_DTYPE = np.dtype(np.uint32)
_EXTENSION_DTYPE = np.dtype([("hash", np.uint64), ("doc_id", np.int64)])

_ROW_BYTES = 24
_RESULT_COLUMNS = ("text", "n_words", "n_removed", "repeats")
_RESULT_SCHEMA = (
    "doc_id long, text_hash long, text string, n_words long, n_removed long, "
    "repeats array<struct<first_word: long, n_words: long, source_id: long>>"
)


def remove_duplicate_spans(
    docs: DataFrame,
    least_words: int = 50,
    batch_bytes: int = 6 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove spans of at least ``least_words`` words that also occur in a document with a smaller id.

    Returns one row per input row with the id, the text without those words and their trailing whitespace,
    ``n_words``, ``n_removed``, and ``repeats``: ``first_word`` (0-based), ``n_words``, and ``source_id``, the
    earliest document containing the span. Spans are matched against the original input, ignoring whitespace.

    Duplicates within a document or between rows with the same id are kept. Rows with a null id are
    excluded from matching on both sides. Null text becomes an empty string, other columns are ignored,
    and empty input produces empty output.

    Extensions are considered equal if they share a shard and an independent 64-bit hash. The collision
    probability per extension is about 1 in 10^13, regardless of corpus size. Each task needs about 30
    times ``batch_bytes`` of memory.
    """
    if least_words < 1:
        raise ValueError("least_words must be positive")
    texts = docs.select(
        quoted_col(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
    texts = texts.withColumn("text_hash", xxhash64("text"))
    row_key = struct("doc_id", "text_hash").alias("row")
    sizes = texts.groupBy(row_key).agg(
        F.sum(octet_length("text") + _ROW_BYTES).alias("bytes"), count("*").alias("n")
    )
    total_bytes, max_duplicate_bytes = sizes.agg(
        F.sum("bytes"), F.max(when(col("n") > 1, col("bytes")))
    ).first()
    search = _Search(
        least_words,
        max(
            2 * task_slots(docs.sparkSession),
            math.ceil((total_bytes or 0) / batch_bytes),
        ),
    )

    if (max_duplicate_bytes or 0) <= batch_bytes:
        result = _find_and_remove_spans(texts, search)
    else:
        # Rows with the same id and text would all land in one batch, so deduplicate them before searching.
        distinct_result = _find_and_remove_spans(texts.distinct(), search).select(
            row_key, *_RESULT_COLUMNS
        )
        result = lookup_join(texts.select(row_key, "doc_id"), distinct_result, ["row"])
    return result.select("doc_id", *_RESULT_COLUMNS).toDF(
        id_col, text_col, *_RESULT_COLUMNS[1:]
    )


def _find_and_remove_spans(texts: DataFrame, search: "_Search") -> DataFrame:
    add_library_to_worker_path(texts.sparkSession)

    def group_by_batch() -> GroupedData:
        return texts.withColumn(
            "batch", pmod(F.hash("doc_id", "text_hash"), lit(search.parts))
        ).groupBy("batch")

    def apply_per_shard(
        step: Callable[[pa.Table], pa.Table], messages: DataFrame
    ) -> DataFrame:
        return messages.groupBy("receiver").applyInArrow(
            lambda received: step(received), parcels.SCHEMA
        )

    def apply_per_batch(
        step: Callable[[pa.Table, pa.Table], pa.Table], messages: DataFrame, schema: str
    ) -> DataFrame:
        cogrouped = group_by_batch().cogroup(messages.groupBy("receiver"))
        return cogrouped.applyInArrow(
            lambda batch, received: step(batch, received), schema
        )

    anchors = group_by_batch().applyInArrow(
        lambda batch: search.send_anchors(batch), parcels.SCHEMA
    )
    extensions = apply_per_batch(
        search.extend, apply_per_shard(search.probe, anchors), parcels.SCHEMA
    )
    return apply_per_batch(
        search.cut, apply_per_shard(search.find_earliest, extensions), _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _Search:
    """Per-batch and per-shard steps of the search. ``parts`` is both the batch count and the shard count."""

    least_words: int
    parts: int

    @property
    def block_words(self) -> int:
        return (self.least_words + 1) // 2

    def send_anchors(self, batch: pa.Table) -> pa.Table:
        """Emit a batch's blocks, plus all other windows as probes. A block also acts as its own window's probe."""
        words, _ = _words_with_ids(batch)
        starts, keys = self._anchor_keys(words)
        is_block = (
            starts - words.offsets[words.owners[starts]]
        ) % self.block_words == 0
        anchors = np.concatenate(
            [
                _limit_occurrences(2, keys[is_block]) + 1,
                _limit_occurrences(1, keys[~is_block]),
            ]
        )
        return parcels.pack(
            batch["batch"][0].as_py(), anchors >> 32, anchors.astype(_ANCHOR_DTYPE)
        )

    def probe(self, received: pa.Table) -> pa.Table:
        """Find a shard's blocks that match another window, and report them to every batch containing either."""
        batch_ids, anchors = parcels.unpack(received, _ANCHOR_DTYPE)
        keys = anchors >> 1 << 1
        block_indices = positions_in(keys, keys[anchors != keys])
        is_hit = (block_indices >= 0) & (
            np.bincount(block_indices + 1)[block_indices + 1] > 1
        )
        return parcels.pack(
            received["receiver"][0].as_py(), batch_ids[is_hit], keys[is_hit]
        )

    def extend(self, batch: pa.Table, received: pa.Table) -> pa.Table:
        """Emit each extension of a batch's hits, with the first and last documents in the batch that contain it."""
        words, doc_ids = _words_with_ids(batch)
        shard_ids, hit_keys = parcels.unpack(received, _ANCHOR_DTYPE)
        starts, keys = self._anchor_keys(words)
        hits = starts[
            positions_in(keys, shard_ids.astype(np.uint64) << 32 | hit_keys) >= 0
        ]

        starts = words.window_starts(self.least_words)
        starts = starts[
            words.covered(hits - self.block_words + 1, self.block_words)[starts]
        ]
        extensions = np.empty(len(starts), _EXTENSION_DTYPE)
        extensions["hash"] = words.window_hashes(self.least_words)[starts]
        extensions["doc_id"] = doc_ids[words.owners[starts]]
        shard_ids = self._shards(words.window_hashes(self.least_words, seed=1)[starts])
        hashes = pd.Index(extensions["hash"])
        is_first_or_last = ~(hashes.duplicated("first") & hashes.duplicated("last"))
        return parcels.pack(
            batch["batch"][0].as_py(),
            shard_ids[is_first_or_last],
            extensions[is_first_or_last],
        )

    def find_earliest(self, received: pa.Table) -> pa.Table:
        """Find the earliest document for each extension in a shard, and report it to batches with a later one."""
        batch_ids, extensions = parcels.unpack(received, _EXTENSION_DTYPE)
        matches = extensions.copy()
        matches["doc_id"] = (
            pd.DataFrame(extensions)
            .groupby("hash", sort=False)["doc_id"]
            .transform("min")
        )
        is_later = extensions["doc_id"] > matches["doc_id"]
        return parcels.pack(
            received["receiver"][0].as_py(), batch_ids[is_later], matches[is_later]
        )

    def cut(self, batch: pa.Table, received: pa.Table) -> pa.Table:
        """Merge a batch's matched extensions into duplicate spans and remove them from the text."""
        texts = batch["text"].combine_chunks()
        doc_ids = batch["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
        words = Words(texts)
        _, matches = parcels.unpack(received, _EXTENSION_DTYPE)
        starts = words.window_starts(self.least_words)
        match_indices = positions_in(
            words.window_hashes(self.least_words)[starts], matches["hash"]
        )
        starts = starts[match_indices >= 0]
        source_ids = matches["doc_id"][match_indices[match_indices >= 0]]
        is_later = source_ids < doc_ids[words.owners[starts]]
        starts = starts[is_later]
        source_ids = source_ids[is_later]

        repeats = self._chain(words, starts, source_ids)
        deduplicated_texts = map(
            _delete_spans,
            texts.cast(pa.large_binary()).to_pylist(),
            repeats.to_pylist(),
        )
        columns = {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "text": pa.array(list(deduplicated_texts), texts.type),
            "n_words": words.counts,
            "n_removed": words.sum_per_text(words.covered(starts, self.least_words)),
            "repeats": repeats,
        }
        return pa.table(columns)

    def _chain(
        self, words: Words, starts: np.ndarray, source_ids: np.ndarray
    ) -> pa.Array:
        text_indices = words.owners[starts]
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (
            (np.diff(starts) > 1)
            | (source_ids[1:] != source_ids[:-1])
            | (text_indices[1:] != text_indices[:-1])
        )
        repeats = struct_array(
            first_word=starts[is_span_start]
            - words.offsets[text_indices[is_span_start]],
            n_words=np.diff(np.flatnonzero(is_span_start), append=len(starts))
            + self.least_words
            - 1,
            source_id=source_ids[is_span_start],
        )
        return pa.ListArray.from_arrays(
            counts_to_offsets(
                np.bincount(text_indices[is_span_start], minlength=len(words.counts))
            ),
            repeats,
        )

    def _anchor_keys(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each block-length window's start and a key that packs its shard id and probe anchor."""
        starts = words.window_starts(self.block_words)
        hashes = words.window_hashes(self.block_words)[starts]
        return starts, self._shards(hashes) << 32 | hashes & 0xFFFFFFFE

    def _shards(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * self.parts >> 32


def _words_with_ids(batch: pa.Table) -> tuple[Words, np.ndarray]:
    sorted_batch = batch.filter(pc.is_valid(batch["doc_id"])).sort_by("doc_id")
    return (
        Words(sorted_batch["text"].combine_chunks()),
        sorted_batch["doc_id"].to_numpy(),
    )


def _limit_occurrences(limit: int, values: np.ndarray) -> np.ndarray:
    """Sort ``values`` and keep at most ``limit`` occurrences of each."""
    ordered = np.sort(values)
    return np.concatenate(
        [ordered[:limit], ordered[limit:][ordered[limit:] != ordered[:-limit]]]
    )


def _delete_spans(text: bytes, repeats: list[dict]) -> bytes:
    if not repeats:
        return text
    data = np.frombuffer(text, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_starts = np.append(
        np.flatnonzero(np.diff(in_word, prepend=False) & in_word), len(data)
    )
    keep_mask = np.ones(len(data), bool)
    for span in repeats:
        keep_mask[
            word_starts[span["first_word"]] : word_starts[
                span["first_word"] + span["n_words"]
            ]
        ] = False
    return data[keep_mask].tobytes()

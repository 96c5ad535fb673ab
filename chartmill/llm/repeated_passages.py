"""Exact substring deduplication using a fixed-depth suffix sort.

Shuffling one suffix per byte would move about 100 times the corpus size, so candidates are pruned first,
without losing any matches:

1. Shuffle only the window anchors. A window with a unique anchor cannot be a duplicate.
2. Extract runs of the remaining windows as text chunks and deduplicate them, keeping the first occurrence.
3. Partition the chunks by anchor, which acts as the first radix digit. Oversized buckets are repartitioned
   by anchors over longer n-grams, and finally by the whole window.
4. Sort the suffixes in each bucket by their raw bytes and emit the first occurrence in each group.

Windows from step 2 that are not emitted in step 4 are duplicates. Hashes only affect partitioning.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartmill.llm.anchors import MAX_RUN_LENGTH, Runs, find_anchored_runs
from chartmill.llm.arrays import (
    byte_lengths,
    split_bytes,
    concat_bytes,
    sizes_to_offsets,
    concat_ranges,
    slice_by_size,
)
from chartmill.llm.columns import (
    given,
    restore_input_columns,
    prefix_input_columns,
    encode_utf8,
    expand_struct,
)
from chartmill.llm.radix_sort import find_repeated_windows
from chartmill.llm.steps import Materializer, stored_steps
from chartmill.llm.workers import Batches, map_batches, map_groups, row_udf
from chartmill.operators.frames import union_by_name
from chartmill.operators.skew import LookupTable, null_safe_join, salted_join
from chartmill.sources.scratch import materialize

# The hash distinguishes different texts that share an id.
_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_DOCUMENT_FIELDS = "doc_id long, text_hash long"
_CHUNK_FIELDS = f"{_DOCUMENT_FIELDS}, start long, bucket long, text binary"
_SPANS_SCHEMA = "array<struct<start long, end long>>"

# N-gram size for each partitioning round, as a fraction of the window size.
_NGRAM_FRACTIONS = (0.32, 0.8, 1.0)

_BYTES_PER_SLICE = 2**17
_CHUNKS_PER_SORT = 2048


def find_repeats(
    docs: DataFrame, window: int = 100, bucket_size: int = 2000
) -> DataFrame:
    """Add `spans` (repeated passages) and `kept_bytes` (the UTF-8 text without them) to each document.

    A byte is repeated if it lies in a `window`-byte sequence that also occurs earlier, either in a document with a
    smaller `doc_id` or in the same document, including overlaps. `spans` are the maximal ranges of such bytes, as
    byte offsets (`start`, `end`), and may split a multi-byte character. Buckets with more than `bucket_size`
    chunks are repartitioned, which does not affect the result.

    Null text is treated as empty, and text is never truncated. Null ids sort first.
    Rows with the same id and text count as one document and get the same result; different texts sharing an id are
    ordered by hash. Empty input returns no rows.
    """
    kept_bytes = F.coalesce(
        row_udf(_remove_spans_as_bytes, "binary")(_text_if_has_spans(), "spans"),
        encode_utf8(given("text")),
    )
    return restore_input_columns(
        _with_spans(docs, window, bucket_size), "spans", kept_bytes=kept_bytes
    )


def remove_repeats(
    docs: DataFrame, window: int = 100, bucket_size: int = 2000
) -> DataFrame:
    """Remove the spans found by `find_repeats` from `text`, returning only the input columns.

    Partial characters at span boundaries are also removed. Documents left empty or whitespace-only are
    dropped. Documents without repeats are unchanged, even if their text is null or empty.
    """
    remaining_text = row_udf(_remove_spans_as_text, "string")(
        _text_if_has_spans(), "spans"
    )
    df = expand_struct(
        _with_spans(docs, window, bucket_size), F.struct(remaining_text.alias("rest"))
    )
    df = df.filter(F.col("rest").isNull() | F.col("rest").rlike(r"\S"))
    return restore_input_columns(
        df.withColumn(given("text"), F.coalesce("rest", given("text")))
    )


def _with_spans(docs: DataFrame, window: int, bucket_size: int) -> DataFrame:
    if window < 1:
        raise ValueError("the window must have at least one byte")
    ngram_sizes = [ceil(fraction * window) for fraction in _NGRAM_FRACTIONS]
    keyed_docs = prefix_input_columns(
        docs, doc_id=F.col("doc_id").cast("long"), text_hash=F.xxhash64("text")
    )
    texts = keyed_docs.select(*_DOCUMENT_KEYS, encode_utf8(given("text")).alias("text"))
    with stored_steps(docs) as materialize_step:
        candidates = materialize_step(
            _runs_with_shared_anchors(texts, window, ngram_sizes[0])
        )
        candidate_texts = salted_join(texts, candidates, _DOCUMENT_KEYS).withColumn(
            "start", F.lit(0)
        )
        chunks = _partition_chunks(
            candidate_texts, window, ngram_sizes, bucket_size, materialize_step
        )
        first_occurrences = map_groups(
            chunks,
            ["sort"],
            partial(_find_first_occurrence_runs, window),
            f"{_DOCUMENT_FIELDS}, run long",
        )
        first_occurrences = first_occurrences.groupBy(*_DOCUMENT_KEYS).agg(
            F.collect_list("run").alias("earliest")
        )
        spans = row_udf(partial(_compute_repeated_spans, window), _SPANS_SCHEMA)(
            "runs", "earliest"
        ).alias("spans")
        repeats = materialize(
            null_safe_join(
                candidates, first_occurrences, _DOCUMENT_KEYS, "left"
            ).select(*_DOCUMENT_KEYS, spans)
        )
    keyed_docs = salted_join(
        keyed_docs, repeats.filter(F.size("spans") > 0), _DOCUMENT_KEYS, "left"
    )
    return keyed_docs.withColumn("spans", F.coalesce("spans", F.array()))


def _runs_with_shared_anchors(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Collect each document's `runs` of windows whose anchor also occurs in another run."""
    schema = f"{_DOCUMENT_FIELDS}, run long, route long, is_suspect boolean"
    runs = map_batches(texts, partial(_route_runs, window, gram), schema)
    runs = runs.withColumn("met", F.count("*").over(Window.partitionBy("route")))
    candidates = runs.filter(F.col("is_suspect") | (F.col("met") > 1))
    return candidates.groupBy(*_DOCUMENT_KEYS).agg(F.collect_set("run").alias("runs"))


def _partition_chunks(
    texts: DataFrame,
    window: int,
    ngram_sizes: list[int],
    bucket_size: int,
    materialize_step: Materializer,
) -> DataFrame:
    """Extract and deduplicate text chunks, then assign each bucket to a `sort` group of bounded size."""
    partitioned_chunks, num_chunks = [], 0
    for ngram_size in ngram_sizes:
        chunks = map_batches(
            texts, partial(_extract_chunks, window, ngram_size), _CHUNK_FIELDS
        )
        first_occurrences = chunks.groupBy("bucket", "text").agg(
            F.min(F.struct(*_DOCUMENT_KEYS, "start")).alias("earliest")
        )
        chunks = materialize_step(
            first_occurrences.select("earliest.*", "bucket", "text")
        )
        num_chunks += chunks.count()
        oversized_buckets = LookupTable(
            chunks.groupBy("bucket").count().filter(F.col("count") > bucket_size),
            ["bucket"],
        )
        if ngram_size == window or oversized_buckets.rows.isEmpty():
            partitioned_chunks.append(chunks)
            break
        chunks_with_counts = oversized_buckets.join(chunks, "left")
        partitioned_chunks.append(
            chunks_with_counts.filter(F.col("count").isNull()).drop("count")
        )
        texts = chunks_with_counts.filter(F.col("count").isNotNull())
    return union_by_name(partitioned_chunks).withColumn(
        "sort", F.pmod(F.xxhash64("bucket"), F.lit(num_chunks // _CHUNKS_PER_SORT + 1))
    )


def _pack_runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Pack each run's start offset and size into a single integer."""
    return starts * MAX_RUN_LENGTH + sizes - 1


def _unpack_runs(runs: list[int] | None) -> tuple[np.ndarray, np.ndarray]:
    starts, remainders = np.divmod(np.array(runs or [], np.int64), MAX_RUN_LENGTH)
    return starts, remainders + 1


def _route_runs(window: int, gram: int, batches: Batches) -> Batches:
    """Yield each run with a partition key, `route`, that co-locates runs sharing an anchor.

    Runs whose anchor recurs within the batch are already candidates. Only the first uses the anchor as its key;
    the rest are salted so that a very common anchor does not cause skew.
    """
    for batch in batches:
        runs_per_slice = []
        for row_slice in slice_by_size(byte_lengths(batch["text"]), _BYTES_PER_SLICE):
            data, offsets = concat_bytes(batch["text"][row_slice])
            runs = find_anchored_runs(data, offsets, window, gram)
            runs_per_slice.append(
                runs._replace(
                    texts=runs.texts + row_slice.start,
                    starts=runs.starts - offsets[runs.texts],
                )
            )
        runs = Runs(*np.concatenate(runs_per_slice, axis=1))
        _, first_indices, counts = np.unique(
            runs.anchors, return_index=True, return_counts=True
        )
        partition_keys = runs.anchors ^ (
            batch["text_hash"].to_numpy()[runs.texts] + np.arange(len(runs.texts))
        )
        partition_keys[first_indices] = runs.anchors[first_indices]
        is_candidate = np.ones(len(partition_keys), bool)
        is_candidate[first_indices] = counts > 1
        columns = {
            "run": _pack_runs(runs.starts, runs.sizes),
            "route": partition_keys,
            "is_suspect": is_candidate,
        }
        yield pa.record_batch(
            {name: batch[name].take(runs.texts) for name in _DOCUMENT_KEYS} | columns
        )


def _extract_chunks(window: int, gram: int, batches: Batches) -> Batches:
    """Yield each run's bytes, with offsets shifted by its text's `start`. Restrict to the `runs` column if present."""
    for batch in batches:
        for row_slice in slice_by_size(byte_lengths(batch["text"]), _BYTES_PER_SLICE):
            rows = batch[row_slice]
            data, offsets = concat_bytes(rows["text"])
            runs = find_anchored_runs(data, offsets, window, gram)
            if "runs" in rows.schema.names:
                candidate_starts = np.repeat(offsets[:-1], rows["runs"].value_lengths())
                candidate_starts += rows["runs"].flatten().to_numpy() // MAX_RUN_LENGTH
                runs = runs.select(np.isin(runs.starts, candidate_starts))
            for run_batch in map(
                runs.select, slice_by_size(runs.sizes, _BYTES_PER_SLICE)
            ):
                sizes = run_batch.sizes + window - 1
                columns = {
                    "start": rows["start"].to_numpy()[run_batch.texts]
                    + run_batch.starts
                    - offsets[run_batch.texts],
                    "bucket": run_batch.anchors,
                    "text": split_bytes(
                        data[concat_ranges(run_batch.starts, sizes)],
                        sizes_to_offsets(sizes),
                    ),
                }
                yield pa.record_batch(
                    {name: rows[name].take(run_batch.texts) for name in _DOCUMENT_KEYS}
                    | columns
                )


def _find_first_occurrence_runs(window: int, pieces: pa.Table) -> pa.Table:
    """Return the runs of windows that are first occurrences. `pieces` must contain complete buckets."""
    sort_keys = [(name, "ascending") for name in ("bucket", *_DOCUMENT_KEYS, "start")]
    pieces = pieces.sort_by(sort_keys, null_placement="at_start")
    data, offsets = concat_bytes(pieces["text"].combine_chunks())
    window_counts = np.diff(offsets) - window + 1
    suffixes = concat_ranges(offsets[:-1], window_counts)
    is_first_occurrence = np.zeros(len(data), bool)
    is_first_occurrence[suffixes] = True
    is_first_occurrence[
        find_repeated_windows(
            data,
            suffixes,
            np.repeat(pieces["bucket"].to_numpy(), window_counts),
            window,
        )
    ] = False

    is_boundary = np.diff(is_first_occurrence, prepend=False, append=False)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts, sizes = np.array([boundaries[:-1], np.diff(boundaries)])[
        :, is_first_occurrence[boundaries[:-1]]
    ]
    chunk_indices = np.searchsorted(offsets, starts, "right") - 1
    runs = _pack_runs(
        pieces["start"].to_numpy()[chunk_indices] + starts - offsets[chunk_indices],
        sizes,
    )
    return (
        pieces.select(_DOCUMENT_KEYS)
        .take(chunk_indices)
        .append_column("run", pa.array(runs))
    )


def _compute_repeated_spans(
    window: int, suspects: list[int], earliest: list[int] | None
) -> list[tuple[int, int]]:
    """Merge candidate windows (`suspects`) into maximal byte ranges, excluding first occurrences (`earliest`)."""
    candidate_windows = concat_ranges(*_unpack_runs(suspects))
    is_repeat = np.zeros(candidate_windows.max() + 1, bool)
    is_repeat[candidate_windows] = True
    is_repeat[concat_ranges(*_unpack_runs(earliest))] = False
    repeat_offsets = np.flatnonzero(is_repeat)
    is_span_start = np.diff(repeat_offsets, prepend=-window - 1) > window
    return list(
        zip(
            repeat_offsets[is_span_start].tolist(),
            (repeat_offsets[np.roll(is_span_start, -1)] + window).tolist(),
            strict=True,
        )
    )


def _text_if_has_spans() -> Column:
    """Return the UTF-8 text if it has spans, otherwise null, to avoid sending unchanged text to Python."""
    return F.when(F.size("spans") > 0, encode_utf8(given("text")))


def _slice_outside_spans(spans: list[dict], text: bytes) -> list[bytes]:
    gaps = zip(
        [0, *(span["end"] for span in spans)],
        [*(span["start"] for span in spans), len(text)],
        strict=True,
    )
    return [text[start:end] for start, end in gaps]


def _remove_spans_as_bytes(text: bytes | None, spans: list[dict]) -> bytes | None:
    return None if text is None else b"".join(_slice_outside_spans(spans, text))


def _remove_spans_as_text(text: bytes | None, spans: list[dict]) -> str | None:
    return (
        None
        if text is None
        else "".join(
            part.decode(errors="ignore") for part in _slice_outside_spans(spans, text)
        )
    )

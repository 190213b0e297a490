"""Count SentencePiece tokens with a finite-state transducer, without materializing the tokens.

Texts are split into fixed-size chunks, ignoring word and character boundaries, and all chunks are
processed in parallel. A chunk's entry state is not known in advance, so each chunk yields a *state
map* from every possible entry state to its exit state and token count. Composition of these maps
is associative, so a parallel prefix scan gives the cumulative count at the end of every chunk in
a logarithmic number of steps (Mytkowicz et al., 2014).
"""

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from countermill.llm.arrays import lengths_to_offsets
from countermill.llm.tasks import (
    Columns,
    get_passthrough_columns,
    doc_id,
    map_slices,
    sanitize_text,
)
from countermill.llm.transducer import END_OF_TEXT, START_STATE, CountingTransducer
from countermill.llm.words import utf8_bytes

_CONTEXT_BYTES = 32
_MAX_KEPT_STATES = 300_000

_transducer_of = lru_cache(maxsize=1)(CountingTransducer)


def count_tokens(docs: DataFrame, model_path: str, chunk_bytes: int = 256) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row of ``docs``.

    Counts match ``sentencepiece`` for the BPE model at ``model_path``, excluding BOS and EOS
    tokens, and do not depend on ``chunk_bytes``. The model file is only needed on the driver.
    A null or empty text has 0 bytes and 0 tokens. Null ids and duplicate rows are counted
    normally. Other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def count_batch(batch: pa.RecordBatch) -> Columns:
        return {
            **get_passthrough_columns(batch),
            **count_texts(batch["text"], broadcast_model.value, chunk_bytes),
        }

    return map_slices(
        docs.select(doc_id(), sanitize_text()),
        count_batch,
        "doc_id long, n_bytes long, n_tokens long",
    )


def count_texts(texts: pa.Array, model: bytes, chunk_bytes: int) -> Columns:
    """Compute the ``n_bytes`` and ``n_tokens`` columns for one slice of texts."""
    transducer = _transducer_of(model)
    if transducer.n_states > _MAX_KEPT_STATES:
        transducer.forget()
    data, offsets = utf8_bytes(texts)
    chunks, chunk_offsets = _split_into_chunks(data, offsets, chunk_bytes)
    cumulative_counts = np.append(
        0, scan_state_maps(*_build_state_maps(transducer, chunks))[:, 0]
    )
    return {
        "n_bytes": np.diff(offsets),
        "n_tokens": np.diff(cumulative_counts[chunk_offsets]),
    }


def scan_state_maps(transitions: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return cumulative token counts per chunk, for each entry state of the first chunk.

    From entry state k, chunk i emits ``counts[i, k]`` tokens and moves to entry state
    ``transitions[i, k]`` of the next chunk. Each pass doubles the number of chunks a map covers.
    """
    transitions = transitions.copy()
    counts = counts.copy()
    stride = 1
    while stride < len(transitions):
        entry_indices = transitions[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], entry_indices, axis=1
        )
        transitions[stride:] = np.take_along_axis(
            transitions[stride:], entry_indices, axis=1
        )
        stride *= 2
    return counts


def _split_into_chunks(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Chunk each text, prepending its dummy prefix and padding with at least one end marker."""
    chunk_offsets = lengths_to_offsets((np.diff(offsets) + 1) // chunk_bytes + 1)
    buffer = np.full(chunk_offsets[-1] * chunk_bytes, END_OF_TEXT, np.uint8)
    for position, start, end in zip(chunk_offsets * chunk_bytes, offsets, offsets[1:]):
        if start < end:
            buffer[position] = ord(" ")
            buffer[position + 1 : position + 1 + end - start] = data[start:end]
    return buffer.reshape(-1, chunk_bytes), chunk_offsets


def _build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build each chunk's state map over all possible exit states of the previous chunk.

    Chunks preceded by the same context bytes share one list of entry states. The list is seeded
    with the state reached from that context alone and grows until it covers every exit state.
    This takes one or two passes for prose, and a few more for a run of a single repeated
    character, regardless of its length.
    """
    starts = np.arange(0, chunks.size, chunks.shape[1])
    contexts = chunks.take(starts[:, None] + np.arange(-_CONTEXT_BYTES, 0), mode="wrap")
    _, unique_indices, context_ids = np.unique(
        contexts.view(f"V{_CONTEXT_BYTES}").ravel(),
        return_index=True,
        return_inverse=True,
    )
    seed_states, _ = transducer.run(
        np.full(len(unique_indices), START_STATE), contexts[unique_indices]
    )
    entry_states, n_entries = seed_states[:, None], np.ones(
        len(unique_indices), np.int64
    )
    exit_states, counts = np.zeros((2, len(chunks), 1), np.int64)
    next_context_ids = np.roll(context_ids, -1)
    pending = np.arange(len(chunks))
    while True:
        last_entry = n_entries[context_ids[pending]] - 1
        exit_states[pending, last_entry], counts[pending, last_entry] = transducer.run(
            entry_states[context_ids[pending], last_entry], chunks[pending]
        )
        matches = exit_states[:, :, None] == entry_states[next_context_ids][:, None, :]
        chunk_indices, entry_indices = np.nonzero(
            (exit_states > 0) & ~matches.any(axis=2)
        )
        if len(chunk_indices) == 0:
            return matches.argmax(axis=2), counts
        to_extend, first_idx = np.unique(
            next_context_ids[chunk_indices], return_index=True
        )
        if n_entries[to_extend].max() == entry_states.shape[1]:
            entry_states, exit_states, counts = (
                np.pad(table, ((0, 0), (0, 1)))
                for table in (entry_states, exit_states, counts)
            )
        entry_states[to_extend, n_entries[to_extend]] = exit_states[
            chunk_indices[first_idx], entry_indices[first_idx]
        ]
        n_entries[to_extend] += 1
        pending = np.flatnonzero(np.isin(context_ids, to_extend))

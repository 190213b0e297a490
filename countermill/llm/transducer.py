"""A deterministic transducer that reads UTF-8 bytes and emits SentencePiece BPE token counts.

Each state represents the *pending* suffix of the text: everything after the last token boundary
that further input cannot change. BPE encodes both sides of a boundary independently, so the prefix
can be discarded. Each transition emits the number of tokens finalised by its byte. There are too
many states to enumerate, so transitions are compiled on first use, as in a lazy regex DFA.
"""

import codecs
from functools import lru_cache

import numpy as np
from sentencepiece import SentencePieceProcessor

START_STATE = 1
END_OF_TEXT = (
    0xFF  # Sentinel byte that never occurs in UTF-8. Flushes all pending tokens.
)

_SPACE = "▁"
_PROBE_TEXT = "  Uncharacteristically ﬁne\tＡ  1234567 tokenizers\n\U0001f9ec "


class CountingTransducer:
    """Token-counting transducer for a model with byte fallback, a dummy prefix and no normalisation.

    The transition table has 16 cells per row. Each state is a row indexed by the high nibble of a
    byte, pointing to a row indexed by the low nibble, so unused byte ranges take no memory.
    Row 0 stays empty and marks transitions that have not been compiled yet.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        self._scores = {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in range(len(processor))
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        self._unfinished = {
            piece[:n] for piece in self._scores for n in range(len(piece))
        }
        self._encode = lru_cache(maxsize=1 << 16)(self._merge)
        self.forget()
        probe = np.array([[*f" {_PROBE_TEXT}".encode(), END_OF_TEXT]], np.uint8)
        preserves_text = processor.normalize(_PROBE_TEXT) == f" {_PROBE_TEXT}".replace(
            " ", _SPACE
        )
        if not preserves_text or self.run(np.array([START_STATE]), probe)[1] != len(
            processor.encode(_PROBE_TEXT)
        ):
            raise ValueError(
                "expected a BPE model with byte fallback and without normalisation"
            )

    @property
    def n_states(self) -> int:
        return len(self._states)

    def forget(self) -> None:
        """Clear all compiled transitions to free memory."""
        self._states, self._pending = {b"": START_STATE}, {START_STATE: b""}
        self._n_rows = START_STATE + 1
        self._targets, self._emitted = np.zeros(1 << 16, np.int32), np.zeros(
            1 << 16, np.uint16
        )

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process all byte rows in lockstep and return each row's final state and token count."""
        counts = np.zeros(len(states), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            cells = self._cells(states, symbols)
            next_states = self._targets.take(cells)
            if not next_states.all():
                misses = np.flatnonzero(next_states == 0)
                for state, symbol in set(
                    zip(states[misses].tolist(), symbols[misses].tolist())
                ):
                    self._compile(state, symbol)
                cells[misses] = self._cells(states[misses], symbols[misses])
                next_states[misses] = self._targets[cells[misses]]
            counts += self._emitted.take(cells)
            states = next_states
        return states, counts

    def _cells(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return self._targets.take(states << 4 | symbols >> 4) << 4 | symbols & 15

    def _compile(self, state: int, symbol: int) -> None:
        final_pieces, pending = self._step(self._pending[state], symbol)
        if pending not in self._states:
            self._states[pending] = row = self._new_row()
            self._pending[row] = pending
        high_nibble_cell = state << 4 | symbol >> 4
        if not self._targets[high_nibble_cell]:
            row = self._new_row()
            self._targets[high_nibble_cell] = row
        cell = self._targets[high_nibble_cell] << 4 | symbol & 15
        self._targets[cell] = self._states[pending]
        self._emitted[cell] = sum(
            1 if piece in self._scores else len(piece.encode())
            for piece in final_pieces
        )

    def _new_row(self) -> int:
        if 16 * self._n_rows == len(self._targets):
            self._targets = np.pad(self._targets, (0, len(self._targets)))
            self._emitted = np.pad(self._emitted, (0, len(self._emitted)))
        self._n_rows += 1
        return self._n_rows - 1

    def _step(self, pending: bytes, symbol: int) -> tuple[list[str], bytes]:
        """Consume one byte and return the finalised pieces and the new pending suffix.

        Any continuation has a token boundary at some position where the remaining text is a prefix
        of a piece. The leading pieces shared by the encodings up to all such positions are final.
        If a run starts in the middle of a character, the invalid bytes are skipped.
        """
        if symbol == END_OF_TEXT:
            return self._encode(pending.decode(errors="ignore")), b""
        pending += _SPACE.encode() if symbol == ord(" ") else bytes([symbol])
        text, n_decoded = codecs.utf_8_decode(pending, "ignore")
        if n_decoded < len(pending):
            return [], pending
        boundaries = (
            pos for pos in range(len(text) + 1) if text[pos:] in self._unfinished
        )
        final_pieces = []
        for candidates in zip(*(self._encode(text[:pos]) for pos in boundaries)):
            if len(set(candidates)) > 1:
                break
            final_pieces.append(candidates[0])
        return final_pieces, text[sum(map(len, final_pieces)) :].encode()

    def _merge(self, text: str) -> list[str]:
        """Apply naive BPE: repeatedly merge the highest-scoring pair, leftmost first on ties."""
        pieces = list(text)
        while candidates := [
            (-self._scores[merged], pos)
            for pos, merged in enumerate(map(str.__add__, pieces, pieces[1:]))
            if merged in self._scores
        ]:
            _, pos = min(candidates)
            pieces[pos : pos + 2] = [pieces[pos] + pieces[pos + 1]]
        return pieces

"""SentencePiece encoding and decoding. The encoder uses a streaming Viterbi search.

The search stores one backpointer per character boundary: the last piece on the best path ending there. Piece length is
bounded, so only the most recent boundaries can still be extended. Once their paths converge at a single boundary, the
pieces before it are final and are flushed from the buffer.

A unigram model scores a path by summing its piece scores. BPE scores are merge priorities and must not be summed, so
for BPE a transition between two pieces is valid only if merging their characters reproduces exactly those pieces.
Exactly one path has only valid transitions, and it is the BPE encoding (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). In both cases the ids match those the model was trained with.
"""

import math
import re
import sys
from array import array
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from lakegauge.llm.blocks import decode_utf8, map_arrow_blocks, encode_utf8
from lakegauge.llm.piece_model import (
    BYTE,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from lakegauge.llm.piece_normaliser import Normaliser, longest_match_pattern

# Decoded text of an unknown piece, and its unigram penalty relative to the lowest piece score.
UNKNOWN_TEXT = " ⁇ "
_UNKNOWN_PENALTY = 10.0

# Unigram score of a user-defined piece per byte after the first; learned scores are negative.
_USER_DEFINED_BONUS = 0.1

# Per-task cache limits: entries per cache (text chunks, piece transitions) and the largest cacheable chunk.
_MAX_CACHE_SIZE = 2**19
_MAX_CACHE_KEY_BYTES = 64

_IDS_TYPE = pa.list_(pa.int32())
_VERIFIED_ENCODING_TYPE = pa.struct({"ids": _IDS_TYPE, "round_trips": pa.bool_()})


def encode(text: Column, model: PieceModel) -> Column:
    """Encode text as piece ids, without BOS or EOS ids. Null or empty text yields an empty array. Needs no shuffle.

    Out-of-vocabulary characters fall back to bytes, or to the unknown id if the model has no byte pieces. U+2581 is the
    model's whitespace marker and is treated as a space. The model's character map is applied first, and user-defined
    pieces are never split. The text of a control piece, such as ``<s>``, is encoded as ordinary text.
    """
    encoder = Encoder(model)
    return map_arrow_blocks(
        lambda texts: encoder.encode_block(texts.to_pylist()),
        _IDS_TYPE,
        encode_utf8(text),
    )


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode an array of piece ids to text. A null array yields an empty string.

    Control ids are skipped. Unknown, null and out-of-range ids decode to ``UNKNOWN_TEXT``, and invalid UTF-8 to U+FFFD.
    """
    return map_arrow_blocks(_make_decoder(model), pa.string(), ids.cast("array<int>"))


def encode_verified(text: Column, model: PieceModel) -> Column:
    """Return a struct of the ``ids`` from ``encode`` and ``round_trips``, true if ``decode`` reproduces the text.

    Selecting the ids and their decoded text separately in one query would make Spark encode every text twice.
    """
    encoder = Encoder(model)
    decode_block = _make_decoder(model)

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        ids = encoder.encode_block(texts.to_pylist())
        round_trips = pc.equal(decode_block(ids).cast(texts.type), texts)
        return pa.StructArray.from_arrays(
            [ids, round_trips], fields=list(_VERIFIED_ENCODING_TYPE)
        )

    return map_arrow_blocks(
        encode_and_verify, _VERIFIED_ENCODING_TYPE, encode_utf8(text)
    )


def _make_decoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    vocab = pa.array(
        [
            *(_piece_to_bytes(text, kind) for text, _, kind in model.pieces),
            UNKNOWN_TEXT.encode(),
        ]
    )
    dummy_prefix = " " if model.adds_leading_space else ""

    def decode_block(sequences: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(sequences).fill_null(0).to_numpy()
        clamped_ids = np.minimum(
            sequences.flatten().fill_null(-1).to_numpy().view(np.uint32), len(vocab) - 1
        )
        texts = pc.binary_join(
            _to_list_array(vocab.take(clamped_ids), lengths), b""
        ).to_pylist()
        return pa.array(
            [text.removeprefix(dummy_prefix) for text in decode_utf8(texts)],
            pa.string(),
        )

    return decode_block


class _BoundedCache(dict):
    """Caches a function's results by argument, evicting all entries when full."""

    def __init__(self, function: Callable):
        super().__init__()
        self._function = function

    def __missing__(self, key: Hashable):
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        result = self[key] = self._function(key)
        return result


class Encoder:
    """Encodes texts as piece ids. Lookup tables are built lazily on the executor, so they are not serialized.

    All paths converge between two characters that are never adjacent in any piece. Texts are split at these points
    into chunks, usually words, and each distinct chunk is segmented once.
    """

    def __init__(self, model: PieceModel):
        self._model = model

    def encode_block(self, texts: Sequence[bytes]) -> pa.Array:
        normalised = [self._normalise(text).encode() for text in decode_utf8(texts)]
        content = np.frombuffer(b"".join(normalised), np.uint8)
        text_offsets = np.cumsum([0, *map(len, normalised)])
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = self._can_cut[content[:-1], content[1:]]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)

        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(content)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(chunk_offsets) - 1, buffers
        ).dictionary_encode()
        ids = self._ids_of(chunks.dictionary.to_numpy(zero_copy_only=False)).take(
            chunks.indices
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(chunk_offsets, text_offsets)), ids.values
        )

    def _ids_of(self, chunks: Iterable[bytes]) -> pa.ListArray:
        cache = self._remembered
        packed = [
            cache[chunk] if len(chunk) <= _MAX_CACHE_KEY_BYTES else self._encode(chunk)
            for chunk in chunks
        ]
        return _to_list_array(
            np.frombuffer(b"".join(packed), np.int32),
            np.fromiter(map(len, packed), np.int64) // 4,
        )

    def _encode(self, chunk: bytes) -> bytes:
        ids, piece_ids = array("i"), self._ids[NORMAL]
        for piece in self._segment(chunk.decode()):
            if piece in piece_ids:
                ids.append(piece_ids[piece])
            elif self._ids[BYTE]:
                ids.extend(
                    self._ids[BYTE][f"<0x{byte:02X}>"] for byte in piece.encode()
                )
            elif not ids or ids[-1] not in self._ids[UNKNOWN].values():
                ids.extend(self._ids[UNKNOWN].values())
        return ids.tobytes()

    @cached_property
    def _can_cut(self) -> np.ndarray:
        """Lookup table of whether text can be split between each pair of bytes."""
        can_split = np.ones((256, 256), bool)
        for first, second in {
            pair for piece in self._ids[NORMAL] for pair in pairwise(piece.encode())
        }:
            can_split[first, second] = False
        # Never split before a UTF-8 continuation byte.
        can_split[:, 0x80:0xC0] = False
        if not self._ids[BYTE]:
            # A run of unknown characters maps to a single id, so it must not be split.
            can_split &= [
                byte < 0x80 and chr(byte) in self._ids[NORMAL] for byte in range(256)
            ]
        return can_split

    @cached_property
    def _ids(self) -> dict[int, dict[str, int]]:
        by_kind = {NORMAL: {}, BYTE: {}, UNKNOWN: {}}
        for piece_id, (text, _, kind) in enumerate(self._model.pieces):
            by_kind.setdefault(NORMAL if kind == USER_DEFINED else kind, {})[
                text.replace(SPACE_MARK, " ")
            ] = piece_id
        return by_kind

    @cached_property
    def _normalise(self) -> Normaliser:
        return Normaliser(self._model)

    @cached_property
    def _segment(self) -> Callable[[str], Iterator[str]]:
        """Segmentation function. BPE never merges user-defined pieces, so it searches only the text between them."""
        viterbi = StreamingViterbi(self._model)
        symbols = [text.replace(SPACE_MARK, " ") for text in self._model.user_defined]
        split = re.compile(f"({longest_match_pattern(symbols)})").split

        def segment_between_symbols(text: str) -> Iterator[str]:
            for index, part in enumerate(split(text)):
                yield from [part] if index % 2 else viterbi.segment(part)

        return (
            segment_between_symbols
            if symbols and self._model.is_bpe
            else viterbi.segment
        )

    @cached_property
    def _remembered(self) -> _BoundedCache:
        return _BoundedCache(self._encode)


class StreamingViterbi:
    """Streaming Viterbi segmenter for a unigram or BPE model."""

    def __init__(self, model: PieceModel):
        self._scores = {
            text.replace(SPACE_MARK, " "): score
            for text, score, kind in model.pieces
            if kind == NORMAL
        }
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        if not model.is_bpe:
            for text in model.user_defined:
                self._scores[text.replace(SPACE_MARK, " ")] = _USER_DEFINED_BONUS * (
                    len(text.encode()) - 1
                )
        self._longest = max(map(len, self._scores))
        self._is_bpe = model.is_bpe
        self._beginnings = {
            piece[:length] for piece in self._scores for length in range(len(piece) + 1)
        }
        self._endings = _BoundedCache(self._find_endings)
        self._merges = _BoundedCache(self._list_merges)
        self._may_follow = _BoundedCache(self._survive_merging)

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces on the best path, flushing those that are final whenever the window is full."""
        suffix_cache = self._endings
        is_valid_transition = self._may_follow
        is_bpe = self._is_bpe
        backpointers, path_scores = [""], [0.0]
        partial_match, window_size = "", self._longest
        for character in characters:
            partial_match, multichar_pieces = suffix_cache[partial_match + character]
            if is_bpe:
                for piece in multichar_pieces:
                    if is_valid_transition[backpointers[-len(piece)], piece]:
                        break
                else:
                    piece = character
            else:
                piece = self._best_piece((*multichar_pieces, character), path_scores)
            backpointers.append(piece)

            if len(backpointers) > window_size:
                convergence_point = _find_convergence_point(
                    backpointers, len(partial_match)
                )
                yield from _backtrack(backpointers, convergence_point)
                del backpointers[:convergence_point], path_scores[:convergence_point]
                # Paths can be slow to converge, e.g. in a run of one repeated letter. Grow the window until they do.
                window_size = max(self._longest, 2 * len(backpointers) - self._longest)
        yield from _backtrack(backpointers, len(backpointers) - 1)

    def _find_endings(self, text: str) -> tuple[str, tuple[str, ...]]:
        """Return the longest suffix that is a prefix of some piece, and all suffixes that are multi-character pieces."""
        suffixes = [
            text[start:]
            for start in range(len(text) + 1)
            if text[start:] in self._beginnings
        ]
        return suffixes[0], tuple(
            sys.intern(suffix)
            for suffix in suffixes
            if len(suffix) > 1 and suffix in self._scores
        )

    def _best_piece(self, candidates: Iterable[str], path_scores: list[float]) -> str:
        """Return the best path's last piece, the longest on ties, and append that path's score to ``path_scores``."""
        scores = {
            piece: path_scores[-len(piece)]
            + self._scores.get(piece, self._unknown_score)
            for piece in candidates
        }
        best_piece = max(scores, key=scores.get)
        path_scores.append(scores[best_piece])
        return best_piece

    def _list_merges(self, piece: str) -> list[tuple[float, str, str]]:
        """Return the BPE merge states of a piece, merging the highest-scoring pair first and the leftmost on ties.

        Each state holds the next merge's score (``-inf`` if none remains), the first part and the last part.
        """
        parts, states = list(piece), []
        while True:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(parts)
            ]
            best_score = max(scores, default=-math.inf)
            states.append((best_score, parts[0], parts[-1]))
            if best_score == -math.inf:
                return states
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]

    def _survive_merging(self, transition: tuple[str, str]) -> bool:
        """Check that BPE forms both adjacent pieces without a merge across their boundary ever taking priority."""
        previous, piece = transition
        if not previous or self._merges[piece][-1][1] != piece:
            return self._merges[piece][-1][1] == piece
        left_states = iter(self._merges[previous])
        right_states = iter(self._merges[piece])
        (left_score, _, left_edge), (right_score, right_edge, _) = next(
            left_states
        ), next(right_states)
        while True:
            boundary_score = self._scores.get(left_edge + right_edge, -math.inf)
            if left_score < boundary_score >= right_score:
                return False
            if right_score > left_score:
                right_score, right_edge, _ = next(right_states)
            elif left_score > -math.inf:
                left_score, _, left_edge = next(left_states)
            else:
                return True


def _find_convergence_point(backpointers: list[str], partial_match_length: int) -> int:
    """Return the last boundary shared by all paths that can still be extended."""
    end = len(backpointers) - 1
    active_boundaries = set(range(end - partial_match_length, end + 1))
    while len(active_boundaries) > 1:
        latest = max(active_boundaries)
        active_boundaries.remove(latest)
        active_boundaries.add(latest - len(backpointers[latest]))
    return active_boundaries.pop()


def _backtrack(backpointers: list[str], boundary: int) -> list[str]:
    pieces = []
    while boundary:
        pieces.append(backpointers[boundary])
        boundary -= len(pieces[-1])
    return pieces[::-1]


def _piece_to_bytes(text: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(text.strip("<>"), 16)])
    if kind in (NORMAL, USER_DEFINED):
        return text.replace(SPACE_MARK, " ").encode()
    return UNKNOWN_TEXT.encode() if kind == UNKNOWN else b""


def _to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.cumsum(np.append(0, lengths), dtype=np.int32), values
    )

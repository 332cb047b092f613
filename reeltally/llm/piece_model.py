"""SentencePiece encoding as a Viterbi (max-plus) search over a lattice of vocabulary pieces.

A path is a segmentation of the text into pieces. Its weight is the sum of its transition weights.

* In a unigram model, the transition weight is the score of the piece.
* A BPE model has no such scores. However, a sequence is the BPE encoding of its text if and only
  if applying the merge rules to each adjacent pair in isolation yields those same two pieces
  (Berglund and van der Merwe, 2023). A transition therefore has weight 0 if the pair is valid and
  negative infinity otherwise, so only the correct encoding has a finite weight.

In both cases, every subpath of the best path is the best path for its own substring.
"""

import functools
import itertools
import weakref

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from reeltally.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from reeltally.llm.words import WordCache

# SentencePiece's whitespace marker, and the decoded text for an unknown id.
_SPACE_MARK = "▁"
_UNKNOWN_SURFACE = " ⁇ "

# One past the maximum Unicode code point, so no piece contains it. Prepended to every word.
_WORD_START_SENTINEL = 0x110000
# Size (a prime) of the hash table that memoises recent BPE pair checks.
_MEMO_SLOTS = 1_048_573
# Size limit of each model's word-to-ids cache. Inserts briefly double its memory use.
_CACHE_BYTES = 8 * 2**20


def load_model(proto: bytes) -> "PieceModel":
    """Load a model from the bytes of a ``.model`` file."""
    return PieceModel(proto)


class ModelFile:
    """Broadcastable wrapper around the bytes of a ``.model`` file.

    Each Python worker builds the model once. It is freed with the broadcast, which Spark evicts
    from the worker as soon as it runs a task that does not use it.
    """

    def __init__(self, proto: bytes):
        self._proto = proto

    @functools.cached_property
    def model(self) -> "PieceModel":
        return load_model(self._proto)


class PieceModel:
    """Encodes and decodes arrays of texts with a unigram or BPE model that has byte fallback.

    The sentencepiece library supplies the vocabulary and the normaliser. User-defined symbols get
    no special treatment. Pieces and normalised texts use literal spaces instead of U+2581.
    """

    def __init__(self, proto: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=proto)
        self._unknown = processor.unk_id()
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        )
        if self._unknown in self._byte_ids:
            raise ValueError(
                "the model needs byte fallback, or it could not encode every text"
            )
        all_ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        self.ids = {
            processor.id_to_piece(i).replace(_SPACE_MARK, " "): i
            for i in all_ids
            if not any(is_special(i) for is_special in special_checks)
        }
        self.lengths = np.ones(len(all_ids), np.int64)
        self.lengths[list(self.ids.values())] = list(map(len, self.ids))
        self.longest = int(self.lengths.max())
        self.scores = np.array([processor.get_score(i) for i in all_ids])
        if _is_unigram(processor):
            self._merge_rules = None
            # SentencePiece scores an unknown character 10 below the lowest piece score.
            self.scores[self._unknown] = self.scores.min() - 10
            is_lead_byte = np.arange(256) >> 6 != 0b10
            self.scores[self._byte_ids] = is_lead_byte * self.scores[self._unknown]
        else:
            self._merge_rules = _MergeRules(self.ids, self.scores, self.longest)
            self.scores = np.zeros(len(all_ids))
        self._build_trie()
        self._build_surfaces()
        # Avoid a reference cycle, which would keep an unused model in memory until the next GC run.
        best_paths = functools.partial(PieceModel._best_paths, weakref.proxy(self))
        self._cache = WordCache(best_paths, _CACHE_BYTES)

    def normalise(self, text: str) -> str:
        """Apply the model's normaliser, replacing whitespace markers with literal spaces."""
        return self._processor.normalize(text).replace(_SPACE_MARK, " ")

    def encode(self, normalised_texts: pa.Array) -> pa.ListArray:
        """Return the token ids on the best path for each normalised text."""
        data, offsets = from_binary_array(normalised_texts)
        is_boundary = self.forced_cuts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).view(pa.string())
        return self._cache.encode(words, np.searchsorted(boundaries, offsets))

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the UTF-8 byte offsets that no piece can span, including both ends."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._never_joined[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        return is_boundary

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        """Decode each row of a ragged id array to bytes, treating out-of-range ids as unknown."""
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, piece_offsets = from_binary_array(self._surfaces.take(ids))
        decoded = to_binary_array(data, piece_offsets[offsets])
        if not self.normalise("a").startswith(" "):
            return decoded
        stripped = pc.binary_replace_slice(decoded, 0, 1, b"")
        return pc.if_else(pc.starts_with(decoded, " "), stripped, decoded)

    def _build_trie(self) -> None:
        """Build a trie of the reversed pieces for suffix matching."""
        suffixes = list(
            dict.fromkeys(piece[i:] for piece in self.ids for i in range(len(piece)))
        )
        nodes = {"": -1} | {suffix: index for index, suffix in enumerate(suffixes)}
        self._edges = pd.Index(
            [nodes[suffix[1:]] << 21 | ord(suffix[0]) for suffix in suffixes]
        )
        self._piece_at_node = np.array(
            [self.ids.get(suffix, -1) for suffix in suffixes]
        )

        suffix_ids = [[i] for i in range(len(self.lengths))]
        for piece, i in self.ids.items():
            matches = (self.ids.get(piece[start:]) for start in range(len(piece) - 1))
            last_char_id = self.ids.get(piece[-1], self._unknown)
            suffix_ids[i] = [
                *(match for match in matches if match is not None),
                last_char_id,
            ]
        self._n_endings = np.array(list(map(len, suffix_ids)))
        self._first_ending = lengths_to_offsets(self._n_endings)
        self._endings = np.fromiter(itertools.chain.from_iterable(suffix_ids), np.int64)

        self._never_joined = np.arange(2**16) & 0xC0 != 0x80
        bigrams = {
            a << 8 | b
            for piece in self.ids
            for a, b in itertools.pairwise(piece.encode())
        }
        self._never_joined[list(bigrams)] = False

    def _build_surfaces(self) -> None:
        surfaces = {i: piece.encode() for piece, i in self.ids.items()}
        surfaces |= {
            i: bytes([value]) for value, i in enumerate(self._byte_ids.tolist())
        }
        surfaces[self._unknown] = _UNKNOWN_SURFACE.encode()
        self._surfaces = pa.array(
            [surfaces.get(i, b"") for i in range(len(self.lengths))]
        )

    def _best_paths(self, words: pa.StringArray) -> pa.ListArray:
        """Run a Viterbi search vectorised across words, advancing one character per step."""
        data, _ = from_binary_array(words)
        word_lengths = pc.utf8_length(words).to_numpy()
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
        code_points = np.insert(
            code_points, lengths_to_offsets(word_lengths)[:-1], _WORD_START_SENTINEL
        )
        is_start = np.append(code_points == _WORD_START_SENTINEL, True)
        starts = np.flatnonzero(is_start)
        longest_ids = self._longest_pieces(code_points)

        best_scores = np.zeros(len(code_points))
        last_ids = np.full(len(code_points), self._unknown)
        pos = starts[:-1]
        while len(pos := pos[~is_start[pos + 1]] + 1):
            n_candidates = self._n_endings[longest_ids[pos]]
            piece_ids = self._endings[
                concat_ranges(self._first_ending[longest_ids[pos]], n_candidates)
            ]
            ends = np.repeat(pos, n_candidates)
            prev_pos = ends - self.lengths[piece_ids]
            path_scores = best_scores[prev_pos] + self._step_weights(
                last_ids[prev_pos], piece_ids
            )
            best_scores[pos] = np.maximum.reduceat(
                path_scores, lengths_to_offsets(n_candidates)[:-1]
            )
            best_indices = np.flatnonzero(path_scores == best_scores[ends])
            last_ids[pos] = piece_ids[
                best_indices[np.searchsorted(ends[best_indices], pos)]
            ]

        on_path = np.zeros(len(code_points), bool)
        pos = starts[1:] - 1
        while len(pos := pos[~is_start[pos]]):
            on_path[pos] = True
            pos = pos - self.lengths[last_ids[pos]]
        is_character = ~is_start[:-1]
        ids, n_ids = self._with_byte_fallback(
            last_ids[is_character], on_path[is_character], data
        )
        return to_list_array(
            ids, lengths_to_offsets(n_ids)[lengths_to_offsets(word_lengths)]
        )

    def _longest_pieces(self, code_points: np.ndarray) -> np.ndarray:
        """Find the longest piece ending at each character. All other matches are its suffixes."""
        longest_ids = np.full(len(code_points), self._unknown)
        ends = np.arange(len(code_points))
        nodes = np.full(len(code_points), -1)
        for depth in range(self.longest):
            nodes = self._edges.get_indexer(nodes << 21 | code_points[ends - depth])
            ends, nodes = ends[nodes >= 0], nodes[nodes >= 0]
            piece_ids = self._piece_at_node[nodes]
            longest_ids[ends[piece_ids >= 0]] = piece_ids[piece_ids >= 0]
        return longest_ids

    def _step_weights(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        if self._merge_rules is None:
            return self.scores[piece_ids]
        return np.where(self._merge_rules.keep_apart(prev_ids, piece_ids), 0.0, -np.inf)

    def _with_byte_fallback(
        self, piece_ids: np.ndarray, on_path: np.ndarray, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the path's ids with unknowns expanded to bytes, and the id count per character."""
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        n_bytes = np.diff(char_offsets, append=len(data))
        n_ids = on_path * np.where(piece_ids == self._unknown, n_bytes, 1)
        ids = piece_ids[owners(n_ids)]
        byte_ids = self._byte_ids[data[concat_ranges(char_offsets, n_ids)]]
        return np.where(ids == self._unknown, byte_ids, ids).astype(np.int32), n_ids


class _MergeRules:
    """Checks whether two adjacent pieces form a valid BPE encoding.

    Each piece's merge sequence is precomputed: the priority of each merge, and the first and last
    symbols before it. To check a pair, both sequences are replayed together. The pair is valid
    unless, at some step, a merge across the boundary takes priority over both pieces' next merges.
    """

    def __init__(self, ids: dict[str, int], scores: np.ndarray, max_piece_length: int):
        self._n_ids = n_ids = len(scores)
        priority = {piece: float(scores[i]) for piece, i in ids.items()}
        merges = {
            ids[piece[:split]] * n_ids + ids[piece[split:]]: priority[piece]
            for piece in ids
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._merges = pd.Index(list(merges), dtype=np.int64)
        self._merge_priority = np.array([*merges.values(), -np.inf])

        self._next_priority = np.full((n_ids, max_piece_length), -np.inf, np.float32)
        self._head = np.repeat(np.arange(n_ids)[:, None], max_piece_length, axis=1)
        self._tail = self._head.copy()
        self._is_reachable = np.ones(n_ids, bool)
        for piece, i in ids.items():
            symbols = list(piece)
            for step in range(len(piece) - 1):
                pair_priorities = [
                    priority.get(a + b, -np.inf) for a, b in itertools.pairwise(symbols)
                ]
                if (
                    max_priority := max(pair_priorities)
                ) == -np.inf or not ids.keys() >= set(symbols):
                    self._is_reachable[i] = False
                    break
                self._next_priority[i, step] = max_priority
                self._head[i, step], self._tail[i, step] = (
                    ids[symbols[0]],
                    ids[symbols[-1]],
                )
                pos = pair_priorities.index(max_priority)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        self._memo = np.full(_MEMO_SLOTS, -1)

    def keep_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair's concatenated text encodes to the same two ids."""
        pair_keys = left * self._n_ids + right
        slots = pair_keys % _MEMO_SLOTS
        entries = self._memo[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            entries[misses] = pair_keys[misses] << 1 | self._replay(
                left[misses], right[misses]
            )
            self._memo[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_valid = self._is_reachable[right]
        active = np.arange(len(left))
        i, j = np.zeros_like(left), np.zeros_like(right)
        while len(active):
            left_priority = self._next_priority[left, i]
            right_priority = self._next_priority[right, j]
            boundary_keys = self._tail[left, i] * self._n_ids + self._head[right, j]
            boundary_priority = self._merge_priority[
                self._merges.get_indexer(boundary_keys)
            ]
            # Priority ties go to the leftmost merge.
            merges_across = (boundary_priority > left_priority) & (
                boundary_priority >= right_priority
            )
            is_valid[active[merges_across]] = False
            i, j = i + (left_priority >= right_priority), j + (
                left_priority < right_priority
            )
            is_active = ~merges_across & (
                np.maximum(left_priority, right_priority) > -np.inf
            )
            active, left, right, i, j = (
                values[is_active] for values in (active, left, right, i, j)
            )
        return is_valid


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        return bool(processor.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False

"""A SentencePiece model compiled to a weighted finite-state transducer from characters to piece ids.

The transducer composes three stages. The *normaliser* applies the model's character map, adds the dummy
prefix and escapes or collapses spaces. The *lexicon* is a trie that returns to its root whenever it
emits a piece, with a byte-fallback arc for out-of-vocabulary characters. The *grammar* assigns each
piece a weight given the previous piece.

For a unigram model that weight is the piece's negated score. A sequence is a valid BPE encoding if and
only if every adjacent pair is (Berglund et al., 2024), so valid pairs have weight zero and all others
infinity. User-defined pieces never merge in BPE, so every path takes their arcs.
"""

from __future__ import annotations

from math import inf

from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2

from holdfast.llm.character_map import CharacterMap, longest_match_pattern
from holdfast.llm.pretokens import BoundedCache
from holdfast.runtime import register_module_by_value

register_module_by_value(__name__)

SPACE_MARKER = "▁"

_START, _INSIDE, _AFTER_SPACE = range(3)
_NO_PIECE = -1
_UNKNOWN_PENALTY = 10.0


class PieceTransducer:
    """Weighted transducer that encodes text as piece ids. Build it with :func:`compile_model`.

    Attributes:
        character_map: optional mapping applied to the full text before pre-tokenization.
        normaliser: transition table giving ``(next_state, output)`` for ``[state][is_space]``.
        pieces: mapping from text to id for normal pieces.
        user_pieces: mapping from text to id for user-defined pieces.
        costs: negated scores indexed by piece id; these are the merge ranks in a BPE model.
        byte_ids: ids of the 256 byte pieces, or empty if unknown characters map to ``unknown_id``.
        surfaces: decoded bytes indexed by piece id.
    """

    def __init__(
        self,
        character_map: CharacterMap | None,
        normaliser: list[list[tuple[int, str]]],
        pieces: dict[str, int],
        user_pieces: dict[str, int],
        costs: list[float],
        byte_ids: list[int],
        unknown_id: int,
        surfaces: list[bytes],
        is_bpe: bool,
    ):
        self.normaliser = normaliser
        self.pieces = pieces
        self.costs = costs
        self.byte_ids = byte_ids
        self.unknown_id = unknown_id
        self.surfaces = surfaces
        self.character_map = character_map
        self.user_pieces = user_pieces
        self._user_piece = longest_match_pattern(user_pieces)
        self.adds_prefix = bool(normaliser[_START][False][1])
        self._squeezes = len(normaliser) > _AFTER_SPACE
        self._fallback_cost = (
            max(costs[piece_id] for piece_id in pieces.values()) + _UNKNOWN_PENALTY
        )
        self._texts = (
            {piece_id: text for text, piece_id in pieces.items()} if is_bpe else {}
        )
        self._merges, self._pair_weights = BoundedCache(
            self._merge_steps
        ), BoundedCache(self._pair_weight)

        # Each trie state maps characters to child states, and the empty string to the piece id it can emit.
        self._root: dict = {}
        for text, piece_id in pieces.items():
            state = self._root
            for character in text:
                state = state.setdefault(character, {})
            state[""] = piece_id

    def _rank(self, text: str) -> float:
        return self.costs[self.pieces[text]] if text in self.pieces else inf

    def _merge_steps(self, text: str) -> list[tuple[float, str, str]]:
        """Return (next merge rank, first symbol, last symbol) per BPE step, or an empty list if the piece is unreachable."""
        symbols, steps = list(text), []
        while True:
            ranks = [*map(self._rank, map(str.__add__, symbols, symbols[1:])), inf]
            merge_idx = ranks.index(min(ranks))
            steps.append((ranks[merge_idx], symbols[0], symbols[-1]))
            if ranks[merge_idx] == inf:
                return steps if len(symbols) == 1 else []
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]

    def _pair_weight(self, pair: tuple[int, int]) -> float:
        prev_id, piece_id = pair
        if not self._texts:
            return self.costs[piece_id]
        right_steps = self._merges[self._texts[piece_id]]
        if not right_steps or prev_id == _NO_PIECE:
            return 0.0 if right_steps else inf
        left_steps = self._merges[self._texts[prev_id]]
        i = 0
        j = 0
        while True:
            # The lowest rank merges first; ties go to the leftmost pair.
            (left_rank, _, last), (right_rank, first, _) = left_steps[i], right_steps[j]
            boundary_rank = self._rank(last + first)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return inf
            if left_rank == right_rank == inf:
                return 0.0
            i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)

    def _normalise(self, text: str, state: int) -> str:
        outputs = []
        for i, part in enumerate(text.split(" ")):
            if i:
                state, output = self.normaliser[state][True]
                outputs.append(output)
            if part:
                state, output = self.normaliser[state][False]
                outputs.append(output + part)
        return "".join(outputs)

    def shortest_path(self, pretoken: str, opens_text: bool = False) -> list[int]:
        """Compose a pre-token with the transducer and return the piece ids on the shortest path in the (min, +) semiring.

        The character map must already have been applied to the pre-token.
        """
        text = self._normalise(pretoken, _START if opens_text else _INSIDE)
        if not self.user_pieces:
            return self._cheapest_pieces(text)
        first, *parts = self._user_piece.split(text)
        path = self._cheapest_pieces(first)
        for user_piece, segment in zip(parts[::2], parts[1::2]):
            path += [self.user_pieces[user_piece], *self._cheapest_pieces(segment)]
        return path

    def erased_path(self) -> list[int]:
        """Return the piece ids for text that the character map removes entirely: at most the dummy prefix."""
        return [] if self._squeezes or not self.adds_prefix else self.shortest_path(" ")

    def _cheapest_pieces(self, text: str) -> list[int]:
        """Find the minimum-cost segmentation of normalised text with a Viterbi search over the lexicon.

        One state per position is enough: unigram weights ignore the previous piece, and under BPE only one
        path to each position has finite cost.
        """
        length = len(text)
        root = self._root
        weights = self._pair_weights
        distance = [0.0] + [inf] * length
        backpointers = [0] * (length + 1)
        emitted = [_NO_PIECE] * (length + 1)
        for start in range(length):
            start_cost, prev_id, end, state = (
                distance[start],
                emitted[start],
                start + 1,
                root.get(text[start]),
            )
            if (
                state is None or "" not in state
            ) and start_cost + self._fallback_cost < distance[end]:
                distance[end], backpointers[end], emitted[end] = (
                    start_cost + self._fallback_cost,
                    start,
                    _NO_PIECE,
                )
            while state is not None:
                # Weights are non-negative, so skip the lookup if reaching the arc's end already costs no more than its start.
                if start_cost < distance[end] and "" in state:
                    path_cost = start_cost + weights[prev_id, state[""]]
                    if path_cost < distance[end]:
                        distance[end], backpointers[end], emitted[end] = (
                            path_cost,
                            start,
                            state[""],
                        )
                state = state.get(text[end]) if end < length else None
                end += 1

        reversed_ids, end = [], length
        while end:
            if emitted[end] != _NO_PIECE:
                reversed_ids.append(emitted[end])
            elif self.byte_ids:
                reversed_ids += [
                    self.byte_ids[byte] for byte in reversed(text[end - 1].encode())
                ]
            elif reversed_ids[-1:] != [self.unknown_id]:
                reversed_ids.append(self.unknown_id)
            end = backpointers[end]
        return reversed_ids[::-1]


def _compile_normaliser(
    prefix: str, collapse_spaces: bool
) -> list[list[tuple[int, str]]]:
    """Build the ``[non-space arc, space arc]`` pair per state. A non-space character is emitted after its arc's output."""
    if collapse_spaces:
        deferred_space = (_AFTER_SPACE, "")
        return [
            [(_INSIDE, prefix), (_START, "")],
            [(_INSIDE, ""), deferred_space],
            [(_INSIDE, SPACE_MARKER), deferred_space],
        ]
    return [
        [(_INSIDE, prefix), (_INSIDE, prefix + SPACE_MARKER)],
        [(_INSIDE, ""), (_INSIDE, SPACE_MARKER)],
    ]


def compile_model(serialized: bytes) -> PieceTransducer:
    """Compile the contents of a ``.model`` file. Raises ``ValueError`` for features that would be encoded incorrectly."""
    model = sentencepiece_model_pb2.ModelProto.FromString(serialized)
    piece_types = model.SentencePiece
    trainer_spec = model.trainer_spec
    normaliser_spec = model.normalizer_spec
    ids_by_type: dict[int, dict[str, int]] = {
        piece_type: {} for piece_type in piece_types.Type.values()
    }
    for piece_id, piece in enumerate(model.pieces):
        ids_by_type[piece.type][piece.piece] = piece_id

    pieces = ids_by_type[piece_types.NORMAL]
    user_pieces = ids_by_type[piece_types.USER_DEFINED]
    unsupported = {
        "word and character models": trainer_spec.model_type
        not in (trainer_spec.UNIGRAM, trainer_spec.BPE),
        "unescaped spaces": not normaliser_spec.escape_whitespaces,
        "markers at the end of words": trainer_spec.treat_whitespace_as_suffix,
        "character maps for decoding": model.denormalizer_spec.precompiled_charsmap,
        "unused pieces": ids_by_type[piece_types.UNUSED],
        "user-defined pieces in unigram models": trainer_spec.model_type
        == trainer_spec.UNIGRAM
        and user_pieces,
        "positive unigram scores": trainer_spec.model_type == trainer_spec.UNIGRAM
        and any(p.score > 0 for p in model.pieces),
        "pieces that span words": any(
            SPACE_MARKER in text.lstrip(SPACE_MARKER) for text in pieces | user_pieces
        ),
    }
    if detected := [feature for feature, used in unsupported.items() if used]:
        raise ValueError(f"not supported: {', '.join(detected)}")

    def decode_piece(piece_type: int, text: str) -> bytes:
        if piece_type == piece_types.BYTE:
            return bytes.fromhex(text[3:5])
        if piece_type in (piece_types.NORMAL, piece_types.USER_DEFINED):
            return text.replace(SPACE_MARKER, " ").encode()
        return (
            trainer_spec.unk_surface.encode()
            if piece_type == piece_types.UNKNOWN
            else b""
        )

    rules = normaliser_spec.precompiled_charsmap and dict(
        SentencePieceNormalizer(model_proto=serialized).decompile()
    )
    return PieceTransducer(
        character_map=CharacterMap(rules, user_pieces) if rules else None,
        normaliser=_compile_normaliser(
            SPACE_MARKER * normaliser_spec.add_dummy_prefix,
            normaliser_spec.remove_extra_whitespaces,
        ),
        pieces=pieces,
        user_pieces=user_pieces,
        costs=[-piece.score for piece in model.pieces],
        byte_ids=[
            ids_by_type[piece_types.BYTE][f"<0x{byte:02X}>"]
            for byte in range(256 * trainer_spec.byte_fallback)
        ],
        unknown_id=min(ids_by_type[piece_types.UNKNOWN].values()),
        surfaces=[decode_piece(piece.type, piece.piece) for piece in model.pieces],
        is_bpe=trainer_spec.model_type == trainer_spec.BPE,
    )

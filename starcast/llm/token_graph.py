"""Token graphs with hashed features, used as input to the skip-chain CRF."""

from dataclasses import dataclass, replace

import numpy as np

from starcast.llm.texts import code_points, map_characters

FEATURE_BITS = 17
HASH_BASE = 0x01000193
MULTIPLIER = np.uint32(0x9E3779B1)
LOWER, UPPER, DIGIT = 1, 2, 4
# Punctuation that is part of a token when followed by a letter or digit, mapped to its token shape flag.
JOINER_FLAGS = {"@": 8, ".": 16, "-": 32, "+": 64, "_": 128, "%": 128}
MAX_LENGTH_FEATURE = 24
# Row indices into `TokenGraph.neighbours`. `direction ^ 1` gives the opposite direction.
NEXT, PREVIOUS, LATER_MENTION, EARLIER_MENTION = range(4)


def _character_class(character: str) -> int:
    if character.isalnum():
        return DIGIT if character.isdigit() else UPPER if character.isupper() else LOWER
    return JOINER_FLAGS.get(character, 0)


def _normalize_character(character: str) -> int:
    """Normalize a character so that tokens differing only in case or joining punctuation compare equal."""
    return ord("-" if character in JOINER_FLAGS else character.lower()[0])


def _hash_tokens(codes: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Compute each token's polynomial hash by summing position-weighted terms, then dividing out its start offset."""
    powers = np.cumprod(np.full(len(codes), HASH_BASE, np.uint32), dtype=np.uint32)
    sums = np.add.reduceat(codes * powers, boundaries, dtype=np.uint32)[::2]
    return (
        sums
        * powers[::-1][boundaries[::2]]
        * np.uint32(pow(HASH_BASE, -len(codes), 1 << 32))
    )


def _hash_feature(template_id: int, *parts: np.ndarray) -> np.ndarray:
    hashes = np.uint32(template_id)
    for part in parts:
        hashes = (hashes << 13 ^ hashes >> 11 ^ part) * MULTIPLIER
    return (hashes >> 32 - FEATURE_BITS).astype(np.intp)


@dataclass(frozen=True)
class TokenGraph:
    """Tokens of a batch of texts, each with a ``text`` index, ``start`` and ``end`` offsets, and ``features``.

    ``neighbours`` has one row per direction and uses the token count as the sentinel for no neighbour. Chain edges
    connect adjacent tokens. Skip edges connect consecutive mentions of a ``term`` (a normalized token within one
    text) at any distance, so a token has at most four edges however often it repeats. Mentions that are not purely
    lowercase letters are linked at construction, and ``linking`` adds the others.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    term: np.ndarray
    features: list[np.ndarray]
    neighbours: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> "TokenGraph":
        codes, offsets = code_points(texts)
        char_classes = map_characters(codes, _character_class, np.uint8)
        in_token = char_classes & (LOWER | UPPER | DIGIT) != 0
        in_token[:-1] |= (char_classes[:-1] != 0) & in_token[1:]
        boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
        start, end = boundaries[::2], boundaries[1::2]
        text_index = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(start, offsets))
        )

        word_hash = _hash_tokens(
            map_characters(codes, _normalize_character, np.uint32), boundaries
        )
        shape = np.bitwise_or.reduceat(char_classes, boundaries)[::2].astype(np.uint32)
        length = np.minimum(end - start, MAX_LENGTH_FEATURE).astype(np.uint32)
        shape_and_length = shape << 8 | length
        term = np.unique(text_index << 32 | word_hash, return_inverse=True)[1]
        neighbours = np.full((4, len(text_index)), len(text_index))
        left = np.flatnonzero(text_index[1:] == text_index[:-1])
        neighbours[NEXT, left], neighbours[PREVIOUS, left + 1] = left + 1, left

        def get_neighbour_values(values: np.ndarray, direction: int) -> np.ndarray:
            return np.append(values, np.uint32(0)).take(neighbours[direction])

        prev_word_hash = get_neighbour_values(word_hash, PREVIOUS)
        templates = [
            (word_hash,),
            (shape,),
            (shape_and_length,),
            (shape | DIGIT, length),
            (prev_word_hash, shape),
            (get_neighbour_values(prev_word_hash, PREVIOUS), prev_word_hash),
            (get_neighbour_values(shape_and_length, PREVIOUS), shape_and_length),
            (get_neighbour_values(shape_and_length, NEXT), shape_and_length),
            (codes[start - 1], codes[end], shape),
        ]
        features = [
            _hash_feature(template_id, *parts)
            for template_id, parts in enumerate(templates, 1)
        ]
        chain_graph = cls(
            text_index,
            start - offsets[text_index] - 1,
            end - offsets[text_index] - 1,
            term,
            features,
            neighbours,
        )
        return chain_graph._joining(shape != LOWER)

    def edges(self, direction: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the source and destination token indices of all edges in ``direction``."""
        tokens = np.flatnonzero(self.neighbours[direction] < len(self.text))
        return tokens, self.neighbours[direction, tokens]

    def linking(self, token_mask: np.ndarray) -> "TokenGraph":
        """Return a graph with skip edges for the selected tokens' terms, or ``self`` if they are already linked."""
        term_mask = np.zeros(len(self.term), bool)
        term_mask[self.term[token_mask]] = True
        return self._joining(term_mask[self.term])

    def _joining(self, token_mask: np.ndarray) -> "TokenGraph":
        mentions = np.flatnonzero(token_mask)
        mentions = mentions[np.argsort(self.term[mentions], kind="stable")]
        earlier, later = mentions[:-1], mentions[1:]
        same_term = self.term[earlier] == self.term[later]
        if np.array_equal(
            self.neighbours[LATER_MENTION, earlier[same_term]], later[same_term]
        ):
            return self
        neighbours = self.neighbours.copy()
        neighbours[LATER_MENTION, earlier[same_term]] = later[same_term]
        neighbours[EARLIER_MENTION, later[same_term]] = earlier[same_term]
        return replace(self, neighbours=neighbours)

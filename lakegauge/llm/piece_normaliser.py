"""SentencePiece text normalisation: the model's character map (such as NFKC) and whitespace handling."""

import re
import struct
from collections import defaultdict
from collections.abc import Iterable

from lakegauge.llm.piece_model import SPACE_MARK, PieceModel

# Bit layout of a double-array trie unit: a mask for the label byte and the value marker, then two flags.
_LABEL_MASK = 0x800000FF
_HAS_VALUE, _WIDE_OFFSET = 1 << 8, 1 << 9


class Normaliser:
    """Normalises text with the model's longest matching rule at each position, preserving user-defined pieces."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._rules = parse_replacement_rules(model.character_map)
        self._longest = max(map(len, self._rules), default=0)
        single_char = _character_class(
            source for source in self._rules if len(source) == 1
        )
        second_char = _character_class(
            source[1] for source in self._rules if len(source) > 1
        )
        self._candidates = re.compile(
            f"({longest_match_pattern(model.user_defined)})|{single_char}|.(?={second_char})",
            re.DOTALL,
        )

    def __call__(self, text: str) -> str:
        if not text:
            return text
        if self._rules:
            text = self._mapped(text)
        dummy_prefix = " " if self._model.adds_leading_space else ""
        if self._model.removes_extra_spaces:
            return (
                (dummy_prefix + " ".join(filter(None, text.split(" "))))
                .replace(SPACE_MARK, " ")
                .rstrip(" ")
            )
        return dummy_prefix + text.replace(SPACE_MARK, " ")

    def _mapped(self, text: str) -> str:
        parts, position = [], 0
        while match := self._candidates.search(text, position):
            start, symbol = match.start(), match[1]
            sources = (
                text[start : start + length] for length in range(self._longest, 0, -1)
            )
            source = symbol or next(
                filter(self._rules.__contains__, sources), text[start]
            )
            parts += text[position:start], symbol or self._rules.get(source, source)
            position = start + len(source)
        return "".join(parts) + text[position:]


def longest_match_pattern(literals: Iterable[str]) -> str:
    """Build a regex that matches any of ``literals``, longest first. It never matches if ``literals`` is empty."""
    return "|".join(map(re.escape, sorted(literals, key=len, reverse=True))) or "(?!)"


def parse_replacement_rules(character_map: bytes) -> dict[str, str]:
    """Parse a character map (trie size, trie, null-terminated replacements) into a source-to-replacement dict."""
    if not character_map:
        return {}
    (size,) = struct.unpack_from("<I", character_map)
    units = struct.unpack_from(f"<{size // 4}I", character_map, 4)
    replacements = character_map[4 + size :]

    def get_child_base(index: int) -> int:
        return index ^ (units[index] >> 10 << (8 if units[index] & _WIDE_OFFSET else 0))

    edges = defaultdict(list)
    for index, unit in enumerate(units):
        if 0 < (byte := unit & _LABEL_MASK) < 256:
            edges[index ^ byte].append(
                (bytes([byte]), get_child_base(index), unit & _HAS_VALUE)
            )

    rules, stack = {}, [(b"", get_child_base(0))]
    while stack:
        path, node = stack.pop()
        for byte, child, has_value in edges.get(node, ()):
            stack.append((path + byte, child))
            if has_value:
                start = units[child] % 2**31
                rules[(path + byte).decode()] = replacements[
                    start : replacements.index(0, start)
                ].decode()
    return rules


def _character_class(characters: Iterable[str]) -> str:
    """Build a regex class of ``characters`` plus all non-BMP characters, which ``re`` would otherwise scan linearly."""
    bmp_characters = "".join(
        sorted({character for character in characters if ord(character) < 2**16})
    )
    return f"[{re.escape(bmp_characters)}\U00010000-\U0010ffff]"

"""Character normalisation rules embedded in a SentencePiece model file, such as its NFKC variant.

The ``tokenizers`` library also reads this format, but applies the shortest matching rule where SentencePiece
applies the longest. It therefore drops some combining accents and leaves Hangul and kana uncomposed.
"""

import re
import struct
from collections import defaultdict
from collections.abc import Iterator, Sequence

# Bit fields of a unit in the public double-array trie format. A unit holds either a value or a labelled edge.
_IS_VALUE = 1 << 31
_LABEL = 0xFF
_ENDS_RULE = 1 << 8
_WIDE_OFFSET = 1 << 9
_OFFSET_SHIFT = 10
_NEVER_MATCH_PATTERN = "(?!)"


class CharacterMap:
    """Normalises text left to right using the longest matching rule. ``protected`` strings are left unchanged."""

    def __init__(self, compiled: bytes, protected: Sequence[str] = ()):
        protected_pattern = "|".join(
            map(re.escape, sorted(protected, key=len, reverse=True))
        )
        self._protected = re.compile(
            f"({protected_pattern})" if protected else _NEVER_MATCH_PATTERN
        )
        self._rules = dict(_read_rules(compiled))
        self._longest = max(map(len, self._rules), default=1)
        self._single = {
            ord(source): target
            for source, target in self._rules.items()
            if len(source) == 1
        }
        suffix_chars = "".join(
            {character for source in self._rules for character in source[1:]}
        )
        self._cluster = re.compile(
            (
                f"(.[{re.escape(suffix_chars)}]+)"
                if suffix_chars
                else _NEVER_MATCH_PATTERN
            ),
            re.DOTALL,
        )

    def apply(self, text: str) -> str:
        parts = self._protected.split(text)
        parts[::2] = [self._replace(part) for part in parts[::2]]
        return "".join(parts)

    def _replace(self, text: str) -> str:
        """Apply the rules, running the longest-match scan only where a multi-character rule could match."""
        parts = self._cluster.split(text)
        parts[::2] = [segment.translate(self._single) for segment in parts[::2]]
        parts[1::2] = ["".join(self._replacements(cluster)) for cluster in parts[1::2]]
        return "".join(parts)

    def _replacements(self, cluster: str) -> Iterator[str]:
        pos = 0
        while pos < len(cluster):
            source = cluster[pos : pos + self._longest]
            while len(source) > 1 and source not in self._rules:
                source = source[:-1]
            yield self._rules.get(source, source)
            pos += len(source)


def _read_rules(compiled: bytes) -> Iterator[tuple[str, str]]:
    """Yield the ``(source, target)`` rules of a compiled character map.

    The binary layout is the trie size, the trie, and the null-terminated targets that its values point to.
    """
    (trie_size,) = struct.unpack_from("<I", compiled)
    units = struct.unpack_from(f"<{trie_size // 4}I", compiled, 4)
    targets = compiled[4 + trie_size :]

    def get_child_node(index: int) -> int:
        return index ^ (
            units[index] >> _OFFSET_SHIFT << (8 if units[index] & _WIDE_OFFSET else 0)
        )

    edges = defaultdict(list)
    for index, unit in enumerate(units):
        if not unit & _IS_VALUE and (label := unit & _LABEL):
            edges[index ^ label].append(
                (bytes([label]), get_child_node(index), unit & _ENDS_RULE)
            )

    stack = [(b"", get_child_node(0))]
    while stack:
        prefix, node = stack.pop()
        for label, child, ends_rule in edges.get(node, ()):
            stack.append((prefix + label, child))
            if ends_rule:
                start = units[child] & ~_IS_VALUE
                yield (prefix + label).decode(), targets[
                    start : targets.index(0, start)
                ].decode()

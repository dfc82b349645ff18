"""Parse a SentencePiece model file and convert it to an equivalent ``tokenizers`` tokenizer."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"

# Protobuf field numbers and enum values from the public SentencePiece model format.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
UNIGRAM, BPE = 1, 2
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
# Score per byte after the first for user-defined pieces in a unigram model. Overrides the score in the model file.
_USER_DEFINED_BONUS = 0.1


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and encoding settings of a SentencePiece model. A piece's id is its index in ``pieces``."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int
    byte_fallback: bool
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse the model protobuf. Raise ``ValueError`` for options that ``tokenizers`` cannot reproduce."""
        fields = list(_iter_proto_fields(content))
        pieces = [
            dict(_iter_proto_fields(value))
            for number, value in fields
            if number == _PIECES
        ]
        trainer_spec, normaliser_spec = (
            dict(_iter_proto_fields(dict(fields).get(number, b"")))
            for number in (_TRAINER, _NORMALISER)
        )
        model = cls(
            pieces=[piece[_TEXT].decode() for piece in pieces],
            scores=[
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
            ],
            kinds=[piece.get(_KIND, NORMAL) for piece in pieces],
            algorithm=trainer_spec.get(_ALGORITHM, UNIGRAM),
            byte_fallback=bool(trainer_spec.get(_BYTE_FALLBACK, False)),
            character_map=normaliser_spec.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normaliser_spec.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normaliser_spec.get(_SQUEEZE_SPACES, True)),
        )
        if model.algorithm not in (UNIGRAM, BPE) or UNKNOWN not in model.kinds:
            raise ValueError(
                "only unigram and BPE models with an unknown piece are supported"
            )
        if trainer_spec.get(_MARKER_AS_SUFFIX) or not normaliser_spec.get(
            _ESCAPE_SPACES, True
        ):
            raise ValueError(
                "only models that put the space marker before a word are supported"
            )
        return model

    @property
    def user_defined(self) -> list[str]:
        """User-defined pieces, such as markup tags, which are never normalised or merged with adjacent pieces."""
        return [
            piece
            for piece, kind in zip(self.pieces, self.kinds, strict=True)
            if kind == USER_DEFINED
        ]

    @property
    def encodes_by_word(self) -> bool:
        """Whether words can be encoded independently: encoding is lossless and no piece crosses a word boundary."""
        is_lossless = (
            self.byte_fallback and not self.character_map and not self.squeeze_spaces
        )
        respects_word_boundaries = SPACE_MARKER in self.pieces and not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self.pieces
        )
        return (
            is_lossless
            and self.dummy_prefix
            and respects_word_boundaries
            and not self.user_defined
        )

    def byte_lengths(self) -> list[int]:
        """Return the decoded length of each piece in bytes."""
        lengths = (
            len(piece.replace(SPACE_MARKER, " ").encode()) for piece in self.pieces
        )
        return [
            1 if kind == BYTE else length
            for kind, length in zip(self.kinds, lengths, strict=True)
        ]

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that matches SentencePiece's ids, provided ``character_map`` is applied to texts first."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        normalizer_steps = []
        decoder_steps = [
            decoders.ByteFallback(),
            decoders.Fuse(),
            decoders.Metaspace(SPACE_MARKER, "never"),
        ]
        if self.squeeze_spaces:
            normalizer_steps.append(
                normalizers.Replace(Regex(r"\A +| +\z|(?<= ) +"), "")
            )
        if self.dummy_prefix:
            normalizer_steps.append(normalizers.Prepend(SPACE_MARKER))
            decoder_steps.append(decoders.Strip(" ", 1, 0))
        pre_tokenizer_steps = [
            pre_tokenizers.Metaspace(SPACE_MARKER, "never", split=False)
        ]
        if self.algorithm == UNIGRAM and self.byte_fallback:
            # Split literal text such as "<0x41>" so that it is not mistaken for a byte fallback piece.
            pre_tokenizer_steps.append(
                pre_tokenizers.Split(
                    Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
                )
            )
        tokenizer.normalizer = normalizers.Sequence(normalizer_steps)
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(pre_tokenizer_steps)
        tokenizer.decoder = decoders.Sequence(decoder_steps)
        return tokenizer

    def _unigram(self) -> models.Unigram:
        """Build the unigram model.

        Reserved pieces get a leading space so they never match input text, where the marker replaces all spaces.
        """
        min_score = min(
            (
                score
                for score, kind in zip(self.scores, self.kinds, strict=True)
                if kind == NORMAL
            ),
            default=0,
        )
        vocabulary = [
            (
                piece if kind in (NORMAL, USER_DEFINED, BYTE) else f" {piece}",
                {
                    NORMAL: score,
                    USER_DEFINED: _USER_DEFINED_BONUS * (len(piece.encode()) - 1),
                }.get(kind, min_score),
            )
            for piece, score, kind in zip(
                self.pieces, self.scores, self.kinds, strict=True
            )
        ]
        return models.Unigram(vocabulary, self.kinds.index(UNKNOWN), self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build the BPE model, deriving the merges because the model file does not store them.

        Any two pieces that concatenate to a third can merge, in descending order of the merged piece's score.
        """
        ids = {piece: token_id for token_id, piece in enumerate(self.pieces)}
        normal_pieces = {
            piece
            for piece, kind in zip(self.pieces, self.kinds, strict=True)
            if kind == NORMAL
        }
        merges = [
            (piece[:split_pos], piece[split_pos:])
            for piece in sorted(
                normal_pieces, key=lambda piece: (-self.scores[ids[piece]], ids[piece])
            )
            for split_pos in range(1, len(piece))
            if piece[:split_pos] in normal_pieces and piece[split_pos:] in normal_pieces
        ]
        unk_token = self.pieces[self.kinds.index(UNKNOWN)]
        return models.BPE(
            ids,
            merges,
            unk_token=unk_token,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        match tag & 7:
            case 0:
                value, pos = _read_varint(message, pos)
            case 1:
                value, pos = message[pos : pos + 8], pos + 8
            case 2:
                size, pos = _read_varint(message, pos)
                value, pos = message[pos : pos + size], pos + size
            case 5:
                value, pos = message[pos : pos + 4], pos + 4
            case _:
                raise ValueError("not a SentencePiece model")
        yield tag >> 3, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[pos : pos + 10]):
        value |= (byte & 0x7F) << (7 * index)
        if byte < 0x80:
            return value, pos + index + 1
    raise ValueError("not a SentencePiece model")

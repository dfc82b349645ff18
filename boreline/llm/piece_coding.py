"""SentencePiece encoding and decoding of whole texts, in multithreaded batches."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from boreline.llm.arrays import split_batches, flatten_lists, lengths_to_offsets
from boreline.llm.character_map import CharacterMap
from boreline.llm.columns import sanitize_text
from boreline.llm.memory import with_memory_release
from boreline.llm.piece_model import BPE, CONTROL, SPACE_MARKER, PieceModel

_MAX_BATCH_SIZE = 1 << 19
_BYTES_PER_VOCABULARY = 1 << 21
_WORDS_PER_LINE = 64


class BatchEncoder:
    """Encodes Arrow batches of texts. Where the model allows it, each distinct word of a batch is encoded once."""

    def __init__(self, model: PieceModel):
        self._tokenizer = model.tokenizer()
        self._by_word = model.encodes_by_word
        self._first_steps = (
            [CharacterMap(model.character_map, model.user_defined).apply]
            if model.character_map
            else []
        )
        if model.user_defined and model.algorithm == BPE:
            # Normalise up front, since `tokenizers` would normalise each segment between added tokens separately.
            self._first_steps += [
                self._tokenizer.normalizer.normalize_str,
                lambda text: text.replace(" ", SPACE_MARKER),
            ]
            self._tokenizer.normalizer = None
            self._tokenizer.add_tokens(model.user_defined)
        self.batch_bytes = _BYTES_PER_VOCABULARY if self._by_word else _MAX_BATCH_SIZE
        if self._by_word:
            self._tokenizer.normalizer, self._byte_lengths = None, np.array(
                model.byte_lengths()
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return self._encode_each(texts)
        words, word_offsets = _split_words_with_spaces(texts)
        dict_array = words.dictionary_encode()
        ids = self._encode_words(dict_array.dictionary).take(dict_array.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.flatten())

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self._tokenizer.decode_batch(ids, skip_special_tokens=False)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        inputs = texts.to_pylist()
        for preprocess in self._first_steps:
            inputs = list(map(preprocess, inputs))
        encodings = self._tokenizer.encode_batch_fast(inputs, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words as concatenated lines to amortise per-call overhead, then split the ids by byte offset."""
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        forced_breaks = 1 + np.flatnonzero(
            pc.ends_with(words, " ").to_numpy(zero_copy_only=False)
        )
        breaks = np.union1d(
            [*range(0, len(words), _WORDS_PER_LINE), len(words)], forced_breaks
        )
        chunks = split_batches(
            [pa.record_batch({"text": _resplit_strings(words, offsets[breaks])})],
            "text",
            _MAX_BATCH_SIZE,
        )
        ids = np.concatenate(
            [
                np.empty(0, np.int32),
                *(flatten_lists(self._encode_each(chunk[0]))[0] for chunk in chunks),
            ]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._byte_lengths[ids]), offsets), ids
        )


@dataclass(frozen=True)
class PieceCodec:
    """A SentencePiece codec holding the serialised model, which is shipped to executors, and the threads per task."""

    content: bytes
    threads: int = 2

    @classmethod
    def from_file(cls, path: str | os.PathLike, threads: int = 2) -> "PieceCodec":
        """Load and validate a model file. The file only needs to exist on the submitting machine."""
        content = Path(path).read_bytes()
        PieceModel.parse(content)
        return cls(content, threads)

    def encode(
        self, documents: DataFrame, round_trip: bool = False, parity: bool = False
    ) -> DataFrame:
        """Encode ``text``, returning ``doc_id``, ``token_ids`` and ``n_tokens``. Null or empty text has no tokens.

        Control piece names in the input are treated as plain text. Each enabled check adds a
        boolean column. ``round_trip`` indicates whether the ids decode to the original text, which fails if
        normalisation changes the text or it contains the space marker. ``parity`` indicates whether the
        reference SentencePiece encoder produces the same ids.
        """
        checks = [
            name
            for name, enabled in (("round_trip", round_trip), ("parity", parity))
            if enabled
        ]

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = self._encoder(PieceModel.parse(self.content))
            reference_encoder = (
                SentencePieceProcessor(model_proto=self.content) if parity else None
            )
            chunks = split_batches(batches, "text", encoder.batch_bytes)
            encoded = (
                batch.append_column("token_ids", encoder.encode(batch["text"]))
                for batch in chunks
            )
            for batch in split_batches(encoded, "text", _MAX_BATCH_SIZE):
                flat_ids, offsets = flatten_lists(batch["token_ids"])
                columns = {
                    "doc_id": batch["doc_id"],
                    "token_ids": batch["token_ids"],
                    "n_tokens": np.diff(offsets),
                }
                if checks:
                    texts = batch["text"].to_pylist()
                    ids = [row.tolist() for row in np.split(flat_ids, offsets[1:-1])]
                if round_trip:
                    columns["round_trip"] = _elementwise_equal(
                        encoder.decode(ids), texts
                    )
                if parity:
                    columns["parity"] = _elementwise_equal(
                        reference_encoder.encode(texts, num_threads=self.threads), ids
                    )
                yield pa.record_batch(columns)

        texts = documents.select("doc_id", sanitize_text().alias("text"))
        added_fields = [
            "token_ids array<int>",
            "n_tokens long",
            *(f"{name} boolean" for name in checks),
        ]
        return texts.mapInArrow(
            with_memory_release(encode_batches),
            ", ".join([texts.select("doc_id").schema.toDDL(), *added_fields]),
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

        Control ids, null ids and out-of-vocabulary ids are skipped. A null list decodes to an empty string.
        """

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = PieceModel.parse(self.content)
            encoder = self._encoder(model)
            decodable_ids = {
                token_id for token_id, kind in enumerate(model.kinds) if kind != CONTROL
            }
            for batch in split_batches(batches, "token_ids", _MAX_BATCH_SIZE):
                ids = [
                    [token_id for token_id in row or () if token_id in decodable_ids]
                    for row in batch["token_ids"].to_pylist()
                ]
                texts = pa.array(encoder.decode(ids), pa.string())
                yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

        input_df = encoded_df.select("doc_id", "token_ids")
        return input_df.mapInArrow(
            decode_batches, input_df.select("doc_id").schema.toDDL() + ", text string"
        )

    def _encoder(self, model: PieceModel) -> BatchEncoder:
        """Create an encoder. ``tokenizers`` sizes its thread pool from the environment, once per worker process."""
        os.environ.setdefault("RAYON_NUM_THREADS", str(self.threads))
        return BatchEncoder(model)


def _split_words_with_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words with their leading spaces, and each text's word offset. Non-empty texts get a prefix space."""
    unescaped = pc.replace_substring(texts.cast(pa.string()), SPACE_MARKER, " ")
    prefixed = pc.binary_join_element_wise(
        pc.if_else(pc.equal(unescaped, ""), "", " "), unescaped, ""
    )
    text_offsets = lengths_to_offsets(pc.binary_length(prefixed).to_numpy())
    is_space = np.frombuffer(prefixed.buffers()[2], np.uint8, text_offsets[-1]) == ord(
        " "
    )
    is_boundary = np.zeros(len(is_space) + 1, bool)
    is_boundary[1:-1], is_boundary[text_offsets] = is_space[1:] & ~is_space[:-1], True
    boundaries = np.flatnonzero(is_boundary)
    return _resplit_strings(prefixed, boundaries), np.searchsorted(
        boundaries, text_offsets
    )


def _resplit_strings(strings: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Return a string array over the same data buffer, split at the given byte offsets."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), strings.buffers()[2]
    )


def _elementwise_equal(actual: list, expected: list) -> pa.Array:
    return pa.array(
        [left == right for left, right in zip(actual, expected, strict=True)],
        pa.bool_(),
    )

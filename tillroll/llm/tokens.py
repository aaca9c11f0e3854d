"""Exact token counts and token ids, from a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file.

Tasks process batches of similar byte size. Texts are split into segments at boundaries that no token can span. This
limits tokenizer memory on very long texts, and since most segments repeat, only cache misses need to be encoded.
"""

import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillroll.llm.arrays import (
    MEBIBYTE,
    binary_array,
    split_batches_by_bytes,
    lengths_to_offsets,
    slices_by_weight,
    to_text_buffer,
)
from tillroll.llm.tasks import map_batches

BATCH_BYTES = 4 * MEBIBYTE

_REMEMBERED_BYTES = 64 * MEBIBYTE
_BYTES_PER_CALL = 8 * 1024
# Serialized protobuf for `normalizer_spec { add_dummy_prefix: false }`. Appending it to a model overrides that setting.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
# Sample text that places every character class next to a split point.
_PROBE = "It's a  test,\tof 12 345 cuts.\n\nA line \r\n  ends; é  à 漢字 x 's ' <b> e.g., so... z "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def count_tokens(
    docs: DataFrame, tokenizer: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, using the given tokenizer file.

    No special tokens are added, and texts are never truncated or padded. A null or empty text has zero tokens.
    Rows with a null or duplicate ``doc_id`` are counted like any other; empty input returns no rows.
    """
    encoder_factory = make_encoder_factory(docs.sparkSession, tokenizer)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = encoder_factory()
        for batch in split_batches_by_bytes(batches, batch_bytes):
            yield batch.drop_columns("text").append_column(
                "n_tokens", encoder.lengths(batch["text"])
            )

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    input_df = docs.select("doc_id", n_bytes.alias("n_bytes"), "text")
    return map_batches(
        input_df,
        count_batch_tokens,
        input_df.drop("text").schema.add("n_tokens", "long"),
    )


def make_encoder_factory(
    spark: SparkSession, tokenizer: str
) -> Callable[[], "Encoder"]:
    """Broadcast a tokenizer file and return a factory that tasks call to get its ``Encoder``."""
    suffix = Path(tokenizer).suffix
    if suffix not in (".json", ".model"):
        raise ValueError(
            f"Expected a tokenizer file ending in .json or .model, not {tokenizer}"
        )
    broadcast = spark.sparkContext.broadcast({"content": Path(tokenizer).read_bytes()})

    def get_encoder() -> Encoder:
        # A Python worker keeps its copy of the broadcast value during the job, so later tasks reuse the segment cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["content"], suffix)
        return broadcast.value["encoder"]

    return get_encoder


class Encoder:
    """Tokenizes Arrow text columns segment by segment, with a bounded cache of token ids per segment.

    Delimiters are first validated on probe texts that include the tokenizer's special tokens. If splitting changes
    the token ids, the encoder falls back to fewer delimiters, or to encoding whole texts.
    """

    def __init__(self, content: bytes, suffix: str) -> None:
        encode_texts, encode_segments, lead, delimiter_sets, special_tokens = (
            _load_hf_tokenizer if suffix == ".json" else _load_sentencepiece
        )(content)
        probes = [
            _PROBE,
            f" {_PROBE}",
            *[f"a {token} b{token}\n{token}  c" for token in special_tokens],
        ]
        expected_ids = list(chain.from_iterable(encode_texts(probes)))
        for delimiters in delimiter_sets:
            self._reset(encode_segments, lead, delimiters)
            if self.ids(pa.array(probes))[0].tolist() == expected_ids:
                return
        self._reset(encode_texts, "", b"")

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        cache_indices, text_offsets = self._parts(texts)
        return np.diff(
            lengths_to_offsets(self._ids.value_lengths().to_numpy()[cache_indices])[
                text_offsets
            ]
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        cache_indices, text_offsets = self._parts(texts)
        ids = self._ids.take(cache_indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets].astype(
            np.int64
        )

    def _reset(self, encode: Callable, lead: str, delimiters: bytes) -> None:
        self._encode, self._lead, self._cut_before = encode, lead, delimiters
        self._known, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _parts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Split texts into segments and return the segments' cache indices and each text's offset into them."""
        if self._known.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Frequent segments tend to be cached early, so evict the newer half.
            keep_count = len(self._known) // 2
            self._known, self._ids = self._known[:keep_count], self._ids[:keep_count]
        if self._lead:
            texts = pc.if_else(
                pc.equal(texts, ""),
                texts,
                pc.binary_replace_slice(texts, 0, 0, self._lead),
            )
        data, offsets = to_text_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[
            _find_safe_split_offsets(data, self._cut_before)
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = binary_array(data, boundaries).dictionary_encode()
        return self._places(segments.dictionary)[
            segments.indices.to_numpy()
        ], np.searchsorted(boundaries, offsets)

    def _places(self, segments: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct segments, encoding and caching any that are missing."""
        cache_indices = np.full(len(segments), -1, np.int32)
        matches = pc.index_in(self._known, segments)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        uncached = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(uncached))

        ids = [self._ids]
        for chunk in slices_by_weight(
            pc.binary_length(uncached).to_numpy(), _BYTES_PER_CALL
        ):
            strings = [
                segment.decode(errors="replace")
                for segment in uncached[chunk].to_numpy(zero_copy_only=False)
            ]
            ids.append(pa.array(self._encode(strings), self._ids.type))
        self._known, self._ids = pa.concat_arrays(
            [self._known, uncached]
        ), pa.concat_arrays(ids)
        return cache_indices


def _find_safe_split_offsets(data: np.ndarray, delimiters: bytes) -> np.ndarray:
    """Return safe delimiter offsets: whitespace after a visible character, or punctuation after an ASCII letter."""
    offsets = np.flatnonzero(
        np.frombuffer(
            data.tobytes().translate(bytes(b in delimiters for b in range(256))), bool
        )
    )
    offsets = offsets[offsets >= 3]
    prev1 = data[offsets - 1]
    prev2 = data[offsets - 2]
    prev3 = data[offsets - 3]
    # In UTF-8, all non-ASCII whitespace starts with byte C2, E1, E2 or E3.
    after_visible = np.where(
        prev1 < 0x80, prev1 > 0x20, (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    after_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    return offsets[np.where(data[offsets] <= 0x20, after_visible, after_letter)]


def _load_hf_tokenizer(
    content: bytes,
) -> tuple[Callable, Callable, str, list[bytes], list[str]]:
    """Return the text encoder, segment encoder, text prefix, candidate delimiter sets and special tokens."""
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return (
        encode,
        encode,
        "",
        [b" \n.,", b" "] if tokenizer.pre_tokenizer else [],
        special_tokens,
    )


def _load_sentencepiece(
    content: bytes,
) -> tuple[Callable, Callable, str, list[bytes], list[str]]:
    """Like ``_load_hf_tokenizer``. The model prepends a space to every input, but only a first segment may get one."""
    text_processor = SentencePieceProcessor(model_proto=content)
    segment_processor = SentencePieceProcessor(model_proto=content + _NO_DUMMY_PREFIX)
    return (
        lambda texts: text_processor.encode(texts, num_threads=1),
        lambda segments: segment_processor.encode(segments, num_threads=1),
        " ",
        [b" "],
        [],
    )

"""Vectorised word tokenization of text batches within a task, avoiding per-word Python overhead."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_BYTES = 4 << 20


def _build_byte_classes(delimiters: str, marks: str = "") -> bytes:
    return bytes(
        0 if chr(byte) in delimiters else 2 if chr(byte) in marks else 1
        for byte in range(256)
    )


# Tokenization modes. Each maps every byte to a class; a word is a maximal run of bytes of the same nonzero class.
SPLIT_ON_WHITESPACE = _build_byte_classes(string.whitespace)
DROP_PUNCTUATION = _build_byte_classes(
    "".join(chr(byte) for byte in range(128) if not chr(byte).isalnum())
)
ISOLATE_PUNCTUATION = _build_byte_classes(string.whitespace, marks=string.punctuation)


@dataclass(frozen=True)
class TokenizedBatch:
    """Dictionary-encoded words of a batch. Text ``i`` has the words ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    first_bytes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        totals = np.zeros(len(self.bounds) - 1, np.result_type(values, np.int64))
        has_words = self.counts > 0
        totals[has_words] = np.add.reduceat(
            values, self.bounds[:-1][has_words], dtype=totals.dtype
        )
        return totals


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. The inverse of :func:`to_utf8_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def split_words(
    texts: pa.Array, byte_classes: bytes = SPLIT_ON_WHITESPACE
) -> TokenizedBatch:
    """Tokenize texts into words."""
    data, offsets = to_utf8_bytes(texts)
    class_ids = np.frombuffer(data.tobytes().translate(byte_classes), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(class_ids[1:], class_ids[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = class_ids[boundaries[:-1]] != 0
    return index_words(
        from_utf8_bytes(data, boundaries).filter(is_word),
        boundaries[:-1][is_word],
        offsets,
    )


def index_words(
    words: pa.Array, word_starts: np.ndarray, offsets: np.ndarray
) -> TokenizedBatch:
    """Dictionary-encode words and assign them to texts by comparing ``word_starts`` with the texts' ``offsets``."""
    encoded = words.dictionary_encode()
    return TokenizedBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(word_starts, offsets),
        word_starts,
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text. Intended for vocabularies, since it makes one Python call per text."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, texts.cast(pa.large_binary()).to_numpy(False)),
        np.uint64,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def batch_by_bytes(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield the texts in order, in batches of at most ``batch_bytes``.

    Nulls become empty strings. A text that exceeds the limit gets its own batch.
    """
    texts = texts.fill_null("")
    _, offsets = to_utf8_bytes(texts)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + batch_bytes, "right")) - 1,
        )
        yield texts[start:end]
        start = end


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap ``batch_fn`` in an Arrow UDF. It takes batches from :func:`batch_by_bytes` and returns a value per text."""

    @F.arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([batch_fn(batch) for batch in batch_by_bytes(texts)])

    return apply_in_batches


def as_struct(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))

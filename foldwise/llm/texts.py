"""Helpers for document columns in Spark and for processing text as character and word arrays."""

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from foldwise.functions.batches import Batches, run_start_mask
from foldwise.llm.kernels import RollingHash, slice_by_size, sizes_to_offsets, hash64

# Tasks process about this much text at a time, which bounds memory use and is CPU cache friendly.
SLICE_BYTES = 2**18


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id`."""
    return docs.filter(col("doc_id").isNotNull())


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit("")).alias("text")


def select_ids_and_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping null ids and replacing null texts with empty strings."""
    return drop_null_ids(docs).select(col("doc_id").cast("long"), text_or_empty())


def text_slices(
    texts: pa.Array | pa.ChunkedArray, n_bytes: int = SLICE_BYTES
) -> list[slice]:
    """Split a string or binary column into slices of about `n_bytes`."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + 1, n_bytes)


def split_batches(
    batches: Batches, column: str = "text", n_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches so that each holds about `n_bytes` of `column`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch[column], n_bytes)
    )


def encode_texts(texts: pa.Array) -> list[bytes]:
    """Convert a string column to UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode a string column to Python strings. Invalid UTF-8 becomes the replacement character."""
    return [text.decode(errors="replace") for text in encode_texts(texts)]


def map_text(func: Callable[[pa.Array], pa.Array], data_type: str) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, one small slice at a time."""

    @arrow_udf(data_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts)]
        )

    return apply_to_slices(text_or_empty())


def folded(character: str) -> int:
    """Return the lower-case code point of a letter, mark or digit, or 0 for any other character."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


class Characters:
    """The concatenated code points of a batch of texts, with a line feed after each text."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.codes = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.bounds = sizes_to_offsets([len(text) + 1 for text in texts])

    def translated(self, func: Callable[[str], int]) -> np.ndarray:
        """Map each character through `func`, which is called once per distinct character."""
        code_points = [*range(128), *np.unique(self.codes[self.codes >= 128]).tolist()]
        lookup_table = np.zeros(code_points[-1] + 1, np.uint32)
        lookup_table[code_points] = [func(chr(code)) for code in code_points]
        return lookup_table.take(self.codes)


class Runs:
    """Maximal runs of characters with non-zero values, such as words or lines."""

    def __init__(self, characters: Characters, values: np.ndarray) -> None:
        boundaries = np.flatnonzero(np.diff(values != 0, prepend=False))
        self._starts = boundaries[::2]
        self._hashes = RollingHash(values)
        self.lengths = boundaries[1::2] - self._starts
        self.per_text = np.diff(np.searchsorted(self._starts, characters.bounds))
        self.text_no = np.repeat(np.arange(len(self.per_text)), self.per_text)
        self.offsets = self._starts - characters.bounds[self.text_no]

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each run's values."""
        return hash64(self._hashes.between(self._starts, self._starts + self.lengths))

    def prefix_hashes(self, length: int) -> np.ndarray:
        """Hash up to `length` leading values of each run. Results are independent of `hashes`."""
        ends = self._starts + np.minimum(self.lengths, length)
        return hash64(~self._hashes.between(self._starts, ends))


def extract_words(texts: Sequence[str]) -> Runs:
    """Extract words as case-insensitive runs of letters, marks and digits."""
    characters = Characters(texts)
    return Runs(characters, characters.translated(folded))


def count_items_per_text(
    text_no: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the distinct (text number, item) pairs, in sorted order. Items must fit in 40 bits."""
    pairs = np.sort(text_no << 40 | items.astype(np.int64))
    run_starts = np.flatnonzero(run_start_mask(pairs))
    return (
        pairs[run_starts] >> 40,
        pairs[run_starts] & (2**40 - 1),
        np.diff(run_starts, append=len(pairs)),
    )

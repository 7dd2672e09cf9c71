"""Words of many texts at a time, as one list of byte strings."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# No UTF-8 text holds these bytes, so they can stand between words.
TEXT_END, PIECE_END = b"\xfe", b"\xff"
CHUNK_BYTES = 8_000_000


def byte_table(spaces: bytes, piece_ends: bytes = b"") -> bytes:
    """A translation table: A-Z in lower case, separators as space or end of a piece."""
    table = bytearray(range(256))
    table[65:91] = table[97:123]
    for byte in spaces:
        table[byte] = 32
    for byte in piece_ends:
        table[byte] = PIECE_END[0]
    return bytes(table)


def split_texts(texts: Sequence[bytes | None], table: bytes) -> list[bytes]:
    """The words of all texts in turn; each text ends with ``TEXT_END``, each piece but its last with ``PIECE_END``.

    ``table`` has to turn every white space byte into a space or the end of a piece.
    """
    marked = b"".join((text or b"").translate(table) + b" \xfe " for text in texts)
    return marked.replace(PIECE_END, b" \xff ").split()


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``CHUNK_BYTES`` of ``text`` each, one row at least."""
    for batch in batches:
        if not len(batch):
            continue
        size = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.diff(np.cumsum(size, dtype=np.int64) // CHUNK_BYTES, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def text_bytes(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.binary()).to_pylist()

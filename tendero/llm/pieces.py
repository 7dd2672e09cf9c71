"""Encode and decode texts with a merge-type piece vocabulary.

Encoding starts from single characters and keeps an agenda of adjacent pairs
that form a piece, best score first and leftmost among equals. The top pair is
merged, its new neighbours join the agenda, and entries whose parts have
changed meanwhile are skipped. Characters without a piece become byte pieces.

Merges never cross certain borders (before a space mark, between letters and
signs), so a text is a chain of short units whose ids are worked out once and
remembered. Each Arrow batch sends the units it met for the first time through
the ``sentencepiece`` library as well; if the two ever differ, a warning names
the unit and the library's ids are used.

Defined results: a NULL text is encoded as the empty text; ids include the
begin and end marks; decoding gives the text back, with space marks as spaces.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import os
import re
import warnings
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm.frames import read
from tendero.session import ship_package

MODEL_NAME = "piece_bpe_32k.model"

SPACE = "▁"
UNITS = re.compile(rf"{SPACE}*(?:[^\W\d_]+|\d|(?:[^\w{SPACE}]|_)+)|{SPACE}+")
WORDS = re.compile(rf"{SPACE}*[^{SPACE}]+|{SPACE}+")

# Characters of text encoded between two comparisons with the library, and
# the most words or units, and characters in them, remembered after each.
CHUNK_CHARS = 1_000_000
REMEMBERED = 500_000
REMEMBERED_CHARS = 8_000_000

# Units up to this length keep their agenda in a list, longer ones in a heap.
SHORT = 64
NEVER = float("inf")


def _one_mark(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("one_mark_per_byte", _one_mark)


class Remembered(dict):
    """Ids by text, worked out when first asked for; ``new`` lists the latest."""

    def __init__(self, find: Callable[[str], bytes]):
        self.find = find
        self.new: list[str] = []
        self.chars = 0

    def __missing__(self, text: str) -> bytes:
        ids = self[text] = self.find(text)
        self.new.append(text)
        self.chars += len(text)
        return ids

    def trim(self) -> None:
        if len(self) > REMEMBERED or self.chars > REMEMBERED_CHARS:
            self.clear()
            self.chars = 0


class PieceCodec:
    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        self.cost: dict[str, float] = {}
        self.ids: dict[str, bytes] = {}
        self.byte_ids: list[bytes] = [b""] * 256
        self.surface: list[bytes] = []
        self.opens_with_space: set[int] = set()
        for i in range(lib.get_piece_size()):
            piece = lib.id_to_piece(i)
            packed = i.to_bytes(4, "little")
            if lib.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = packed
                self.surface.append(bytes([int(piece[3:5], 16)]))
            elif lib.is_control(i):
                self.surface.append(b"")
            elif lib.is_unknown(i):
                self.surface.append(" ⁇ ".encode())
            else:
                self.cost[piece] = -lib.get_score(i)
                self.ids[piece] = packed
                self.surface.append(piece.replace(SPACE, " ").encode())
                if piece.startswith(SPACE):
                    self.opens_with_space.add(i)
        self.silent = np.array([not surface for surface in self.surface])
        self.begin = lib.bos_id().to_bytes(4, "little")
        self.end = lib.eos_id().to_bytes(4, "little")
        self.units, self.words = Remembered(self.merge), Remembered(self.word)
        # Pieces that a border between units would cut: words that hold one
        # are merged whole, and so are texts if a piece spans words.
        across = [p for p in self.cost if len(UNITS.findall(p)) > 1]
        self.across = re.compile("|".join(map(re.escape, across))) if across else None
        self.spans_words = any(SPACE in p.lstrip(SPACE) for p in across)

    def merge(self, unit: str) -> bytes:
        """Ids of one unit by the agenda of adjacent pairs."""
        parts = self._merge_short(unit) if len(unit) <= SHORT else self._merge_long(unit)
        return b"".join([self.ids[p] if p in self.ids else self.bytes_of(p) for p in parts])

    def bytes_of(self, char: str) -> bytes:
        return b"".join(self.byte_ids[b] for b in char.encode())

    def _merge_short(self, unit: str) -> list[str]:
        """The agenda as a plain list beside the parts: quickest for a word."""
        cost = self.cost.get
        parts = list(unit)
        agenda = [cost(unit[i : i + 2], NEVER) for i in range(len(unit) - 1)]
        while agenda and (best := min(agenda)) != NEVER:
            i = agenda.index(best)
            parts[i] += parts.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = cost(parts[i] + parts[i + 1], NEVER)
            if i:
                agenda[i - 1] = cost(parts[i - 1] + parts[i], NEVER)
        return parts

    def _merge_long(self, unit: str) -> list[str]:
        """The agenda as a heap, so that the time stays near the unit's length."""
        cost, n = self.cost, len(unit)
        parts: list[str] = list(unit)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(cost[pair], i, pair) for i in range(n - 1) if (pair := unit[i : i + 2]) in cost]
        heapq.heapify(agenda)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right = after[left]
            if not parts[left] or right >= n or len(parts[left]) + len(parts[right]) != len(pair):
                continue
            parts[left], parts[right] = pair, ""
            after[left] = right = after[right]
            if right < n:
                before[right] = left
                if (wider := pair + parts[right]) in cost:
                    heapq.heappush(agenda, (cost[wider], left, wider))
            if (left := before[left]) >= 0 and (wider := parts[left] + pair) in cost:
                heapq.heappush(agenda, (cost[wider], left, wider))
        return [part for part in parts if part]

    def word(self, word: str) -> bytes:
        """Ids of a word with the space mark before it, unit by unit."""
        marked = SPACE + word
        if self.across is not None and self.across.search(marked):
            return self.units[marked]
        return b"".join(map(self.units.__getitem__, UNITS.findall(marked)))

    def text(self, text: str | None) -> bytes:
        if not text:
            return self.begin + self.end
        if self.spans_words:
            ids = self.units[SPACE + text.replace(" ", SPACE)]
        else:
            if "  " in text or text[0] == " " or text[-1] == " " or SPACE in text:
                words = [word[1:] for word in WORDS.findall(SPACE + text.replace(" ", SPACE))]
            else:
                words = text.split(" ")
            ids = b"".join(map(self.words.__getitem__, words))
        return self.begin + ids + self.end

    def differing(self) -> bool:
        """Compare the units met since the last call with the library's ids.

        A line feed is no part of any piece, so the library encodes units
        joined by line feeds each on its own.
        """
        new, self.units.new = self.units.new, []
        self.words.new.clear()
        feed = self.merge("\n")
        start = self.merge(SPACE) + feed
        if start + feed.join(map(self.units.__getitem__, new)) == packed(self.library.encode("\n" + "\n".join(new))):
            return False
        for unit in new:
            theirs = packed(self.library.encode("\n" + unit))[len(start) :]
            if theirs != self.units[unit]:
                warnings.warn(f"the library encodes {unit!r} differently; its ids are used", stacklevel=2)
                self.units[unit] = theirs
        self.words.clear()
        return True

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Per text its ids with begin and end mark, as little-endian 32-bit numbers."""
        for chunk in _chunks(texts):
            ids = list(map(self.text, chunk))
            if self.differing():
                ids = list(map(self.text, chunk))
            yield from ids
            for known in (self.words, self.units):
                known.trim()

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that form no character become one mark each."""
        silent = self.silent[ids]
        runs = np.split(ids, np.flatnonzero(silent))
        text = "".join(
            b"".join(map(self.surface.__getitem__, run.tolist())).decode("utf-8", "one_mark_per_byte") for run in runs
        )
        spoken = ids[~silent]
        return text[1:] if len(spoken) and int(spoken[0]) in self.opens_with_space else text


def packed(ids: list[int]) -> bytes:
    return np.asarray(ids, dtype="<u4").tobytes()


def _chunks(texts: list[str]) -> Iterator[list[str]]:
    chunk, chars = [], 0
    for text in texts:
        chunk.append(text or "")
        chars += len(chunk[-1])
        if chars >= CHUNK_CHARS:
            yield chunk
            chunk, chars = [], 0
    if chunk:
        yield chunk


@lru_cache(maxsize=1)
def codec(model: bytes) -> PieceCodec:
    """One codec per Python worker; what it remembers serves all its tasks."""
    return PieceCodec(model)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)


def _read_model(path: str | None) -> bytes:
    with open(path or default_model(), "rb") as file:
        return file.read()


def encode(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``document`` (all columns of ``docs``), ``token_ids`` and ``restores``.

    ``restores`` tells whether decoding the ids gives the text back.
    """
    model = _read_model(model_file)
    ship_package(docs.sparkSession)
    packed_docs = docs.select(F.struct("*").alias("document"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for whole in batches:
            for start in range(0, len(whole), 512):
                batch = whole.slice(start, 512)
                texts = batch.column("document").field("text").to_pylist()
                ids = [np.frombuffer(x, dtype="<u4") for x in own.encode(texts)]
                same = [own.decode(x) == (t or "").replace(SPACE, " ") for x, t in zip(ids, texts)]
                tokens = pa.ListArray.from_arrays(
                    np.cumsum([0, *map(len, ids)], dtype=np.int32), pa.array(np.concatenate(ids).astype(np.int32))
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("document"), tokens, pa.array(same, pa.bool_())],
                    ["document", "token_ids", "restores"],
                )

    kind = packed_docs.schema["document"].dataType.simpleString()
    return packed_docs.mapInArrow(run, f"document {kind}, token_ids array<int>, restores boolean")


def encoding_digests(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Per document the number of ids and digests of its ids and of the decoded text."""
    model = _read_model(model_file)
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for ids in own.encode(batch.column("text").to_pylist()):
                counts.append(len(ids) // 4)
                of_ids.append(hashlib.sha256(ids).hexdigest())
                of_text.append(hashlib.sha256(own.decode(np.frombuffer(ids, dtype="<u4")).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(of_ids), pa.array(of_text)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    docs = read(spark, folder, "documents").select("doc_id", "text")
    return docs.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")

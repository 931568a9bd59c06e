"""Token files: one concatenated array of token ids, with Elias-Fano encoded document boundaries.

A file holds consecutive documents in ascending doc_id order:

    the token ids, 2 or 4 bytes each (little endian), as the vocabulary needs;
    doc_ids as signed 64-bit integers;
    the low bits of all boundaries, packed;
    the upper part: boundary i sets bit ``(boundary >> low bits) + i``;
    six unsigned 64-bit integers: the numbers of documents, of documents
    without id (they come first), of token ids, of low bits for each boundary,
    of bytes of the upper part, and the bytes for each token id;
    ``EFTOKENS``.

Boundary i is the number of token ids up to the end of document i.  The
structure takes about ``2 + log2(ids / documents)`` bits for each document,
against 64 in a plain table, and ``select`` finds any boundary without
decoding the ones before it.

Ids are written as they come and read in parts, so a file may be larger than
memory; only its boundaries are held at once.  A file gets its name when it is
complete, so a task that runs again after its executor was lost replaces its
file with an equal one.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staffwise.llm.storage import shared_folder, stored

MAGIC = b"EFTOKENS"
END_ID = 0
#: Text characters for one file, at most; a small corpus is cut into fewer, to keep all cores busy.
FILE_CHARS = 256_000_000
LEAST_FILE_CHARS = 8_000_000
#: Token ids read at once.
READ_IDS = 1_000_000
#: Bytes of known pieces that an encoder remembers.
REMEMBERED_BYTES = 60_000_000
#: Set bits between two remembered places of the upper part.
SELECT_STEP = 256
#: Unicode's white space, as a set of a pattern.
SPACES = "\t-\r \x85\xa0" + "".join(map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Pieces of a text that never share a token, by the split pattern of byte-level vocabularies: a word of plain letters
#: with at most one space before it, a single line break before a letter, or anything up to the next white space.
_PIECE = re.compile(rf"[ ]?+[{_LETTERS}]++(?=[{SPACES}!-@\[-`{{-~]|\Z)|\n(?=[{_LETTERS}])|[{SPACES}]*+[^{SPACES}]++|[{SPACES}]++")
_WORD = re.compile(f" ?[{_LETTERS}]+")
#: How byte-level vocabularies write bytes: printable ones as themselves, the others from character 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class EliasFano:
    """An ascending sequence of non-negative numbers in near-minimal space, with random access."""

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes):
        self.n, self.low_bits, self.low, self.high = n, low_bits, low, high
        self._bits = np.frombuffer(high, np.uint8)
        ones = np.cumsum(np.bitwise_count(self._bits), dtype=np.int64)
        #: For every SELECT_STEP-th set bit: the byte that holds it, and the set bits before that byte.
        self._bytes = np.searchsorted(ones, np.arange(0, n, SELECT_STEP), side="right")
        self._before = np.where(self._bytes > 0, ones[self._bytes - 1], 0) if n else self._bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // n).bit_length() - 1) if n else 0
        values = values.astype(np.uint64)
        low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        high = np.zeros((top >> low_bits) + n + 1, np.uint8)
        high[(values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)] = 1
        return cls(n, low_bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(), np.packbits(high, bitorder="little").tobytes())

    def select(self, i: int) -> int:
        """Value i."""
        at, left = int(self._bytes[i // SELECT_STEP]), i - int(self._before[i // SELECT_STEP])
        while (count := self.high[at].bit_count()) <= left:
            left -= count
            at += 1
        byte = self.high[at]
        for _ in range(left):
            byte &= byte - 1
        upper = 8 * at + (byte & -byte).bit_length() - 1 - i
        begin = i * self.low_bits
        end = begin + self.low_bits
        low = int.from_bytes(self.low[begin // 8 : (end + 7) // 8], "little") >> begin % 8 & (1 << self.low_bits) - 1
        return upper << self.low_bits | low


class TokenFileWriter:
    """Writes documents to a binary stream, one after the other."""

    def __init__(self, out, width: int):
        self.out, self.width = out, width
        self.doc_ids: list[int] = []
        self.sizes: list[int] = []
        self.n_without_id = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """``doc_id`` not less than the one before, None first."""
        self.out.write(ids.astype(f"<u{self.width}").tobytes())
        self.n_without_id += doc_id is None
        self.doc_ids.append(doc_id or 0)
        self.sizes.append(len(ids))

    def finish(self) -> None:
        ends = EliasFano.encode(np.cumsum(self.sizes, dtype=np.int64))
        numbers = np.array([ends.n, self.n_without_id, sum(self.sizes), ends.low_bits, len(ends.high), self.width], "<u8")
        self.out.write(b"".join([np.array(self.doc_ids, "<i8").tobytes(), ends.low, ends.high, numbers.tobytes(), MAGIC]))


class TokenFile:
    """One file's documents, by their place in the file; ``source`` is a seekable binary file."""

    def __init__(self, source):
        self.source = source
        size = source.seek(0, 2)
        tail = self._read(max(0, size - 56), size)
        if tail[-8:] != MAGIC:
            raise ValueError("not a token file")
        n, self.n_without_id, self.n_ids, low_bits, high_bytes, self.width = np.frombuffer(tail, "<u8", 6).tolist()
        at = self.n_ids * self.width
        self._doc_ids = np.frombuffer(self._read(at, at + 8 * n), "<i8")
        low, high = at + 8 * n, size - 56 - high_bytes
        self.ends = EliasFano(n, low_bits, self._read(low, high), self._read(high, size - 56))

    def _read(self, begin: int, end: int) -> bytes:
        self.source.seek(begin)
        return self.source.read(end - begin)

    def __len__(self) -> int:
        return self.ends.n

    def doc_id(self, i: int) -> int | None:
        return None if i < self.n_without_id else int(self._doc_ids[i])

    def start(self, i: int) -> int:
        return self.ends.select(i - 1) if i else 0

    def ids(self, begin: int, end: int) -> np.ndarray:
        return np.frombuffer(self._read(begin * self.width, end * self.width), f"<u{self.width}")

    def document(self, i: int) -> np.ndarray:
        """The token ids of document i, its end id included."""
        return self.ids(self.start(i), self.ends.select(i))

    def parts(self, at_once: int = READ_IDS) -> Iterator[tuple[int, np.ndarray]]:
        """All documents in order as (place, ids); one of more than ``at_once`` ids comes in several parts."""
        held, first = np.zeros(0, np.uint32), 0
        begin = 0
        for i in range(len(self)):
            end = self.ends.select(i)
            while begin < end:
                if begin >= first + len(held):
                    held, first = self.ids(begin, min(begin + at_once, self.n_ids)), begin
                upto = min(end, first + len(held))
                yield i, held[begin - first : upto - first]
                begin = upto


def token_bytes(tokenizer) -> list[bytes]:
    """What each id of a byte-level tokenizer stands for."""
    byte = {chr(_BYTE_CHARACTERS.get(b, b)): b for b in range(256)}
    spelled = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
    return [bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode() for token in spelled]


class Encoder(dict):
    """Token ids of whole texts by a byte-level vocabulary file of the ``tokenizers`` library.

    Encodes each distinct piece of text once and remembers its ids, which
    together are those of the text encoded at once.  A plain word is one input
    of the library's merge model; other pieces go through its whole encoder.
    A text that contains an added token, such as ``<|endoftext|>``, is encoded
    at once, as such tokens are found before a text is split into pieces.
    """

    def __init__(self, path: str):
        super().__init__()
        self.bytes = 0
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.merge = self.tokenizer.model.tokenize

    def __missing__(self, piece: str) -> bytes:
        if _WORD.fullmatch(piece):
            ids = [token.id for token in self.merge(piece.encode().decode("latin-1").translate(_BYTE_CHARACTERS))]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        found = struct.pack(f"<{len(ids)}I", *ids)
        size = 200 + len(piece) + len(found)
        if self.bytes + size > REMEMBERED_BYTES:
            self.clear()
            self.bytes = 0
        self.bytes += size
        self[piece] = found
        return found

    def encode(self, text: str | None) -> np.ndarray:
        if text and any(token in text for token in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return np.frombuffer(b"".join(map(self.__getitem__, _PIECE.findall(text or ""))), "<u4")


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    """One encoder for all tasks of a worker process, so that they share its known pieces."""
    return Encoder(path)


def _n_files(documents: DataFrame, file_chars: int) -> int:
    chars = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    busy = min(4 * documents.sparkSession.sparkContext.defaultParallelism, chars // LEAST_FILE_CHARS)
    return max(1, busy, -(-chars // file_chars))


def write_token_files(documents: DataFrame, folder: str, vocabulary: str, file_chars: int = FILE_CHARS) -> DataFrame:
    """Encode all texts and write them to ``folder`` (a URI) in ascending doc_id order.

    Returns one row for each file: file, n_docs, n_ids; files are in order of
    their names, and are written when the rows are read.  A null text has only
    its end id.  Rows without id come first.  Rows are neither merged nor
    dropped; equal doc_ids follow each other.
    """
    order = F.asc_nulls_first("doc_id"), F.xxhash64("text")
    ordered = documents.select("doc_id", "text").repartitionByRange(_n_files(documents, file_chars), *order).sortWithinPartitions(*order)

    def run(batches):
        encoder, name = _encoder(vocabulary), f"tokens-{TaskContext.get().partitionId():06d}.bin"
        system, path = fs.FileSystem.from_uri(folder)
        writer, temporary = None, f"{path}/.{name}-{uuid.uuid4().hex}"
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                if writer is None:
                    system.create_dir(path, recursive=True)
                    width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4
                    writer = TokenFileWriter(system.open_output_stream(temporary, buffer_size=1 << 20), width)
                writer.add(doc_id.as_py(), np.append(encoder.encode(text.as_py()), np.uint32(END_ID)))
        if writer is not None:
            writer.finish()
            writer.out.close()
            system.move(temporary, f"{path}/{name}")
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "n_docs": [len(writer.sizes)], "n_ids": [sum(writer.sizes)]})

    return ordered.mapInArrow(run, "file string, n_docs long, n_ids long")


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document of token files (``file``, a URI, and ``n_docs``): file, doc_id, start within the file, n_tokens, ids_crc32."""

    def run(batches):
        for batch in batches:
            for name in batch.column("file").to_pylist():
                system, path = fs.FileSystem.from_uri(name)
                with system.open_input_file(path) as source:
                    tokens = TokenFile(source)
                    checks = np.zeros(len(tokens), np.int64)
                    for i, ids in tokens.parts():
                        checks[i] = zlib.crc32(ids.astype("<u4").tobytes(), int(checks[i]))
                    for at in range(0, len(tokens), 5000):
                        places = range(at, min(at + 5000, len(tokens)))
                        ends = np.array([tokens.start(at), *(tokens.ends.select(i) for i in places)])
                        yield pa.RecordBatch.from_pydict({
                            "file": [name] * len(places),
                            "doc_id": pa.array([tokens.doc_id(i) for i in places], pa.int64()),
                            "start": ends[:-1], "n_tokens": np.diff(ends), "ids_crc32": checks[at : at + len(places)],
                        })

    return files.select("file").mapInArrow(run, "file string, doc_id long, start long, n_tokens long, ids_crc32 long")


def token_report(documents: DataFrame, vocabulary: str, folder: str | None = None) -> DataFrame:
    """Write all documents to token files in ``folder`` (a URI; a new one in shared storage if None) and report what the files hold.

    Per document: doc_id, start (ids of all documents before it), n_tokens
    (end id included), ids_crc32 (of its ids as unsigned 32-bit integers), file
    (its URI).  Null and empty texts have only their end id.
    """
    target = (folder or shared_folder(documents.sparkSession, "token-files")).rstrip("/")
    files = stored(write_token_files(documents, target, vocabulary), "token-file-list")
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = files.select("file", before.alias("before"))  # a row for each file
    found = read_token_files(files.repartition(max(1, files.count())))
    return found.join(offsets, "file").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", "file")

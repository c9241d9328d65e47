"""Token ids of documents in compact binary files, and readers for them.

A file holds the ids of whole documents, one after another, in blocks of
``BLOCK`` ids by patched frame of reference: a block's least id is taken away,
the rest is packed in as many bits as ``PERCENTILE`` per cent of its ids need, and
the high bits of larger ids stand in a list of exceptions. All numbers are
little-endian:

    blocks      each: 10 header bytes (least id u32, bits u8, bits before
                patching u8, ids u16, exceptions u16), packed ids, places of
                exceptions (u16 each), their high bits (u32 each)
    block index starts of the blocks in the file (u64 each)
    documents   ids of the documents (i64 each), 1 for a missing id (u8 each),
                numbers of tokens (u64 each)
    footer      32 bytes: place of the file in the corpus (two u64: range of
                documents, file in it), blocks (u64), documents (u64)
    end         one line feed, which Spark's text writer adds

The block index lets a reader decode any stretch of ids without the blocks before it.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradeflow.storage import staged

BLOCK = 8192
PERCENTILE = 95
#: A file is closed after the document that takes it to this many ids.
IDS_IN_FILE = 1 << 24
HEADER = "<IBBHH"
FOOTER = "<QQQQ"
#: Words up to this length are remembered with their ids, this many at once.
REMEMBERED_LENGTH = 40
REMEMBERED_WORDS = 1_000_000
#: Marks that often follow a word.
MARKS = ".,;:!?#*"


def packed_block(ids: np.ndarray) -> bytes:
    """Up to ``BLOCK`` ids as one block."""
    least = int(ids.min())
    rest = (ids - np.uint32(least)).astype(np.uint32)
    rank = (len(rest) * PERCENTILE + 99) // 100 - 1
    bits = int(np.partition(rest, rank)[rank]).bit_length()
    places = np.flatnonzero(rest >> np.uint32(bits)) if bits < 32 else np.empty(0, np.int64)
    low = rest if bits == 32 else rest & np.uint32((1 << bits) - 1)
    planes = [(low >> np.uint32(bit)).astype(np.uint8) & 1 for bit in range(bits)]
    packed = np.packbits(np.stack(planes), axis=1).tobytes() if planes else b""
    high = (rest[places] >> np.uint32(bits)).astype("<u4") if len(places) else np.empty(0, "<u4")
    head = struct.pack(HEADER, least, bits, int(rest.max()).bit_length(), len(ids), len(places))
    return head + packed + places.astype("<u2").tobytes() + high.tobytes()


def unpacked_block(data: bytes, start: int) -> np.ndarray:
    """The ids of the block at ``start``."""
    least, bits, _, count, exceptions = struct.unpack_from(HEADER, data, start)
    start += struct.calcsize(HEADER)
    row = (count + 7) // 8
    planes = np.frombuffer(data, np.uint8, bits * row, start).reshape(bits, row)
    ids = np.zeros(count, np.uint32)
    for bit, plane in enumerate(planes):
        ids |= np.unpackbits(plane, count=count).astype(np.uint32) << np.uint32(bit)
    start += bits * row
    places = np.frombuffer(data, "<u2", exceptions, start)
    if exceptions:
        ids[places] |= np.frombuffer(data, "<u4", exceptions, start + 2 * exceptions) << np.uint32(bits)
    return ids + np.uint32(least)


def file_content(ids: np.ndarray, documents: list[int | None], lengths: list[int], place: tuple[int, int]) -> bytes:
    """A file without its end: the ids of ``documents``, which have ``lengths`` ids each."""
    blocks = [packed_block(ids[i : i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    starts = np.cumsum([0, *map(len, blocks)])[:-1].astype("<u8")
    names = np.array([0 if d is None else d for d in documents], "<i8")
    missing = np.array([d is None for d in documents], np.uint8)
    tables = [starts.tobytes(), names.tobytes(), missing.tobytes(), np.array(lengths, "<u8").tobytes()]
    return b"".join([*blocks, *tables, struct.pack(FOOTER, *place, len(blocks), len(documents))])


class TokenFile:
    """Reads one file."""

    def __init__(self, data: bytes):
        self.data = data
        end = len(data) - 1 - struct.calcsize(FOOTER)
        *place, blocks, documents = struct.unpack_from(FOOTER, data, end)
        self.place = tuple(place)
        self.lengths = np.frombuffer(data, "<u8", documents, end - 8 * documents).astype(np.int64)
        missing = np.frombuffer(data, np.uint8, documents, end - 9 * documents)
        names = np.frombuffer(data, "<i8", documents, end - 17 * documents).tolist()
        self.documents = [None if gone else name for name, gone in zip(names, missing)]
        self.blocks = np.frombuffer(data, "<u8", blocks, end - 17 * documents - 8 * blocks)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, counted over the whole file; only their blocks are decoded."""
        first = start // BLOCK
        parts = [unpacked_block(self.data, int(at)) for at in self.blocks[first : -(-stop // BLOCK)]]
        joined = np.concatenate(parts) if parts else np.empty(0, np.uint32)
        return joined[start - first * BLOCK : stop - first * BLOCK]

    def each_document(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Every document's id, the place of its first token in the file, and its ids."""
        stop, held, begin = 0, np.empty(0, np.uint32), 0
        for name, length in zip(self.documents, self.lengths.tolist()):
            start, stop = stop, stop + length
            if stop > begin + len(held):
                begin = start
                held = self.ids(start, min(max(stop, start + 64 * BLOCK), int(self.lengths.sum())))
            yield name, start, held[start - begin : stop - begin]


class WordEncoder:
    """Ids of texts under a BPE tokenizer that drops white space and ends words with ``</w>``.

    They equal those of its library. Such a tokenizer never joins what a blank
    parts, nor a letter and the marks after it. So a text's ids are those of its
    words, which are remembered; their number and length are bounded.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {"": b""}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _each(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _letters(self, words: list[str]) -> list[bytes]:
        """Ids of words made of letters only, encoded as one text and parted where words end."""
        ids = np.frombuffer(self._each([" ".join(words)])[0], "<u4")
        ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
        if len(ends) != len(words):
            # Lower case makes some letters a letter and a mark, which end two words.
            return self._each(words)
        data = ids.tobytes()
        return [data[i:j] for i, j in zip([0, *ends], ends)]

    def _encoded(self, words: list[str]) -> dict[str, bytes]:
        """Ids of new words, and of the words that they are without the marks after them."""
        heads = [h if (h := w.rstrip(MARKS)).isalpha() else "" for w in words]
        letters = list({h for h in heads if h and h not in self.known})
        own = dict(zip(letters, self._letters(letters))) if letters else {}
        tails = [w[len(h) :] for w, h in zip(words, heads)]
        rest = list({t for t in tails if t not in self.known})
        own |= dict(zip(rest, self._each(rest)))
        for word, head, tail in zip(words, heads, tails):
            if head and tail:
                own[word] = (own.get(head) or self.known[head]) + (own.get(tail) or self.known[tail])
        return own

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text as little-endian 32-bit numbers."""
        words = (text or "").replace("\n", " ").split(" ")
        found = list(map(self.known.get, words))
        if None in found:
            new = list({w for w, ids in zip(words, found) if ids is None})
            own = self._encoded(new)
            found = [own[w] if ids is None else ids for w, ids in zip(words, found)]
            if len(self.known) + len(own) > REMEMBERED_WORDS:
                self.known = {"": b""}
            self.known.update((w, ids) for w, ids in own.items() if len(w) <= REMEMBERED_LENGTH)
        return b"".join(found)


def _files(rows: Iterable[tuple[int | None, bytes]], task: int, ids_in_file: int) -> Iterator[bytes]:
    documents, lengths, parts, count, number = [], [], [], 0, 0
    for name, ids in rows:
        documents.append(name)
        lengths.append(len(ids) // 4)
        parts.append(ids)
        count += lengths[-1]
        if count >= ids_in_file:
            yield file_content(np.frombuffer(b"".join(parts), "<u4"), documents, lengths, (task, number))
            documents, lengths, parts, count, number = [], [], [], 0, number + 1
    if documents:
        yield file_content(np.frombuffer(b"".join(parts), "<u4"), documents, lengths, (task, number))


def write_token_files(
    docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 1, ids_in_file: int = IDS_IN_FILE
) -> None:
    """Writes the ids of every document to new files in ``folder``, in ascending order of ``doc_id``.

    ``end_id`` follows each document; a null or empty text has that id alone.
    Repeated rows are all written, and documents without an id come first. The
    tokenizer must drop white space. Ranges of documents go to different tasks, and
    each writes as many files as its ids fill.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"definition": file.read()})
    end = struct.pack("<I", end_id)

    def write(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A broadcast value outlives the task, and so does the encoder with the words it knows.
        held = shared.value
        if "encoder" not in held:
            held["encoder"] = WordEncoder(held["definition"])
        encoder = held["encoder"]
        rows = ((None if gone else int(name), encoder.encode(text) + end) for part in parts for name, gone, text in _columns(part))
        for content in _files(rows, TaskContext.get().partitionId(), ids_in_file):
            yield pd.DataFrame({"content": [content]})

    order = [F.col("doc_id").asc_nulls_first(), F.col("nth")]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("nth"))
    ranged = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    files = ranged.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.isnull("doc_id").alias("gone"), "text")
    contents = files.mapInPandas(write, "content binary").select(F.col("content").cast("string"))
    contents.write.option("maxRecordsPerFile", 1).option("compression", "none").text(folder)


def _columns(part: pd.DataFrame) -> Iterator[tuple[int, bool, str | None]]:
    return zip(part["doc_id"], part["gone"], part["text"])


def read_token_files(spark: SparkSession, folder: str, summary: Callable[[np.ndarray], int], column: str) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start``, ``n_tokens`` and ``column``.

    ``start`` is the number of ids before the document in all files. ``column``
    holds what ``summary`` makes of the document's ids, a whole number.
    """

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for data in part["content"]:
                file = TokenFile(data)
                rows = [(name, start, len(ids), summary(ids)) for name, start, ids in file.each_document()]
                found = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", column])
                found["doc_id"] = found["doc_id"].astype("Int64")
                yield found.assign(task=file.place[0], number=file.place[1])

    schema = f"doc_id long, start long, n_tokens long, {column} long, task long, number long"
    content = spark.read.format("binaryFile").load(folder).select("content")
    rows = staged(content.mapInPandas(read, schema), "token-documents")
    before = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("task", "number").agg(F.sum("n_tokens").alias("n"))
    begins = files.select("task", "number", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    return rows.join(begins, ["task", "number"]).select("doc_id", (F.col("begin") + F.col("start")).alias("start"), "n_tokens", column)


def ids_checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian 32-bit numbers."""
    return zlib.crc32(ids.astype("<u4").tobytes())

"""Token ids of documents in packed shards with random access.

Documents are dealt out in ranges of their id, encoded, and written as shards. A shard stores
every id in the fewest bits that hold the vocabulary, in blocks of equal length whose offsets
stand in its header, so NumPy unpacks any stretch without reading what comes before.

A shard is one byte string, a complete file in itself, and one row of a Parquet table; this
way it can be written to and read from any storage that Spark reaches, and a task that is
repeated after an executor is lost replaces its shards as a whole.
"""

from __future__ import annotations

import json
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estately.llm import flat
from estately.plans.common import load
from estately.session import new_run_dir, ship_package

END_ID = 2
SHARD_IDS = 1 << 20
BLOCK_IDS = 1 << 12
#: Text pieces whose ids a worker remembers; beyond it starts afresh.
MAX_PIECES = 2_000_000
#: Places, by hash, of the pieces seen last; a power of two.
SLOTS = 1 << 21

MAGIC = b"TOKPACK1"
#: bits of an id, ids in a block, ids, documents, blocks
HEADER = np.dtype([("bits", "<u4"), ("block", "<u4"), ("ids", "<u8"), ("docs", "<u8"), ("blocks", "<u8")])


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Non-negative integers below ``2 ** bits`` (``bits`` up to 32), most significant bit
    first; filled up with zeros to a multiple of eight ids."""
    rows = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    rows.reshape(-1)[:len(ids)] = ids
    out = np.zeros((len(rows), bits), np.uint8)
    for k in range(8):  # the k-th of eight ids begins at bit k * bits of their bytes
        first, last = k * bits // 8, ((k + 1) * bits - 1) // 8
        value = rows[:, k] << np.uint64((last + 1) * 8 - (k + 1) * bits)
        for byte in range(first, last + 1):
            out[:, byte] |= (value >> np.uint64((last - byte) * 8)).astype(np.uint8)
    return out.tobytes()


def unpack(data: bytes | memoryview, bits: int) -> np.ndarray:
    """The ids that ``pack`` stored, with the zeros it added."""
    rows = np.frombuffer(data, np.uint8).reshape(-1, bits)
    out = np.zeros((len(rows), 8), np.uint32)
    for k in range(8):
        first, last = k * bits // 8, ((k + 1) * bits - 1) // 8
        value = np.zeros(len(rows), np.uint64)
        for byte in range(first, last + 1):
            value = value << np.uint64(8) | rows[:, byte]
        value >>= np.uint64((last + 1) * 8 - (k + 1) * bits)
        out[:, k] = value & np.uint64((1 << bits) - 1)
    return out.reshape(-1)


def shard(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray, bits: int,
          block: int = BLOCK_IDS) -> bytes:
    """A shard file: header, block offsets, document ids, ends of documents, packed blocks."""
    blocks = [pack(ids[k:k + block], bits) for k in range(0, len(ids), block)]
    offsets = np.cumsum([0, *map(len, blocks)]).astype("<u8")
    head = np.array((bits, block, len(ids), len(doc_ids), len(blocks)), HEADER)
    return b"".join([MAGIC, head.tobytes(), offsets.tobytes(), doc_ids.astype("<i8").tobytes(),
                     np.cumsum(counts).astype("<u8").tobytes(), *blocks])


class Shard:
    """Reader of a shard file held in memory or mapped from disk."""

    def __init__(self, data: bytes | memoryview):
        if bytes(data[:len(MAGIC)]) != MAGIC:
            raise ValueError("not a token shard")
        at = len(MAGIC)
        head = np.frombuffer(data, HEADER, 1, at)[0]
        self.bits, self.block, self.n_ids, n_docs, n_blocks = (int(x) for x in head)
        at += HEADER.itemsize
        self._offsets = np.frombuffer(data, "<u8", n_blocks + 1, at).astype(np.int64)
        at += 8 * (n_blocks + 1)
        self.doc_ids = np.frombuffer(data, "<i8", n_docs, at)
        at += 8 * n_docs
        self.ends = np.frombuffer(data, "<u8", n_docs, at).astype(np.int64)
        self._data = memoryview(data)[at + 8 * n_docs:]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to ``stop``; only the blocks that hold them are read."""
        start, stop = max(start, 0), min(stop, self.n_ids)
        if start >= stop:
            return np.zeros(0, np.uint32)
        first, last = start // self.block, (stop - 1) // self.block
        part = unpack(self._data[self._offsets[first]:self._offsets[last + 1]], self.bits)
        return part[start - first * self.block:stop - first * self.block]


_BLANK, _WORD, _MARK, _LINE, _UNSURE = 1, 2, 4, 8, 16
_KIND = flat.byte_table(b" ", _BLANK)
_KIND = flat.byte_table([*range(48, 58), *range(65, 91), *range(97, 123)], _WORD, _KIND)
# an apostrophe is no mark here, as it may belong to the letters after it
_KIND = flat.byte_table([b for b in range(33, 127) if not chr(b).isalnum() and b != 39], _MARK, _KIND)
_KIND = flat.byte_table(b"\n", _LINE, _KIND)
# white space: control characters, and first bytes that such characters outside ASCII have
_KIND = flat.byte_table([*range(33), 0xC2, 0xE1, 0xE2, 0xE3], _UNSURE, _KIND)


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


_LETTERS = _byte_letters()


class Encoder:
    """Encodes whole chunks of texts, each distinct piece of text only once.

    A byte-level vocabulary splits a text before words, around punctuation and at line ends,
    whatever stands further away. Pieces cut at such places are encoded on their own by the
    tokenizer and remembered. With another kind of tokenizer every text is encoded whole.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(spec)
        about = json.loads(spec)
        split = about.get("pre_tokenizer") or {}
        self.in_pieces = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                          and not split.get("add_prefix_space") and not about.get("normalizer")
                          and about["model"].get("type") == "BPE")
        self.special = [x["content"].encode() for x in about.get("added_tokens", [])]
        self.bits = max(self.tokenizer.get_vocab_size() - 1, 1).bit_length()
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.slot_hash, self.slot_piece = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int64)
        self.first, self.count, self.ids = array("q"), array("q"), array("I")

    def _look_up(self, hashes: np.ndarray, raw: bytes, starts: np.ndarray,
                 ends: np.ndarray) -> np.ndarray:
        """The numbers of pieces that aren't in their slot; new ones are encoded."""
        hashes, example, back = np.unique(hashes, return_index=True, return_inverse=True)
        known = np.fromiter(map(self.known.get, hashes.tolist(), repeat(-1)), np.int64, len(hashes))
        new = np.flatnonzero(known < 0)
        if len(new):
            known[new] = np.arange(len(self.known), len(self.known) + len(new))
            a, b = starts[example[new]].tolist(), ends[example[new]].tolist()
            self._learn(hashes[new].tolist(), [raw[x:y] for x, y in zip(a, b)])
        return known[back]

    def _learn(self, hashes: list[int], pieces: list[bytes]) -> None:
        """Encode new pieces: single words by the model itself, others by the whole tokenizer."""
        texts = [x.decode() for x in pieces]
        word = [(x[1:] if x[0] == " " else x).isalpha() for x in texts]
        letters = b"\n".join(compress(pieces, word)).decode("latin-1").translate(_LETTERS)
        tokenize = self.tokenizer.model.tokenize
        words = ([t.id for t in tokenize(x)] for x in letters.split(_LETTERS[10]))
        others = self.tokenizer.encode_batch([x for x, w in zip(texts, word) if not w],
                                             add_special_tokens=False)
        others = (x.ids for x in others)
        found = [next(words) if w else next(others) for w in word]
        count = np.fromiter(map(len, found), np.int64, len(found))
        self.known.update(zip(hashes, range(len(self.known), len(self.known) + len(found))))
        self.first.frombytes((np.cumsum(count) - count + len(self.ids)).tobytes())
        self.count.frombytes(count.tobytes())
        self.ids.extend(chain.from_iterable(found))

    @staticmethod
    def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pieces begin: each is encoded alike alone and in its text."""
        kind = flat.marked(data, _KIND)
        before, here, after = kind[:-2], kind[1:-1], kind[2:]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-2] = ((here & _BLANK) > 0) & ((after & _UNSURE) == 0)
        line = ((here & _LINE) > 0) & ((after & _WORD) > 0) & ((before & (_WORD | _MARK)) > 0)
        cut[1:-2] |= line
        cut[2:-1] |= line
        cut[1:-1] |= (kind[1:] | kind[:-1]) == (_WORD | _MARK)
        cut[offsets] = True
        return np.flatnonzero(cut)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a chunk, and how many each text has."""
        raw = data.tobytes()
        if not self.in_pieces or any(x in raw for x in self.special) or len(data) < 3:
            texts = [raw[a:b].decode() for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
            found = [x.ids for x in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
            return (np.array([i for x in found for i in x], np.uint32),
                    np.array([len(x) for x in found], np.int64))
        cuts = self._cuts(data, offsets)
        starts, ends = cuts[:-1], cuts[1:]
        hashes = flat.hash_slices(data, starts, ends)
        slot = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        piece = self.slot_piece[slot]
        rest = np.flatnonzero(self.slot_hash[slot] != hashes)
        if len(rest):
            if len(self.known) > MAX_PIECES:
                self._forget()
                return self.encode(data, offsets)
            piece[rest] = self._look_up(hashes[rest], raw, starts[rest], ends[rest])
            self.slot_hash[slot[rest]] = hashes[rest]
            self.slot_piece[slot[rest]] = piece[rest]
        count = np.frombuffer(self.count, np.int64)[piece]
        first = np.frombuffer(self.first, np.int64)[piece]
        into = np.cumsum(count)
        ids = np.frombuffer(self.ids, np.uint32)[
            np.repeat(first - into + count, count) + np.arange(into[-1])]
        total = np.append(0, into)
        return ids, np.diff(total[np.searchsorted(starts, offsets)])


_ENCODERS: dict[str, Encoder] = {}


def _encoder(spec: str) -> Encoder:
    """The encoder of this worker process, kept from task to task."""
    if spec not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[spec] = Encoder(spec)
    return _ENCODERS[spec]


def write_shards(docs: DataFrame, tokenizer: str, path: str, doc_id: str = "doc_id",
                 text: str = "text", end_id: int | None = END_ID,
                 shard_ids: int = SHARD_IDS) -> None:
    """Encode ``text`` and write a shard table to ``path``, in ascending order of ``doc_id``.

    ``tokenizer`` is the path of a tokenizers file, read once by the caller's process. Each
    document ends with ``end_id`` unless that is None. A null text is an empty one; rows that
    repeat an id lie side by side, ordered by a hash of their text; rows without an id come
    first, with id -1 in the shard. A shard is closed once it holds ``shard_ids`` ids.

    Columns: ``part`` and ``shard`` give the order, ``n_ids`` the ids inside, ``file`` the
    shard itself.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as f:
        spec = f.read()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = _encoder(spec), TaskContext.get().partitionId(), 0
        bits = max(encoder.bits, (end_id or 0).bit_length())
        names, counts, ids, size = [], [], [], 0

        def closed() -> pa.RecordBatch:
            file = shard(np.concatenate(names), np.concatenate(counts), np.concatenate(ids), bits)
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "shard": pa.array([number], pa.int32()),
                "n_ids": pa.array([size], pa.int64()), "file": pa.array([file], pa.binary())})

        for batch in batches:
            own, row = batch["doc_id"].fill_null(-1).to_numpy(), 0
            for data, offsets in flat.chunks(batch["text"]):
                found, count = encoder.encode(data, offsets)
                if end_id is not None:
                    found = np.insert(found, np.cumsum(count), end_id)
                    count = count + 1
                names.append(own[row:row + len(count)])
                counts.append(count)
                ids.append(found)
                row += len(count)
                size += len(found)
                if size >= shard_ids:
                    yield closed()
                    names, counts, ids, size, number = [], [], [], 0, number + 1
        if names:
            yield closed()

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       F.xxhash64(text).alias("tie"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartitionByRange(parts, "doc_id", "tie").sortWithinPartitions("doc_id", "tie")
     .select("doc_id", "text")
     .mapInArrow(encoded, "part int, shard int, n_ids long, file binary").write.parquet(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a shard table, read from the packed ids.

    Columns: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32``, the checksum of its ids as little-endian unsigned 32-bit integers.
    """
    ship_package(spark)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, number, file in zip(*(batch[c] for c in ("part", "shard", "file"))):
                shard = Shard(file.as_buffer())
                ids = shard.ids(0, shard.n_ids).astype("<u4", copy=False)
                ends = shard.ends
                starts = np.append(0, ends[:-1])
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                missing = shard.doc_ids == -1
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(np.full(len(ends), part.as_py(), np.int32)),
                    "shard": pa.array(np.full(len(ends), number.as_py(), np.int32)),
                    "doc_id": pa.array(shard.doc_ids.astype(np.int64), mask=missing),
                    "inside": pa.array(starts.astype(np.int64)),
                    "n_tokens": pa.array((ends - starts).astype(np.int64)),
                    "ids_crc32": pa.array(crc, pa.int64())})

    table = spark.read.parquet(path)
    sizes = table.select("part", "shard", "n_ids")
    parts = (sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base")))
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_ids")
    starts = (sizes.withColumn("before", inside).join(parts, "part")
              .select("part", "shard", (F.col("base") + F.col("before")).alias("before")))
    return (table.select("part", "shard", "file")
            .mapInArrow(decoded, "part int, shard int, doc_id long, inside long, n_tokens long, "
                                 "ids_crc32 long")
            .join(starts, ["part", "shard"])
            .select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens",
                    "ids_crc32"))


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    import os
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_and_read(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the documents as token shards in the session's shared folder and list them."""
    path = new_run_dir(docs.sparkSession, "tokens")
    write_shards(docs, tokenizer or default_tokenizer(), path)
    return read_documents(docs.sparkSession, path)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document in its token shards."""
    return encode_and_read(load(spark, data_dir, "documents"))

"""Token ids in files of length-delimited binary records, with an index for reading in any order.

A record is framed as in TFRecord files: the length of its data as a 64-bit
integer, the masked checksum of those 8 bytes, the data, and the masked checksum
of the data.  The checksum is CRC-32C.  The data of a record are the ids of one
document as little-endian integers, of 16 bits where the vocabulary allows it and
else of 32.  The index is a separate table with the file, the offset and the
length of each record; its bytes and tokens tell the width of the ids.
"""

from __future__ import annotations

import posixpath
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.llm.tables import documents, tokenizer_file
from rentscope.llm.word_ids import word_encoder
from rentscope.session import scratch_path

INDEX = "file_no int, file string, record long, doc_id long, offset long, n_bytes long, tokens_before long, n_tokens long"
#: Bytes of record data that are framed or checked at once.
BLOCK = 8_000_000
#: Bytes that are summed one after another; such lanes are summed side by side.
LANE = 256
#: Bytes of a record beside its data.
FRAME = 16


def after_zeros(sums: np.ndarray, n_bytes: int) -> np.ndarray:
    """Checksums after so many zero bytes more, an even number."""
    for _ in range(n_bytes // 2):
        sums = TABLE[sums & 0xFFFF] ^ sums >> 16
    return sums


def moved(sums: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """Checksums after the zero bytes that the table ``shift`` stands for."""
    return shift[0][sums & 0xFF] ^ shift[1][sums >> 8 & 0xFF] ^ shift[2][sums >> 16 & 0xFF] ^ shift[3][sums >> 24]


#: CRC-32C of each pair of bytes, from its reversed polynomial.
TABLE = np.arange(1 << 16, dtype=np.uint32)
for _ in range(16):
    TABLE = np.where(TABLE & 1, TABLE >> 1 ^ np.uint32(0x82F63B78), TABLE >> 1)
EACH_BYTE = np.array([np.arange(256) << 8 * i for i in range(4)], np.uint32)
#: Tables for 1, 2, 4, ... lanes of zeros.
SHIFTS = [after_zeros(EACH_BYTE, LANE)]
while len(SHIFTS) < 32:
    SHIFTS.append(moved(moved(EACH_BYTE, SHIFTS[-1]), SHIFTS[-1]))


def before_ones() -> bytes:
    """The four bytes after which a sum that started from 0 has all bits set, as every checksum starts."""
    found = 0xFFFFFFFF
    for _ in range(32):
        found = (found ^ 0x82F63B78) << 1 | 1 if found >> 31 else found << 1
    return struct.pack("<I", found)


START = np.frombuffer(before_ones(), np.uint8)


def masked_crcs(parts: list[bytes]) -> list[int]:
    """The masked CRC-32C of each byte string, for all of them at once.

    Zeros in front don't change a sum that starts from 0, so each string, with
    START before it, is padded there to whole lanes.  A lane's sum is then moved by
    the lanes behind it, and the lanes of a string are joined by exclusive or."""
    if not parts:
        return []
    lanes = np.array([-(-(len(p) + len(START)) // LANE) for p in parts], np.int64)
    ends = np.cumsum(lanes)
    data = np.zeros(int(ends[-1]) * LANE, np.uint8)
    for part, end in zip(parts, (ends * LANE).tolist()):
        data[end - len(part) : end] = np.frombuffer(part, np.uint8)
        data[end - len(part) - len(START) : end - len(part)] = START
    sums = np.zeros(len(data) // LANE, np.uint32)
    for pair in np.ascontiguousarray(data.view("<u2").reshape(-1, LANE // 2).T):
        sums = TABLE[(sums ^ pair) & 0xFFFF] ^ sums >> 16
    behind = np.repeat(ends, lanes) - 1 - np.arange(len(sums))
    for bit in range(int(behind.max()).bit_length()):
        at = np.flatnonzero(behind >> bit & 1)
        sums[at] = moved(sums[at], SHIFTS[bit])
    crcs = np.bitwise_xor.reduceat(sums, ends - lanes) ^ np.uint32(0xFFFFFFFF)
    return ((crcs >> 15 | crcs << 17) + np.uint32(0xA282EAD8)).tolist()


def framed(parts: list[bytes]) -> list[bytes]:
    """Each byte string as a record."""
    heads = [struct.pack("<Q", len(p)) for p in parts]
    crcs = masked_crcs(heads + parts)
    return [b"".join((h, struct.pack("<I", a), p, struct.pack("<I", b))) for h, a, p, b in zip(heads, crcs, parts, crcs[len(parts) :])]


def unframed(records: list[bytes]) -> list[bytes]:
    """The data of each record.  A wrong length or checksum is an error."""
    heads, parts = [r[:8] for r in records], [r[12:-4] for r in records]
    crcs = struct.pack(f"<{2 * len(records)}I", *masked_crcs(heads + parts))
    said = b"".join([r[8:12] for r in records] + [r[-4:] for r in records])
    if crcs != said or any(struct.unpack("<Q", h)[0] != len(p) for h, p in zip(heads, parts)):
        raise ValueError("a record is damaged")
    return parts


def write_records(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Writes the ids of each document, with ``end_id`` behind them, in ascending order of doc_id.

    One file for each range of ids goes to ``folder``, which every executor must
    reach.  The index is written there last and returned.  A file that a lost
    task has left is not in the index, so nothing reads it.  A null text counts
    as empty and gives a record with ``end_id`` alone.  Rows that repeat a doc_id
    each get a record, in the order of their texts; null ids come first."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, number = word_encoder(tokenizer_path), TaskContext.get().partitionId()
        width = 2 if max(end_id, encoder.library.get_vocab_size() - 1) < 1 << 16 else 4
        end = end_id.to_bytes(4, "little")
        data = lambda text: np.frombuffer(b"".join([*encoder.encode(text), end]), "<u4").astype(f"<u{width}").tobytes()
        store, place = FileSystem.from_uri(folder)
        name = f"records-{number:05d}-{uuid.uuid4().hex}.bin"
        store.create_dir(place, recursive=True)
        record = offset = before = 0
        with store.open_output_stream(posixpath.join(place, name)) as out:
            for batch in batches:
                for ids, parts in blocks(batch["doc_id"], map(data, batch["text"])):
                    rows = []
                    for doc_id, part, whole in zip(ids, parts, framed(parts)):
                        out.write(whole)
                        rows.append((number, name, record, doc_id, offset, len(whole), before, len(part) // width))
                        record, offset, before = record + 1, offset + len(whole), before + len(part) // width
                    yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    names = [field.split()[0] for field in INDEX.split(", ")]
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    index = narrow.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInPandas(write, INDEX)
    index.write.parquet(posixpath.join(folder, "index"))
    return read_index(docs.sparkSession, folder)


def blocks(keys, parts) -> Iterator[tuple[list, list]]:
    """Keys and byte strings in runs of about BLOCK bytes."""
    ids, held, size = [], [], 0
    for key, part in zip(keys, parts):
        ids.append(None if pd.isna(key) else int(key))
        held.append(part)
        size += len(part)
        if size > BLOCK:
            yield ids, held
            ids, held, size = [], [], 0
    if held:
        yield ids, held


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX).parquet(posixpath.join(folder, "index"))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that rows of the index name, in the order of those rows, with their ``ids`` as little-endian 32-bit integers.

    The index may be filtered or shuffled first.  Lengths and checksums are checked."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, place = FileSystem.from_uri(folder)
        name, file = None, None
        for batch in batches:
            cuts = (batch["n_bytes"].cumsum() // BLOCK).to_numpy()
            for _, rows in batch.groupby(cuts, sort=False):
                records = []
                for wanted, offset, n_bytes in zip(rows["file"], rows["offset"], rows["n_bytes"]):
                    if wanted != name:
                        if file:
                            file.close()
                        name, file = wanted, store.open_input_file(posixpath.join(place, wanted))
                    records.append(file.read_at(n_bytes, offset))
                widths = (rows["n_bytes"] - FRAME) // rows["n_tokens"]  # a record has its end id at least
                yield rows.assign(ids=[np.frombuffer(x, f"<u{n}").astype("<u4").tobytes() for x, n in zip(unframed(records), widths)])
        if file:
            file.close()

    return index.mapInPandas(read, INDEX + ", ids binary")


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every document's ids to record files and reads back where each begins, its length and its checksum."""
    folder = scratch_path(spark, "records")
    index = write_records(documents(spark, data_dir), folder, tokenizer_file("word_bpe_49k.json"), end_id=2)
    files = index.groupBy("file_no").agg(F.sum("n_tokens").alias("in_file"))
    earlier = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    starts = files.select("file_no", F.coalesce(F.sum("in_file").over(earlier), F.lit(0)).alias("before_file"))
    stored = read_records(index, folder).select(
        "doc_id", "file_no", "tokens_before", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    return stored.join(F.broadcast(starts), "file_no").select(  # one row for each file
        "doc_id", (F.col("before_file") + F.col("tokens_before")).alias("start"), "n_tokens", "ids_crc32"
    )

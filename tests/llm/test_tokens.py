"""Encoding, prefix counts, packing and record files against the tokenizers library."""

import os
import random
import struct
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rentscope.llm import packing, record_files, token_ids
from rentscope.llm.merge_automaton import MergeAutomaton, tokenizer
from rentscope.llm.token_counts import count_tokens, counter
from tests.llm.conftest import ODD_TEXTS

ALPHABET = ["a", "t", "he", "ing", "s", " ", "  ", "\n", "'", "re", "'s", "'ve", "12", "é", "ß", "!", "**", "<|endoftext|>", "\t", "日本", "😀", "½"]


def random_texts(n, longest, seed=3):
    draw = random.Random(seed)
    return ["".join(draw.choice(ALPHABET) for _ in range(draw.randint(0, longest))) for _ in range(n)]


@pytest.fixture(scope="module")
def byte_file(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def word_file(tokenizer_dir):
    return os.path.join(tokenizer_dir, "word_bpe_49k.json")


def library_ids(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_automaton_accepts_only_merged_sequences():
    automaton = MergeAutomaton([(b"a", b"a"), (b"a", b"b"), (b"aa", b"a")])
    assert [automaton.follows(*x) for x in ((b"a", b"a"), (b"aa", b"a"), (b"aa", b"aa"), (b"a", b"b"), (b"b", b"a"))] == [False, False, True, False, True]
    assert automaton.last_tokens(b"aaab") == [b"", b"a", b"aa", b"aaa", b"ab"]


def test_encoding_equals_library_and_decodes_back(byte_file):
    own, library = tokenizer(byte_file), Tokenizer.from_file(byte_file)
    for text in [*random_texts(3000, 14), *filter(None, ODD_TEXTS)]:
        ids = own.encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == text


def test_encoding_of_tables(spark, odd_docs, no_docs, byte_file):
    back = token_ids.decode_ids(token_ids.encode_texts(odd_docs.withColumn("ids", F.lit("other")), byte_file), byte_file)
    for row in back.collect():
        assert row["ids"] == library_ids(byte_file, row["text"]) and row["decoded"] == (row["text"] or "")
    assert token_ids.encode_texts(no_docs, byte_file).count() == 0


def test_counts_at_every_prefix_equal_library(byte_file):
    own, library = counter(byte_file), Tokenizer.from_file(byte_file)
    for text in random_texts(600, 12, seed=4):
        wanted = [len(library.encode(text[:n], add_special_tokens=False).ids) for n in range(len(text) + 1)]
        assert own.counts(text) == wanted
        for limit in (0, 2, 5):
            assert own.count_and_fit(text, limit) == (wanted[-1], max(n for n, c in enumerate(wanted) if c <= limit))


def test_counts_of_tables(odd_docs, no_docs, byte_file):
    for row in count_tokens(odd_docs.withColumn("n_tokens", F.lit("other")), byte_file, 100).collect():
        text = row["text"] or ""
        assert row["n_tokens"] == len(library_ids(byte_file, text))
        assert (row["fit_chars"] == len(text)) == (row["n_tokens"] <= 100)
    assert count_tokens(no_docs, byte_file, 100).count() == 0


def test_packing_keeps_all_ids_without_gaps(odd_docs, no_docs, word_file):
    packed = packing.pack_documents(odd_docs.withColumn("length", F.lit("other")), word_file, capacity=64).cache()
    rows = packed.collect()
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    documents, places = {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(documents.setdefault(r["doc_id"], b"")) // 4 and r["length"] == len(r["ids"]) // 4
        documents[r["doc_id"]] += bytes(r["ids"])
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"], bytes(r["ids"])))
    for doc_id, text in texts.items():
        ids = [*library_ids(word_file, text), 1]
        assert documents[doc_id] == struct.pack(f"<{len(ids)}I", *ids)
    for pieces in places.values():
        end = 0
        for offset, length, _ in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    whole = {r["sequence_id"]: bytes(r["ids"]) for r in packing.sequences(packed).collect()}
    assert whole == {k: b"".join(ids for _, _, ids in sorted(v)) for k, v in places.items()}
    assert packing.pack_documents(no_docs, word_file).count() == 0


def test_plan_leaves_little_slack():
    draw = random.Random(5)
    counts = {}
    for _ in range(20_000):
        length = min(1000, int(draw.lognormvariate(4.5, 1.2)) + 1)
        counts[length] = counts.get(length, 0) + 1
    runs = packing.plan(counts, 1000)
    sequences = max(r[4] + (r[2] - r[1]) // r[3] for r in runs)
    assert sequences == -(-sum(k * n for k, n in counts.items()) // 1000)
    for length, n in counts.items():
        ranks = sorted((a, b) for x, a, b, *_ in runs if x == length)
        assert ranks[0][0] == 0 and ranks[-1][1] == n and all(a[1] == b[0] for a, b in zip(ranks, ranks[1:]))


def slow_masked_crc(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    crc ^= 0xFFFFFFFF
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def test_checksums_against_bit_by_bit_sums():
    draw = random.Random(6)
    parts = [draw.randbytes(n) for n in (0, 1, 2, 3, 4, 5, 8, 255, 256, 257, 1000, 3333, 70_000)]
    assert record_files.masked_crcs(parts) == [slow_masked_crc(p) for p in parts]
    assert record_files.unframed(record_files.framed(parts)) == parts
    damaged = record_files.framed(parts)
    damaged[7] = damaged[7][:20] + bytes([damaged[7][20] ^ 1]) + damaged[7][21:]
    with pytest.raises(ValueError):
        record_files.unframed(damaged)


def test_record_files_round_trip(spark, odd_docs, no_docs, word_file, tmp_path):
    folder = str(tmp_path / "records")
    index = record_files.write_records(odd_docs, folder, word_file, end_id=2)
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    rows = record_files.read_records(index.orderBy(F.rand(1)), folder).collect()
    assert len(rows) == len(texts)
    for r in sorted(rows, key=lambda r: r["doc_id"]):
        ids = [*library_ids(word_file, texts[r["doc_id"]]), 2]
        assert bytes(r["ids"]) == struct.pack(f"<{len(ids)}I", *ids)
    one = index.orderBy("doc_id").first()
    with open(os.path.join(folder, one["file"]), "rb") as f:
        f.seek(one["offset"])
        assert struct.unpack("<Q", f.read(8))[0] == one["n_bytes"] - 16
    empty = record_files.write_records(no_docs, str(tmp_path / "none"), word_file, end_id=2)
    assert record_files.read_records(empty, str(tmp_path / "none")).count() == 0


def test_document_digests(spark, sf_small, word_file):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(os.path.join(sf_small, "documents.parquet")).collect()}
    stored = sorted(record_files.stored_documents(spark, sf_small).collect())
    library, before = Tokenizer.from_file(word_file), 0
    for r in stored:
        ids = [*library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 2]
        assert tuple(r) == (r["doc_id"], before, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        before += len(ids)
    assert len(stored) == len(texts)

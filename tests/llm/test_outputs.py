"""Source mix, token shards and web archives, mostly as exact round trips."""

from __future__ import annotations

import base64
import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pytest
from corpus import SCHEMA, frame, words
from pyspark.sql import functions as F

from estately.llm import flat, mixing, tokens, warc


def test_sources_meet_their_targets(spark):
    texts = [None, "", *(" ".join(words(k, 5 + k % 40)) for k in range(300))]
    docs = frame(spark, texts).withColumn("source", F.expr("if(doc_id < 20, 'small', source)"))
    mixed = mixing.mix(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    total = sum(r.size for r in mixed)
    assert total == sum(len((t or "").split()) for t in texts)
    for name in {r.source for r in mixed}:
        own = [r for r in mixed if r.source == name]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert own[0].target <= 3 * own[0].source_size + 1e-6
        assert all(0 <= r.taken <= 3 * r.size for r in own)
    assert abs(sum({r.source: r.target for r in mixed}.values()) - total) < 1e-6 * total
    corpus = mixing.mixed_documents(docs)
    assert corpus.columns == docs.columns
    assert sum(len(r.text.split()) for r in corpus.collect()) == sum(r.taken for r in mixed)
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 31, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 2 ** bits, 9001)
    assert (tokens.unpack(tokens.pack(ids, bits), bits)[:9001] == ids).all()
    shard = tokens.Shard(tokens.shard(np.array([5, 6]), np.array([9000, 1]), ids, bits, block=64))
    for a, b in ((0, 1), (63, 65), (100, 5000), (8999, 9001), (7, 7)):
        assert (shard.ids(a, b) == ids[a:b]).all()


def test_pieces_are_encoded_like_whole_texts(spark):
    from tokenizers import Tokenizer
    file = tokens.default_tokenizer()
    texts = ["", "a", "don't stop, it's  two   spaces \n\n x\n y\nz .\n\nA's 'tis ,'s (é é b c 　d",
             "<|endoftext|> x <|endoftext|>y", "  x 12ab, a1 \t\tq 漢字 テスト!! ok\r\n\r\n b", "x" * 5000,
             " " * 300 + "a", "ÀÉ d'été l'eau. ¿Qué? S 'll", None, "same", "same"]
    whole = [x.ids for x in Tokenizer.from_file(file).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    encoder = tokens.Encoder(open(file, encoding="utf-8").read())
    for text, expected in zip(texts, whole):
        for chunk in flat.chunks(pa.array([text], pa.string())):
            assert encoder.encode(*chunk)[0].tolist() == expected
    read = sorted(tokens.encode_and_read(frame(spark, texts)).collect())
    start = 0
    for r, expected in zip(read, whole, strict=True):
        ids = np.array([*expected, 2], "<u4")
        assert tuple(r)[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_archive_round_trip_in_small_chunks(spark, work_dir):
    bodies = ["é" * 50, None, "", "é" * 50, "<p>other</p>", "\r\n\r\n"]
    pages = spark.createDataFrame([(k, f"http://example.com/{k}", b) for k, b in enumerate(bodies)],
                                  "page_id long, url string, html string")
    first = {b or "": k for k, b in reversed(list(enumerate(bodies)))}
    for size in (7, 1 << 20):
        path = f"{work_dir}/{size}"
        warc.write_archive(pages, path, chunk_bytes=size)
        for r in warc.read_archive(spark, path).collect():
            body = (bodies[r.page_id] or "").encode()
            source = first[bodies[r.page_id] or ""]
            new = source == r.page_id
            assert tuple(r)[1:] == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(),
                                    "response" if new else "revisit", None if new else source)
    damaged = f"{work_dir}/damaged"
    spark.read.parquet(f"{work_dir}/7").where("chunk <> 1").write.parquet(damaged)
    with pytest.raises(Exception, match="damaged or missing|incomplete"):
        warc.read_archive(spark, damaged).collect()

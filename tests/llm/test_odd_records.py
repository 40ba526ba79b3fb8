"""Bodies and columns that once lost data or stopped a job. All contents are made up for the tests."""

import gzip
import zlib

import pytest

from revuelens.llm import sharding, warc


def test_every_member_of_a_gzip_body_is_read():
    body = gzip.compress(b"first ") + gzip.compress(b"second")
    assert warc.unpacked(body) == warc.unpacked(body + b"\0\0") == b"first second"
    assert warc.unpacked(zlib.compress(b"one")) == b"one" and warc.unpacked(b"") == b""
    with pytest.raises(zlib.error):
        warc.unpacked(b"not packed")


def test_a_body_in_an_unknown_encoding_has_no_text():
    kind = ("Content-Type", "text/html")
    assert warc._text_of(b"<p>text", [kind, ("Content-Encoding", "br")]) is None
    assert warc._text_of(b"<p>text", [kind, ("Content-Encoding", "identity")]) == warc._text_of(b"<p>text", [kind]) == "text"


def test_sharding_replaces_columns_of_the_same_name(spark):
    docs = spark.createDataFrame([(i, "x" * i, "old", 5) for i in range(20)], "doc_id long, text string, shard string, shard_bytes int")
    sharded = sharding.shard(docs, limit=60)
    assert sharded.columns == ["doc_id", "text", "shard", "shard_bytes"]
    assert sharded.count() == 20 and sharded.where("shard = 'old' or shard_bytes > 60").count() == 0

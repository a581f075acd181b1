"""Token shards against direct encoding."""

from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from tidemark.llm.token_files import default_tokenizer, read_token_shards, with_checksums, write_token_shards


def test_shards_hold_every_id_in_order(spark, tmp_path):
    texts = [None, "", " a  b\n", "é漢𝄞 <|endoftext|>", "word " * 30000] + [f"document {i} " * (i % 7) for i in range(100)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)][::-1], "doc_id long, text string, ids string")
    write_token_shards(docs, str(tmp_path / "a"))
    found = {r.doc_id: tuple(r)[1:] for r in with_checksums(read_token_shards(spark, str(tmp_path / "a"))).collect()}
    tokenizer, start = Tokenizer.from_file(default_tokenizer()), 0
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert found[i] == (start, len(ids), crc32(ids.tobytes()))
        start += len(ids)
    write_token_shards(docs.limit(0), str(tmp_path / "b"))
    assert read_token_shards(spark, str(tmp_path / "b")).count() == 0

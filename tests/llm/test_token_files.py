import os
import random
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm import samples
from tests.support import assert_same_rows, collect_rows, session_settings
from tripcast.llm import jobs, tokenizing
from tripcast.llm.token_files import Shard, read_token_files, write_token_files
from tripcast.llm.tokenizing import Encoder
from tripcast.sources.tables import read_table

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def vocabulary(name=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name=jobs.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(vocabulary(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_per_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 300)
    monkeypatch.setattr(tokenizing, "TEXT_BYTES_AT_ONCE", 2000)
    monkeypatch.setattr(tokenizing, "WORDS_PER_CALL", 7)
    fragments = [*" \t\n\x0b\x1c\x85\u00a0\u2003\u0301\x00~'.,1ΣİßéE🙂中"]
    fragments += ["'s", "<|endoftext|>", " ", " the"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=i % 40)) for i in range(2000)]
    encoded = Encoder(vocabulary(), by_word=True).encode(pa.array(texts))
    assert [
        ids for batch in encoded for ids in batch.to_pylist()
    ] == reference_token_ids(texts)


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="each word"):
        Encoder(vocabulary("byte_bpe_50k.json"), by_word=True)


@pytest.mark.parametrize(
    "name, end_id, token_type",
    [(jobs.TOKENIZER_FILE, 2, "<u2"), ("byte_bpe_50k.json", 2**31, "<u4")],
)
def test_edge_case_rows_round_trip(spark, tmp_path, name, end_id, token_type):
    rows = samples.make_edge_case_rows()
    output_dir = tmp_path / "a b%20"
    docs = samples.with_conflicting_columns(samples.documents(spark, rows))
    with session_settings(spark, NO_COALESCE_CONF):
        write_token_files(
            docs, str(output_dir), Encoder(vocabulary(name), end_id == 2), end_id
        )
    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    encoded = reference_token_ids([row[1] for row in rows], name)
    expected = [(row[0], [*ids, end_id]) for row, ids in zip(rows, encoded)]
    assert_same_rows([(row.doc_id, row.token_ids) for row in actual], expected)
    assert [row.doc_id for row in actual] == [1, 1, 1, 2, 3, 4, 5, 6, None, None]

    shards = sorted(output_dir.glob("*.tokens"))
    all_tokens = np.concatenate(
        [np.memmap(path, token_type, "r") for path in shards]
    ).tolist()
    assert len(shards) > 2 and len(all_tokens) == sum(row.n_tokens for row in actual)
    assert all(
        all_tokens[row.start : row.start + row.n_tokens] == row.token_ids
        for row in actual
    )
    assert (
        Shard(str(output_dir), int(shards[0].stem), token_type)[0].tolist()
        == actual[0].token_ids
    )


def test_job_reports_offsets_and_checksums_and_never_overwrites(
    spark, small_dir, tmp_path
):
    docs = sorted(
        collect_rows(read_table(spark, small_dir, "documents").select("doc_id", "text"))
    )
    expected, offset = [], 0
    for (doc_id, _), ids in zip(docs, reference_token_ids([text for _, text in docs])):
        packed = struct.pack(f"<{len(ids) + 1}I", *ids, 2)
        expected.append((doc_id, offset, len(ids) + 1, zlib.crc32(packed)))
        offset += len(ids) + 1
    assert_same_rows(
        collect_rows(jobs.tokenize_documents(spark, small_dir, str(tmp_path))), expected
    )
    with pytest.raises(FileExistsError):
        jobs.tokenize_documents(spark, small_dir, str(tmp_path))

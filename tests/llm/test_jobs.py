"""The jobs over the stored tables, checked against plain recomputation of their digests."""

from __future__ import annotations

import hashlib
import zlib

import pytest
import tiktoken
from conftest import data_dir
from tokenizers import Tokenizer

from meshcast.llm import byte_bpe, jobs, near_duplicates, personal_data
from meshcast.sources.tables import read_table

TABLES = [data_dir("sf0.001")]


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module", params=TABLES)
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in read_table(spark, folder, "documents").collect()}


def test_encode_documents(spark, folder, texts):
    ranks = byte_bpe.ByteBpe(byte_bpe.vocabulary_file("byte_bpe_50k.tiktoken")).ranks
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = jobs.encode_documents(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode_ordinary(texts[r.doc_id])
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(packed), sha(texts[r.doc_id].encode()))


def test_find_personal_data(spark, folder, texts):
    rows = jobs.find_personal_data(spark, folder).collect()
    assert len(rows) == len(texts) and sum(r.n_email for r in rows)
    for r in rows:
        spans = personal_data.spans(texts[r.doc_id])
        listed = [f"{k}:{a}:{b}" for k, a, b, _ in spans if k in personal_data.BASE_KINDS]
        assert r.base_sha256 == sha(",".join(listed).encode())
        assert r.spans == ",".join(f"{k}:{a}:{b}" for k, a, b, _ in spans)


def test_rule_documents(spark, folder, texts):
    rows = jobs.rule_documents(spark, folder).collect()
    assert {r.doc_id: r.n_words for r in rows} == {i: len(t.encode().split()) for i, t in texts.items()}
    for r in rows:
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        assert not (r.kept and r.base_failed)


def test_group_near_duplicates(spark, folder, texts):
    rows = jobs.group_near_duplicates(spark, folder).collect()
    assert {r.doc_id: r.fingerprint for r in rows} == {
        i: f"{near_duplicates.simhash(t):016x}" for i, t in texts.items()}
    first = {}
    for r in sorted(rows, key=lambda r: r.doc_id):
        assert r.component_id <= r.doc_id and first.setdefault(r.fingerprint, r.component_id) == r.component_id


def test_pack_documents(spark, folder, texts):
    library = Tokenizer.from_buffer(byte_bpe.vocabulary_file(jobs.WORD_TOKENIZER))
    rows = jobs.pack_documents(spark, folder).collect()
    got = {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows}
    expected = {}
    for i, text in texts.items():
        ids = [*library.encode(text, add_special_tokens=False).ids, jobs.END_ID]
        for start in range(0, len(ids), 4096):
            part = ids[start:start + 4096]
            packed = b"".join(n.to_bytes(4, "little") for n in part)
            expected[i, start // 4096] = (start, len(part), zlib.crc32(packed))
    assert got == expected and len(rows) == len(got)
    assert len({r.sequence_id for r in rows}) == -(-sum(r.length for r in rows) // 4096)

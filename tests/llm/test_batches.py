"""Whole texts reach Python a few at a time."""

import os

import pyarrow as pa
import pytest

from retail_ops.llm import ngram_join, quality, token_files
from retail_ops.session import BATCH_CONF, new_run_dir, small_batches, work_root


def _sizes(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])


def _largest_batch(docs):
    return max(r["size"] for r in docs.mapInArrow(_sizes, "size bigint").collect())


@pytest.fixture
def session(spark):
    work_root(spark)
    return spark.newSession()


def _long_texts(session):
    return session.range(0, 60, 1, 1).selectExpr("id as doc_id", "repeat(concat('word', id, ' '), 15000) as text")


def _stored(docs):
    folder = new_run_dir(docs.sparkSession, "token_files")
    with open(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json", encoding="utf-8") as file:
        token_files.write_token_files(docs, folder, file.read(), end_id=1)
    return docs.sparkSession.read.parquet(f"{folder}/packs").selectExpr("explode(doc_ids)")


@pytest.mark.parametrize("use", [
    lambda docs: quality.keep_good(docs, quality.QualityModel(*(quality.np.zeros(s) for s in ((quality.BUCKETS, 8), (8, 2), 2)))),
    ngram_join.link_texts, _stored], ids=["quality", "near-duplicates", "token files"])
def test_long_texts_come_in_small_batches(session, use):
    docs = _long_texts(session)
    assert use(docs).count() == 60
    assert _largest_batch(docs) < 2_000_000


def test_a_size_set_by_the_session_is_kept(session):
    session.conf.set(BATCH_CONF, "3m")
    small_batches(session)
    assert 2_000_000 < _largest_batch(_long_texts(session)) < 4_000_000


def test_small_batches_are_gathered_before_texts_are_encoded():
    texts = ["x" * (k * 37 % 90) for k in range(500)] + ["y" * 1000, None]
    rows = pa.record_batch({"doc_id": pa.array(range(len(texts))), "text": pa.array(texts)})
    got = list(token_files.gathered((rows.slice(k, 3) for k in range(0, len(texts), 3)), limit=400))
    assert [v for b in got for v in b.column("text").to_pylist()] == texts
    sizes = [sum(len(v or "") for v in b.column("text").to_pylist()) for b in got]
    assert all(400 <= s < 800 for s in sizes[:-2]) and max(sizes) < 1400

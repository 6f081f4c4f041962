"""Tests that operators do not leak config changes or shuffle files into the caller's Spark session."""

from concurrent.futures import ThreadPoolExecutor

from millbook.llm.corpus import checkpoint
from millbook.llm.packing import split_into_chunks, pack_chunks
from millbook.llm.simhash import simhash_groups
from millbook.llm.streaming_bpe import decode_tokens, encode_texts
from millbook.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import documents

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_concurrent_operators_preserve_session_config(spark):
    session = spark.newSession()
    session.conf.unset(MAX_BATCH_BYTES_KEY)
    docs = documents(session, ["one two three", "one two three", None])
    original_conf = dict(session.conf.getAll)
    operators = [
        simhash_groups,
        remove_repeated_bytes,
        lambda docs: decode_tokens(encode_texts(docs)),
        lambda docs: pack_chunks(split_into_chunks(docs)),
        *[checkpoint] * 8,
    ]
    with ThreadPoolExecutor(8) as pool:
        assert set(pool.map(lambda operator: operator(docs).count(), operators)) == {3}
    assert (
        MAX_BATCH_BYTES_KEY not in original_conf
        and dict(session.conf.getAll) == original_conf
    )


def test_checkpoint_cleans_up_shuffle_files(spark):
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def get_shuffle_files():
        return {
            path
            for path in disk_block_manager.getAllFiles().mkString("\n").splitlines()
            if "shuffle_" in path
        }

    initial_files = get_shuffle_files()
    df = spark.range(1000).repartition(3, "id")
    checkpointed_df = checkpoint(df)
    for _ in range(50):
        assert checkpointed_df.limit(1).collect()
        if not get_shuffle_files() - initial_files:
            break
    assert not get_shuffle_files() - initial_files

from pyspark.sql import functions as F

from filingdesk.llm import sizing
from filingdesk.llm.packing import PackingSpec, pack_documents
from filingdesk.llm.sizing import compute_num_tasks
from filingdesk.session import shuffle_partitions
from tests.llm.corpus import count_shuffles, create_documents_df, prose, vocabulary
from tests.support import assert_same_rows


def test_task_count_scales_with_data_and_is_capped_at_group_count(spark):
    shard_bytes = 32 << 20
    assert compute_num_tasks(spark, 0, shard_bytes) == 1
    assert compute_num_tasks(spark, 3, shard_bytes) == 3
    assert compute_num_tasks(spark, 100, shard_bytes) == shuffle_partitions(spark)
    assert compute_num_tasks(spark, 3_200_000, shard_bytes) == 100_000
    assert compute_num_tasks(spark, 20, 8 << 30) == 20


def test_higher_parallelism_packs_same_sequences_with_one_shuffle(spark, monkeypatch):
    docs_df = create_documents_df(spark, map(prose, range(60)))
    spec = PackingSpec(capacity=128, pool_bytes=1000)
    baseline_df = pack_documents(docs_df, vocabulary(), spec)
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", 2 * spec.pool_bytes)
    high_parallelism_df = pack_documents(docs_df, vocabulary(), spec)
    assert count_shuffles(high_parallelism_df) == 1
    assert high_parallelism_df.select(
        F.spark_partition_id()
    ).distinct().count() > shuffle_partitions(spark)
    assert_same_rows(baseline_df, high_parallelism_df)

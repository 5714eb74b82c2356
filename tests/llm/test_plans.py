"""Check that the execution plans of the corpus jobs scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from rollbook.llm import jobs
from tests.llm.samples import make_document, table


@pytest.mark.parametrize("job", [jobs.quality_verdicts, jobs.benchmark_overlap])
def test_job_avoids_python_udfs_and_cross_joins(spark, small_dir, event_log, job):
    job(spark, small_dir).collect()
    operators = {operator for plan in event_log.new_plans() for operator in plan}
    assert "Generate" in operators and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", " ".join(operators)
    )


def test_sharding_uses_single_shuffle(spark, small_dir, event_log):
    jobs.shard_manifest(spark, small_dir).collect()
    assert event_log.new_plans()[-1].count("Exchange") == 1


def test_skewed_source_is_spread_across_partitions(spark, many_partitions):
    docs = table(
        spark,
        [
            make_document(n, "a b", source="hot" if n % 10 else "rare")
            for n in range(4000)
        ],
    )
    partition_counts = (
        jobs.build_standard_mix(docs)
        .queued.groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(n_rows for _, n_rows in partition_counts) < 4000 / 4

"""Test that streams match the brute-force result despite out-of-order rows, multiple micro-batches and a crash."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from linkloom.errors import PublishError
from linkloom.runtime.splits import find_compaction_start
from linkloom.sources.folder import DataFolder
from linkloom.streaming.activity import EditSessions
from linkloom.streaming.job import IncrementalTable
from tests.awkward import write_table
from tests.model import streams as model
from tests.support import assert_rows_equal, create_df


def write_input_batch(inbox, source, rows):
    source_dir = Path(inbox.path, f"{source}.parquet")
    source_dir.mkdir(parents=True, exist_ok=True)
    write_table(source_dir / ".arriving", source, rows)
    (source_dir / ".arriving").rename(
        source_dir / f"part-{len(list(source_dir.iterdir()))}.parquet"
    )


@pytest.fixture
def inbox(spark, tmp_path):
    return DataFolder(spark, str(tmp_path / "inbox"))


def test_running_job_is_readable_between_micro_batches(awkward, inbox, destination):
    rows = [vars(row).values() for row in awkward.rows("record_changes")]
    job = EditSessions(destination)
    write_input_batch(inbox, "record_changes", rows[::2])
    query = job.start(inbox.stream("record_changes"), processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        assert job.read().agg(F.sum("n_changes")).first()[0] == len(
            {tuple(row) for row in rows[::2]}
        )
        write_input_batch(inbox, "record_changes", rows[1::2])
        query.processAllAvailable()
        assert_rows_equal(job.read(), model.stream_edit_bursts(awkward))
        assert (
            "rocksdbSstFileSize"
            in query.recentProgress[0].stateOperators[0].customMetrics
        )
    finally:
        query.stop()


def test_incremental_table_compacts_small_folders_and_deletes_stale_files(
    spark, destination
):
    table = IncrementalTable(
        destination.versioned("t"),
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
    )
    table.absorb(
        0,
        lambda: spark.range(50_000).select(
            xxhash64("id").alias("id"), lit(0).cast("long").alias("n")
        ),
    )
    [large_folder] = table.stored.current().folders
    for batch_id in (1, 2, 2, 3, 3, 4, 5):
        table.absorb(batch_id, lambda: create_df(spark, "id bigint, n bigint", (7, 1)))
    assert_rows_equal(table.read().where("n > 0"), [(7, 5)])
    assert [name == large_folder for name in table.stored.current().folders] == [
        True,
        False,
        False,
    ]
    assert table.stored.stale_folders() == []
    with pytest.raises(PublishError, match="checkpoint"):
        table.absorb(0, lambda: None)
    table.compact()
    assert_rows_equal(table.stored.read().where("n > 0"), [(7, 5)])


def test_size_tiered_compaction_bounds_folder_count_and_write_amplification():
    sizes = []
    rewritten_size = 0
    randint = random.Random(0).randint
    for _ in range(4096):
        sizes.append(randint(50, 150))
        if (start := find_compaction_start(sizes)) is not None:
            sizes[start:] = [sum(sizes[start:])]
            rewritten_size += sizes[-1]
        assert len(sizes) < 30
    assert rewritten_size < 7 * sum(sizes)

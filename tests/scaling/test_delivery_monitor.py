from datetime import datetime

from emberline.runtime import ROWS_PER_TASK_SETTING
from emberline.sources.archive import read_table
from emberline.streaming import feed
from tests.scaling.support import spy_on_partition_sizes
from tests.support import rows_of, write_archive


def test_single_file_messages_are_counted_across_partitions(
    spark, tmp_path, configure, monkeypatch
):
    configure(ROWS_PER_TASK_SETTING, 500)
    noon = datetime(2024, 1, 2, 12)
    messages = [(n, 1, "SP500", noon, 1.0, noon) for n in range(4000)]
    sizes = spy_on_partition_sizes(monkeypatch, feed, "aggregate")
    job = feed.DeliveryMonitor(spark, str(tmp_path / "store"))
    for version, batch in enumerate([messages[:3000] + messages[:10], messages[1000:]]):
        archive = write_archive(tmp_path / str(version), observations=batch)
        job.process(read_table(spark, archive, "observations"), version)
    assert max(sizes) <= 600
    assert rows_of(job.result(), "n_rows", "n_messages") == [(6010, 4000)]
    assert rows_of(job.messages.read(), "obs_id") == [(n,) for n in range(4000)]

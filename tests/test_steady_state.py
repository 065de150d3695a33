"""Tests that write amplification stays bounded regardless of how much data is already stored."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.helpers import book, make_df, message, run_checks_concurrently, trade
from tickloom import schemas
from tickloom.streaming import book_views, ingest, trade_views
from tickloom.streaming.quoting import TradeQuoteJoinJob

pytestmark = pytest.mark.slow

ROWS_PER_BATCH = 50
# Each case is (job factory, row factory for each topic, number of batches, entries per offset).
CASES = {
    "samples": (ingest.BookSamplingJob, [book], 30, 1),
    "candles": (partial(ingest.CandleJob, width="1 second"), [trade], 30, 1),
    "rolling day": (book_views.LiveQuotesJob, [book], 30, 1),
    "change feed": (trade_views.TradeChangeFeedJob, [trade], 15, 2),
    "quoted trades": (TradeQuoteJoinJob, [trade, book], 15, 2),
}


@pytest.fixture(scope="module")
def after_many_batches(request, spark, tmp_path_factory):
    job_dirs = {name: tmp_path_factory.mktemp("job") for name in CASES}

    def check_write_amplification(name):
        make_job, row_factories, num_batches, entries_per_offset = CASES[name]
        job = make_job(spark, str(job_dirs[name]))
        for batch_id in range(num_batches):
            offsets = range(batch_id * ROWS_PER_BATCH, (batch_id + 1) * ROWS_PER_BATCH)
            messages_per_topic = (
                [message(make_row(n, n)) for n in offsets] for make_row in row_factories
            )
            topic_dfs = (
                make_df(spark, schemas.TOPIC_SCHEMA, messages).coalesce(1)
                for messages in messages_per_topic
            )
            job.apply(job.prepare(*topic_dfs), batch_id)

        rows_written = sum(
            pq.read_metadata(file).num_rows
            for file in job_dirs[name].rglob("*.parquet")
        )
        assert job.view().count() >= num_batches * ROWS_PER_BATCH
        assert rows_written <= 2 * num_batches * ROWS_PER_BATCH * entries_per_offset

    return run_checks_concurrently(request, check_write_amplification)


@pytest.mark.parametrize("name", CASES)
def test_rows_are_written_at_most_twice(after_many_batches, name):
    after_many_batches[name].result()

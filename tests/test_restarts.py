"""Streaming jobs return the same rows regardless of batch boundaries, restarts and crashes."""

import itertools
import threading
from contextlib import suppress

import pytest
from pyspark.errors import StreamingQueryException

from millrace.plans import workspace
from millrace.plans.pairing.pairs import PAIR_KEY
from millrace.sources import stored
from millrace.sources.batches import BATCH_COLUMN, BatchDirectory
from millrace.streaming.runner import Run
from tests.support.awkward import generate_edge_case_tables
from tests.support.expected import QUERIES, RESUMABLE_QUERIES, assert_result
from tests.support.logs import write_tables
from tests.support.together import run_checks_concurrently

CRASH_MESSAGE = "the machine was switched off"

# These write through Spark's built-in sinks, so a corrupt input file triggers the crash instead.
QUERIES_WITHOUT_BATCH_FOLDERS = [
    "stream_filter",
    "stream_map_values",
    "stream_sink",
    "keyed_state",
    "state_scan",
]


def make_input_batches(num_batches: int) -> list[dict[str, list[dict]]]:
    """Split the edge-case tables into consecutive batches, with user updates lagging orders."""
    batches = [{} for _ in range(num_batches)]
    for name, rows in generate_edge_case_tables().items():
        rows.sort(key=lambda row: row.get("topic") == "user_update")
        exponent = 2 if name == "user_updates" else 1
        boundaries = [
            int(len(rows) * (i / num_batches) ** exponent)
            for i in range(num_batches + 1)
        ]
        for batch, (start, end) in zip(
            batches, itertools.pairwise(boundaries), strict=True
        ):
            # Within a file the rows may be in any order.
            batch[name] = rows[start:end][::-1]
    return batches


def inject_crash_once_per_query(publish, failing_queries: set[str]):
    """Wrap `BatchDirectory.publish` to fail just after the first write of a query's second batch.

    The batch's other writes, which may run concurrently, fail while the query is in
    `failing_queries`.
    """
    already_crashed = set()

    def publish_then_crash(batch_dir, df, batch_id, *args, **kwargs):
        query_name = str(batch_dir.root).partition("/job-")[0].rpartition("/")[2]
        if query_name in failing_queries:
            raise RuntimeError(CRASH_MESSAGE)
        if should_crash := batch_id == 1 and query_name not in already_crashed:
            already_crashed.add(query_name)
            failing_queries.add(query_name)
        publish(batch_dir, df, batch_id, *args, **kwargs)
        if should_crash:
            raise RuntimeError(CRASH_MESSAGE)

    return publish_then_crash


def assert_consecutive_revisions_differ(changelog_df):
    rows = changelog_df.orderBy(*PAIR_KEY, BATCH_COLUMN).drop(BATCH_COLUMN).collect()
    assert len(rows) > changelog_df.select(*PAIR_KEY).distinct().count()
    assert all(previous != current for previous, current in itertools.pairwise(rows))


@pytest.fixture(scope="module")
def restarted(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("restarts")
    thread_state = threading.local()
    first_batch, second_batch, third_batch = make_input_batches(3)
    failing_queries = set()

    def write_and_resume(name, tables):
        # Reusing the same work directories makes the query's jobs resume from their checkpoints.
        thread_state.folders = (
            str(root / name / f"job-{index}") for index in itertools.count()
        )
        thread_state.started = []
        failing_queries.discard(name)
        return QUERIES[name](spark, write_tables(root / name, **tables))

    def crash_on_corrupt_input(name):
        write_tables(root / name, **second_batch)
        contents = {
            path: path.read_bytes() for path in (root / name).glob("*/part-1.parquet")
        }
        for path, content in contents.items():
            path.write_bytes(bytes(len(content)))
        with pytest.raises(StreamingQueryException, match="part-1.parquet"):
            write_and_resume(name, {})
        for query in thread_state.started:
            with suppress(StreamingQueryException):
                query.awaitTermination()
        for path, content in contents.items():
            path.write_bytes(content)

    def check_query(name):
        write_and_resume(name, first_batch)
        query_ids = [query.id for query in thread_state.started]
        if name in QUERIES_WITHOUT_BATCH_FOLDERS:
            crash_on_corrupt_input(name)
        else:
            with pytest.raises(StreamingQueryException, match=CRASH_MESSAGE):
                write_and_resume(name, second_batch)
        result_df = write_and_resume(name, third_batch)

        # Spark preserves a query's id across restarts from the same checkpoint.
        assert query_ids and [query.id for query in thread_state.started] == query_ids
        assert not result_df.isEmpty()
        assert_result(name, result_df, str(root / name))
        if name.endswith("combined_orders"):
            assert_consecutive_revisions_differ(
                spark.read.parquet(str(root / name / "job-0" / "output"))
            )

    def start_and_track(run, *args, original_start=Run.start):
        thread_state.started.append(original_start(run, *args))
        return thread_state.started[-1]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(stored, "COMPACT_EVERY", 2)
        patch.setattr(
            workspace, "new_work_folder", lambda _: next(thread_state.folders)
        )
        crashing_publish = inject_crash_once_per_query(
            BatchDirectory.publish, failing_queries
        )
        patch.setattr(BatchDirectory, "publish", crashing_publish)
        patch.setattr(Run, "start", start_and_track)
        return run_checks_concurrently(request, check_query)


@pytest.mark.parametrize("name", RESUMABLE_QUERIES)
def test_restarts_and_mid_batch_crash_do_not_change_results(restarted, name):
    restarted[name].result()

import shutil
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from riskframe.jobs import (
    deliveries_sql,
    encoding_sql,
    modelling_sql,
    streams,
    streams_sql,
)
from riskframe.session import local_table
from riskframe.sources import storage
from riskframe.sources.tables import DELIVERED_TYPES, LABEL, read_table
from riskframe.streaming.intake import CsvIntake
from riskframe.streaming.sinks import BatchTable
from tests.support import assert_same_rows, run_sql

STREAMING_JOBS = {
    streams.stream_csv_intake: ("csv_lines", streams_sql.CSV_INTAKE),
    streams.stream_score_applications: (
        "incoming_applications",
        modelling_sql.NEW_APPLICATION_SCORES,
    ),
    streams.stream_latest_decisions: (
        "incoming_applications",
        streams_sql.LATEST_DECISIONS,
    ),
    streams.stream_encode_applications: (
        "incoming_applications",
        encoding_sql.ENCODED_MESSAGES,
    ),
    streams.stream_duplicate_groups: ("applications", streams_sql.DUPLICATE_GROUPS),
    streams.stream_feature_ranges: (
        "incoming_applications",
        streams_sql.FEATURE_RANGES,
    ),
    streams.stream_daily_approval_impact: (
        "model_scores",
        streams_sql.DAILY_APPROVAL_IMPACT,
    ),
    streams.stream_threshold_refresh: ("model_scores", streams_sql.CURRENT_THRESHOLDS),
}
parametrize_streaming_jobs = pytest.mark.parametrize(
    "job", STREAMING_JOBS, ids=lambda job: job.__name__
)


def _delete_last_commit(output_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between the sink write and the batch commit."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@parametrize_streaming_jobs
def test_streaming_result_matches_batch_result(spark, small_dir, job):
    assert_same_rows(job(spark, small_dir), run_sql(small_dir, STREAMING_JOBS[job][1]))


@parametrize_streaming_jobs
def test_result_is_unaffected_by_arrival_order_restarts_and_replays(
    spark, awkward_dir, tmp_path, job
):
    table_name, query = STREAMING_JOBS[job]
    data_dir = tmp_path / "tables"
    output_dir = tmp_path / "output"
    shutil.copytree(
        awkward_dir, data_dir, ignore=shutil.ignore_patterns(f"{table_name}.parquet")
    )
    (data_dir / f"{table_name}.parquet").mkdir()
    table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")

    for part in range(3):
        if table_name == "csv_lines":
            batch = table.filter(
                pc.is_in(table["file_id"], table["file_id"].unique()[part::3])
            )
        else:
            batch = table[part::3]
        pq.write_table(batch, data_dir / f"{table_name}.parquet" / f"{part}.parquet")
        result_df = job(spark, str(data_dir), str(output_dir))
        if part == 1:
            _delete_last_commit(output_dir)
    assert_same_rows(result_df, run_sql(awkward_dir, query))


def test_scoring_output_is_empty_before_first_message(spark, awkward_dir, tmp_path):
    data_dir = tmp_path / "tables"
    shutil.copytree(
        awkward_dir,
        data_dir,
        ignore=shutil.ignore_patterns("incoming_applications.parquet"),
    )
    (data_dir / "incoming_applications.parquet").mkdir()
    assert streams.stream_score_applications(spark, str(data_dir)).isEmpty()


def test_intake_stores_typed_records(spark, awkward_dir, tmp_path):
    """The largest delivery spans more files than a single micro-batch lists."""
    intake = CsvIntake(str(tmp_path), LABEL, DELIVERED_TYPES, id_type="bigint")
    intake.land(read_table(spark, awkward_dir, "csv_lines"), lines_per_file=100)
    intake.follow(spark, max_files_per_batch=100).awaitTermination()
    assert_same_rows(
        intake.records.read(spark), run_sql(awkward_dir, deliveries_sql.CSV_RECORDS)
    )


def test_restart_after_landing_processes_backlog_in_full_batches(
    spark, small_dir, tmp_path
):
    CsvIntake(str(tmp_path), LABEL, DELIVERED_TYPES, id_type="bigint").land(
        read_table(spark, small_dir, "csv_lines")
    )
    assert streams.stream_csv_intake(spark, small_dir, str(tmp_path)).count() > 1
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]*"))) == 1


def test_intake_handles_special_characters_in_file_names_and_binary_content(
    spark, tmp_path
):
    intake = CsvIntake(str(tmp_path), "y", {"x": "double"})
    landing_dir = Path(intake.landing_dir)
    landing_dir.mkdir()
    # Both files are synthetic; the second intentionally contains binary data.
    (landing_dir / "may [final] 100%.csv").write_text("x,y\n1,0\n2,1\n")
    (landing_dir / "noise.csv").write_bytes(b"\xff\xfe\x00\x9c\n\x80")
    intake.follow(spark).awaitTermination()
    assert sorted(row[1:] for row in intake.read(spark).collect()) == [
        ("no_target", 0, 0),
        ("ok", 2, 1),
    ]


def test_upserts_handle_replays_partial_writes_and_snapshots(spark, tmp_path):
    table = BatchTable(
        str(tmp_path), "key int, value string", keys=["key"], snapshot_every=3
    )
    assert table.read(spark).isEmpty()
    batches = [[(1, "a"), (2, "a")], [(1, None)], [(3, "c")], [(2, "d")]]
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.write(local_table(spark, batches[batch_id], table.schema), batch_id)
    spark.range(1).write.parquet(f"{tmp_path}/batches/000000000004-changes-unfinished")

    assert dict(table.read(spark).collect()) == {1: None, 2: "d", 3: "c"}
    assert dict(table.read(spark, before=1).collect()) == {1: "a", 2: "a"}
    assert len({Path(path).parent for path in table.read(spark).inputFiles()}) == 2


def test_read_skips_listing_commit_markers_older_than_snapshot(
    spark, tmp_path, monkeypatch
):
    table = BatchTable(
        str(tmp_path), "key int, value int", keys=["key"], snapshot_every=50
    )
    for batch_id, key in [(0, 1), (120, 2), (299, 3), (300, 2)]:
        table.write(spark.sql(f"SELECT {key} AS key, {batch_id} AS value"), batch_id)
    listed_dirs, list_names = [], storage.list_names
    monkeypatch.setattr(
        storage,
        "list_names",
        lambda _, folder: listed_dirs.append(folder) or list_names(spark, folder),
    )
    assert dict(table.read(spark, before=301).collect()) == {1: 0, 2: 300, 3: 299}
    assert listed_dirs == [f"{tmp_path}/complete/3", f"{tmp_path}/complete/2"]
    assert dict(table.read(spark).collect()) == {1: 0, 2: 300, 3: 299}
    assert dict(table.read(spark, before=299).collect()) == {1: 0, 2: 120}

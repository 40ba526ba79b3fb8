import datetime
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from revuelens.plans.reference_sql import reference_sql
from revuelens.sources.tables import SCHEMAS
from revuelens.streaming import upserts as U

from compare import assert_match
from conftest import duck_for


def _split_copy(src_dir: str, parts: int) -> str:
    """A copy of the tables folder whose review and crawl tables are split into shuffled files."""
    out = tempfile.mkdtemp(prefix="stream-input-")
    for name in os.listdir(src_dir):
        if not name.endswith(".parquet"):
            continue
        table = pq.read_table(os.path.join(src_dir, name))
        if name in ("reviews.parquet", "vote_refresh.parquet"):
            os.makedirs(os.path.join(out, name))
            # Later rows first, so late and re-delivered rows arrive in another order.
            order = list(range(table.num_rows))[::-1]
            table = table.take(order)
            step = max(1, table.num_rows // parts)
            for i in range(parts):
                chunk = table.slice(i * step, step if i < parts - 1 else table.num_rows)
                pq.write_table(chunk, os.path.join(out, name, f"part-{i:03d}.parquet"))
        else:
            pq.write_table(table, os.path.join(out, name))
    return out


def test_ingest_matches_batch_for_any_batching(spark, tables_dir):
    want = duck_for(tables_dir).sql(reference_sql("stream_ingest_reviews")).df()
    split = _split_copy(tables_dir, 3)
    got = U.stream_ingest_reviews(spark, split, tempfile.mkdtemp(prefix="ingest-"), 1)
    assert_match(got, want, ["review_id"])


def test_ingest_resumes_without_doubling(spark, small_dir):
    root = tempfile.mkdtemp(prefix="ingest-restart-")
    first = U.stream_ingest_reviews(spark, small_dir, root).count()
    again = U.stream_ingest_reviews(spark, small_dir, root).count()
    assert first == again > 0


def test_monthly_totals_match_batch(spark, tables_dir):
    want = duck_for(tables_dir).sql(reference_sql("stream_business_monthly_votes")).df()
    got = U.stream_business_monthly_votes(spark, _split_copy(tables_dir, 3), tempfile.mkdtemp(prefix="monthly-"), 1)
    assert_match(got, want, ["business_id", "month"])


def test_refresh_stream_matches_batch_merge(spark, tables_dir):
    want = duck_for(tables_dir).sql(reference_sql("stream_vote_refresh_upsert")).df()
    got = U.stream_vote_refresh_upsert(spark, _split_copy(tables_dir, 4), tempfile.mkdtemp(prefix="refresh-"), 1)
    assert_match(got, want, ["review_id"])


def test_changes_add_up_to_the_kept_reviews(spark, tables_dir):
    want = duck_for(tables_dir).sql(reference_sql("stream_review_changes")).df()
    got = U.stream_review_changes(spark, _split_copy(tables_dir, 3), tempfile.mkdtemp(prefix="changes-"), 1)
    assert_match(got, want, ["review_id"])


def _review_files(spark, *batches):
    """A tables folder with one review file for each batch of (review_id, business_id, useful)."""
    folder = tempfile.mkdtemp(prefix="stream-input-")
    for rows in batches:
        full = [(r, "u", b, 4.0, useful, 0, 0, "fine", datetime.datetime(2015, 3, 8)) for r, b, useful in rows]
        spark.createDataFrame(full, SCHEMAS["reviews"]).coalesce(1).write.mode("append").parquet(f"{folder}/reviews.parquet")
    return folder


def test_better_copy_at_another_business_moves_the_review(spark):
    folder = _review_files(spark, [("r1", "a", 1), ("r2", "a", 5)], [("r1", "b", 3)])
    got = U.stream_business_monthly_votes(spark, folder, tempfile.mkdtemp(prefix="monthly-"), 1)
    assert sorted((r.business_id, r.n_reviews, r.total_votes, r.avg_stars) for r in got.collect()) == [
        ("a", 1, 5, 4.0), ("b", 1, 3, 4.0)]


def test_stop_between_log_and_commit_loses_nothing(spark, monkeypatch):
    folder = _review_files(spark, [("r1", "a", 1), ("r2", "a", 5)], [("r1", "b", 3)], [("r2", "b", 9)])
    root = tempfile.mkdtemp(prefix="monthly-")
    write_totals = U.log_monthly_totals

    def stop_in_second_batch(changes, batch_id, log):
        write_totals(changes, batch_id, log)
        if batch_id == 1:
            raise RuntimeError("stopped")

    monkeypatch.setattr(U, "log_monthly_totals", stop_in_second_batch)
    with pytest.raises(Exception, match="stopped"):
        U.stream_business_monthly_votes(spark, folder, root, 1)
    monkeypatch.undo()
    got = U.stream_business_monthly_votes(spark, folder, root, 1)
    assert [(r.business_id, r.n_reviews, r.total_votes) for r in got.collect()] == [("b", 2, 12)]

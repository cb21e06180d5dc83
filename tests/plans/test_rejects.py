"""Tests for stratified random sampling of rejected records."""

from statistics import median

from rowsieve.plans.rejects.queries import sample_rejects_for_review
from rowsieve.sources import dataset
from tests.support import to_multiset


def test_samples_up_to_fifty_rows_per_reason_across_id_range(spark, sample_dataset):
    sample_df = sample_rejects_for_review(spark, sample_dataset)
    sampled_rows = to_multiset(sample_df)
    archive_rows = to_multiset(
        dataset.reject_archive(spark, sample_dataset).select(sample_df.columns)
    )
    assert sampled_rows <= archive_rows
    for reason in {row[1] for row in archive_rows}:
        all_ids, sampled_ids = (
            [row[0] for row in rows if row[1] == reason]
            for rows in (archive_rows, sampled_rows)
        )
        assert len(sampled_ids) == min(50, len(all_ids))
        if len(all_ids) >= 100:
            assert (
                12
                <= sum(reject_id < median(all_ids) for reject_id in sampled_ids)
                <= 38
            )

"""Every job that has a reference SQL statement gives the same rows as
DuckDB running that statement over the same tables.

Runs on the smallest scale and on the odd tables (nulls, repeated rows,
repeated keys, dirty values)."""

import pytest

from eventlens.plans import ( marketing,
                              topics)
from eventlens.streaming import archive
from oracle import assert_same


def test_text_archives_hold_their_rows(spark, small_dir):
    assert_same(topics.click_line_hourly_archive(spark, small_dir),
                topics.CLICK_LINE_HOURLY_ROWS_SQL, small_dir)
    assert_same(archive.word_text_export(spark, small_dir), topics.WORD_TEXT_ROWS_SQL, small_dir)


def test_wide_sliding_window_counts(spark, small_dir):
    assert_same(marketing.channel_promotion_counts(spark, small_dir),
                marketing.CHANNEL_PROMOTION_COUNTS_SQL, small_dir)

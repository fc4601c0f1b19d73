"""Payment CSV files and their headers.  All rows are made up for the test."""

from __future__ import annotations

import pytest

from logstats.plans import payments

HEADER = "transactionId,customerId,itemId,amountPaid"


def test_files_with_the_same_header_are_read_together(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n1,2,3,4.5\n")
    (tmp_path / "b.csv").write_text(f"{HEADER}\n5,6,7,\n")
    got = payments.read_payments_csv(spark, str(tmp_path))
    assert sorted(map(tuple, got.collect())) == [(1, 2, 3, 4.5), (5, 6, 7, None)]


def test_a_file_with_columns_in_another_order_fails_the_read(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n1,2,3,4.5\n")
    (tmp_path / "b.csv").write_text("customerId,transactionId,itemId,amountPaid\n6,5,7,1.5\n")
    with pytest.raises(Exception, match="(?i)header"):
        payments.read_payments_csv(spark, str(tmp_path)).collect()

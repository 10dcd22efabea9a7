"""Reads of the second database: option handling that needs no running database."""

import pytest

from ledgersync.sources.jdbc import scan_jdbc


def test_partitioned_read_needs_both_bounds(spark):
    with pytest.raises(ValueError, match="lower_bound and upper_bound"):
        scan_jdbc(spark, "jdbc:none://host/db", "v_requests", partition_column="request_id", lower_bound=1)

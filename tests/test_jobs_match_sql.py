"""Compare jobs that can be expressed in SQL with equivalent DuckDB queries."""

import pytest

from rowsieve.jobs import (
    intake,
    landing,
    loads,
    validation,
)
from tests.support import physical_plan


@pytest.mark.parametrize("job", [validation.validate_fields_split])
def test_both_branches_share_one_file_scan(spark, sample_data, job):
    assert physical_plan(job(spark, sample_data)).count("FileScan") == 1

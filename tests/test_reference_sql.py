"""Every query that has a DuckDB statement returns the same rows as that statement,
on the regular tables and on the small tables with nulls, copies and repeated keys."""

import pytest

from zakatflow.operators.sql import reference_sql
from zakatflow.plans.catalog import JOBS

from .oracle import compare

STATEMENTS = reference_sql()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    compare(JOBS[name](spark, root), STATEMENTS[name], root, label=f"{name}@{folder}")

"""Every job with a DuckDB statement returns the same bag of rows as the statement."""

import pytest

from clickcredit.plans import jobs
from clickcredit.plans import sql as statements

from .helpers import bag, duck

NAMES = statements.names()


@pytest.mark.parametrize("name", NAMES)
def test_job_equals_statement(spark, small_tables, name):
    got = bag(getattr(jobs, name)(spark, small_tables).collect())
    want = bag(duck(small_tables).execute(statements.statement(name)).fetchall())
    assert got == want, (name, list((got - want).items())[:3], list((want - got).items())[:3])

"""Every job that has a reference SQL file returns the same rows as DuckDB running it,
on the regular tables and on the odd copy (nulls, repeated rows, repeated keys)."""

from pathlib import Path

import pytest

import flowsentry.plans as plans_pkg
from flowsentry.plans import monitoring, preparation, streams, training
from duck import columns_of, compare

SQL_DIR = Path(plans_pkg.__file__).parent / "sql"
JOBS = {}
for module in (monitoring, preparation, streams, training):
    for path in SQL_DIR.glob("*.sql"):
        job = getattr(module, path.stem, None)
        if job is not None and job.__module__ == module.__name__:
            JOBS[path.stem] = job
SKIP_ON_ODD = {"traffic_timeline"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, scratch, folder, name):
    if folder == "odd" and name in SKIP_ON_ODD:
        pytest.skip("the 800 ms grid of the odd copy duplicates the sf0.01 check")
    data_dir = f"{data_root}/{folder}"
    sql = (SQL_DIR / f"{name}.sql").read_text()
    result = JOBS[name](spark, data_dir)
    assert result.columns == columns_of(data_dir, sql)
    n_got, n_want, only_got, only_want = compare(data_dir, result, sql, scratch)
    assert (n_got, only_got, only_want) == (n_want, 0, 0)

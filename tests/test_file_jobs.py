"""Jobs from landed lines to written text: every line as it should be, and a second run that replaces the first."""

from collections import Counter

import pytest

from slowcall.plans import calls
from tests.conftest import tables_dir
from tests.oracle import duck

JOBS = ["file_deadline_enrich_job", "file_keyed_deadline_enrich_job", "file_async_ordered_enrich_job", "file_async_unordered_enrich_job"]


@pytest.mark.parametrize("name", JOBS)
def test_file_jobs_write_each_outcome_line(spark, tmp_path, name):
    d = tables_dir("sf0.001")
    lines = duck(d).execute(rf"""
        WITH l AS (SELECT string_split(regexp_replace(value, '\r$', ''), ',') AS f FROM request_lines),
        c AS (SELECT f[1] AS key, CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS cost_ms FROM l)
        SELECT key, cost_ms < 1000, {calls.RESULT_SQL} FROM c WHERE cost_ms IS NOT NULL""").fetchall()
    want = Counter()
    for key, ok, value in lines:
        line = f"Success({value})" if ok else "Failure(DeadlineExceeded)"
        want[f"({key},{line})" if "keyed" in name else line] += 1
    runs = 2 if name == "file_async_ordered_enrich_job" else 1
    for _ in range(runs):
        written = getattr(calls, name)(spark, d, root=str(tmp_path))
    assert Counter(r.value for r in written.collect()) == want
    assert any((tmp_path / "out").iterdir()) and any((tmp_path / "quarantine").iterdir())

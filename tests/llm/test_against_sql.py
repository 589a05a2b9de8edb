"""The operators whose result SQL can state, compared with DuckDB over whole tables."""

import os
from collections import Counter

import duckdb
import pytest

from pairmatch.llm import decontamination, exact_dedup, line_dedup, url_filter, warc

TABLES = ["documents", "benchmark", "pages"]
CASES = {
    "exact_groups": (exact_dedup.exact_duplicates, exact_dedup.EXACT_GROUPS_SQL),
    "common_lines": (line_dedup.common_line_removal, line_dedup.LINE_DEDUP_SQL),
    "benchmark_hits": (decontamination.benchmark_hits, decontamination.BENCHMARK_HITS_SQL),
    "url_verdicts": (url_filter.url_verdicts, url_filter.URL_VERDICTS_SQL),
    "page_records": (warc.page_records, warc.PAGE_RECORDS_SQL),
}


def sql_rows(folder, sql):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return Counter(con.execute(sql).fetchall())


@pytest.mark.parametrize("name", CASES)
def test_same_rows_as_sql(spark, data_dir, name):
    job, sql = CASES[name]
    folder = os.path.join(data_dir, "sf0.01")
    assert Counter(map(tuple, job(spark, folder).collect())) == sql_rows(folder, sql)

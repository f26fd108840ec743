"""Gold tables at sf0.01 against the DuckDB SQL that states their rows."""

import duckdb
import pandas as pd
import pytest

from quorum.operators import gold_sql
from quorum.plans import jobs


def frame_rows(pdf: pd.DataFrame):
    rows = [tuple(None if pd.isna(v) else v for v in row) for row in pdf.itertuples(index=False)]
    return sorted(rows, key=lambda row: tuple((v is None, str(v)) for v in row))


@pytest.mark.parametrize("name", ["party_lines", "mp_vs_all_parties", "mp_career", "loyalty_facts"])
def test_gold_matches_sql(spark, data_dir, name):
    root = f"{data_dir}/sf0.01"
    got = getattr(jobs, name)(spark, root).toPandas()
    con = duckdb.connect()
    for t in ("votings", "rosters"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    want = con.execute(getattr(gold_sql, name.upper())).df()
    assert list(want.columns) == list(got.columns)
    assert len(got) == len(want)
    assert frame_rows(got) == frame_rows(want)

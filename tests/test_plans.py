"""Physical plans of the gold jobs: one scan of the votings, no Python evaluation, no Cartesian product."""

import pytest

from quorum.plans import jobs


def test_latest_fetch_is_found_without_sorting_ballots(spark, data_dir, capsys):
    from quorum import sources
    from quorum.operators import silver

    docs = silver.latest_documents(sources.votings(spark, f"{data_dir}/sf0.001")).where("kind = 'ELECTRONIC'")
    docs.explain("formatted")
    header, *nodes = capsys.readouterr().out.split("\n\n")
    sorts = [node for node in nodes if ") Sort" in node]
    assert sorts and not any("votes#" in node for node in sorts)
    assert any("PushedFilters" in node and "EqualTo(kind,ELECTRONIC)" in node for node in nodes)
    # superseded fetches collapse in a partial aggregate, below the exchange
    lines = header.splitlines()
    exchange = max(i for i, line in enumerate(lines) if "Exchange" in line)
    assert any("Aggregate" in line for line in lines[exchange + 1 :])


def test_latest_fetch_counts_copies_once_read_from_files_or_not(spark, data_dir):
    from quorum import sources
    from quorum.operators import silver

    votings = sources.votings(spark, f"{data_dir}/sf0.001")
    in_memory = spark.createDataFrame(votings.collect(), votings.schema)
    rows = [{r.source_path: r for r in silver.latest_documents(df).collect()} for df in (votings, in_memory)]
    assert rows[0] == rows[1] and len(rows[0]) == silver.latest_documents(votings).count() == votings.select("source_path").distinct().count()

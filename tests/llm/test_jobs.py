"""Tests for the corpus jobs that have a SQL reference implementation, and for the job CLI."""

import duckdb
import pytest

from claimstar.llm.__main__ import main
from claimstar.llm.jaccard_join import ngram_jaccard_join
from claimstar.llm.jaccard_join_sql import NGRAM_JACCARD_JOIN_SQL
from claimstar.llm.line_dedup import line_dedup
from claimstar.llm.line_dedup_sql import LINE_DEDUP_SQL
from claimstar.llm.top_k_search import cover_tree_search
from claimstar.llm.top_k_search_sql import COVER_TREE_SEARCH_SQL
from tests.support import assert_same_rows

STATED_IN_SQL = {
    ngram_jaccard_join: NGRAM_JACCARD_JOIN_SQL,
    line_dedup: LINE_DEDUP_SQL,
    cover_tree_search: COVER_TREE_SEARCH_SQL,
}


@pytest.mark.parametrize("job", STATED_IN_SQL)
def test_job_matches_reference_sql_on_sample_corpus(spark, data_root, job):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir / name}.parquet'"
            )
        assert_same_rows(
            job(spark, str(data_dir)).toArrow(),
            connection.sql(STATED_IN_SQL[job]).to_arrow_table(),
        )


def test_cli_writes_output_and_refuses_to_overwrite(
    spark, sample_dir, tmp_path, capsys
):
    argv = ["quality_rules", sample_dir, "--output", str(tmp_path / "verdicts")]
    assert [main(argv), main(argv)] == [0, 1]
    assert "already exists" in capsys.readouterr().err
    assert (
        spark.read.parquet(argv[-1]).count()
        == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )

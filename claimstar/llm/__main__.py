"""Run a job on the tables of a text corpus, and show or write its result."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from claimstar.llm.importance import importance_resampling
from claimstar.llm.jaccard_join import ngram_jaccard_join
from claimstar.llm.language_id import language_id
from claimstar.llm.line_dedup import line_dedup
from claimstar.llm.packing import best_fit_packing
from claimstar.llm.quality_rules import quality_rules
from claimstar.llm.secret_scan import secret_scan
from claimstar.llm.sentence_pieces import sentence_piece_round_trip
from claimstar.llm.sharding import lookup_table_sharding
from claimstar.llm.top_k_search import cover_tree_search
from claimstar.session import build_session
from claimstar.storage import paths

JOBS = {
    job.__name__: job
    for job in (
        quality_rules,
        importance_resampling,
        language_id,
        line_dedup,
        ngram_jaccard_join,
        secret_scan,
        sentence_piece_round_trip,
        best_fit_packing,
        lookup_table_sharding,
        cover_tree_search,
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code."""
    jobs_help = "\n".join(f"{name}: {job.__doc__}" for name, job in JOBS.items())
    parser = argparse.ArgumentParser(
        "python -m claimstar.llm",
        description=__doc__,
        epilog=jobs_help,
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and embeddings.parquet",
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet (default: show its first rows)",
    )
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(f"claimstar {args.job}")
    if args.output and paths.exists(spark, args.output):
        print(f"claimstar: {args.output} already exists", file=sys.stderr)
        return 1
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
    return 0


if __name__ == "__main__":
    sys.exit(main())

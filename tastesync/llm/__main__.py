"""Run one text job on a directory of tables and write the result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tastesync.llm import queries
from tastesync.session import build_session

JOBS = (
    queries.quality_verdicts,
    queries.simhash_groups,
    queries.repeated_spans,
    queries.benchmark_overlap,
    queries.pii_pseudonyms,
    queries.license_notices,
    queries.toxicity_scores,
    queries.piece_ids,
    queries.byte_pair_ids,
    queries.byte_pair_digests,
    queries.repaired_conversations,
    queries.formatted_conversations,
    queries.vector_codes,
    queries.compressed_vectors,
    queries.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m tastesync.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", metavar="DIR", required=True, help="holds TABLE.parquet"
        )
        subparser.add_argument(
            "--result", metavar="DIR", required=True, help="a new folder"
        )
        if job is queries.archived_pages:
            subparser.add_argument(
                "--out-dir", required=True, help="a new folder for the archives"
            )
        if job is queries.compressed_vectors:
            subparser.add_argument(
                "--codebooks", metavar="DIR", required=True, help="made if absent"
            )
        if job in (queries.byte_pair_ids, queries.byte_pair_digests):
            subparser.add_argument(
                "--model", metavar="FILE", help="a tokenizers or tiktoken file"
            )
        subparser.set_defaults(job=job)
    options = vars(parser.parse_args(argv))
    job, data_dir, result_dir = map(options.pop, ("job", "data", "result"))
    spark = SparkSession.getActiveSession() or build_session()
    if job is queries.pii_pseudonyms:
        queries.require_secret(spark)
    job(spark, data_dir, **options).write.parquet(result_dir)


if __name__ == "__main__":
    main()

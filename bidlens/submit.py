"""Command line for the batch jobs, for ``spark-submit`` or ``python -m bidlens.submit``.

    ingest RAW_LOG TYPED_LOG
    region-counts TYPED_LOG OUTPUT
    region-funnel TYPED_LOG OUTPUT
    media-funnel TYPED_LOG OUTPUT DICTIONARY
    profiles TYPED_LOG STORE DICTIONARY STOP_WORDS --day yyyyMMdd
    batch RAW_LOG DICTIONARY STOP_WORDS OUTPUT STORE --day yyyyMMdd

``batch`` runs all of the others in turn.

The dictionary and the stop words are text files; ``--lookups parquet`` reads tables instead.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from bidlens.plans import batch, ingest, profiles, reports
from bidlens.session import build_session

JOBS = {
    "ingest": ["raw_log", "typed_log"],
    "region-counts": ["typed_log", "output"],
    "region-funnel": ["typed_log", "output"],
    "media-funnel": ["typed_log", "output", "dictionary"],
    "profiles": ["typed_log", "store", "dictionary", "stop_words"],
    "batch": ["raw_log", "dictionary", "stop_words", "output", "store"],
}


def run(arguments: list[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="bidlens", description="Runs one batch job.")
    jobs = parser.add_subparsers(dest="job", required=True)
    for name, paths in JOBS.items():
        job = jobs.add_parser(name)
        for path in paths:
            job.add_argument(path)
        if "dictionary" in paths:
            job.add_argument("--lookups", choices=["text", "parquet"], default="text")
        if name in ("profiles", "batch"):
            job.add_argument("--day", required=True, help="the day the profiles are stored under")
    a = parser.parse_args(arguments)
    spark = spark or build_session(f"bidlens {a.job}")
    if a.job == "ingest":
        ingest.ingest_path_job(spark, a.raw_log, a.typed_log)
    elif a.job == "region-counts":
        reports.region_count_job(spark, a.typed_log, a.output)
    elif a.job == "region-funnel":
        reports.region_funnel_job(spark, a.typed_log, a.output)
    elif a.job == "media-funnel":
        reports.media_funnel_job(spark, a.typed_log, a.output, a.dictionary, a.lookups)
    elif a.job == "batch":
        batch.log_batch_job(spark, a.raw_log, a.dictionary, a.stop_words, a.output, a.store, a.day, a.lookups)
    else:
        profiles.daily_profile_job(spark, a.typed_log, a.dictionary, a.stop_words, a.store, a.day, a.lookups)


if __name__ == "__main__":
    run()

"""Run one corpus job on a folder of Parquet tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from smeltlake.llm.decontamination import contamination_report
from smeltlake.llm.language import language_predictions
from smeltlake.llm.licenses import license_findings
from smeltlake.llm.likelihood import likelihood_scores
from smeltlake.llm.near_duplicates import near_duplicate_groups
from smeltlake.llm.packing import packed_pieces
from smeltlake.llm.quality import quality_verdicts
from smeltlake.llm.repeats import repeated_string_removal
from smeltlake.llm.token_store import token_store_round_trip
from smeltlake.llm.toxicity import toxicity_scores
from smeltlake.session import build_session

JOBS = {
    "quality": quality_verdicts,
    "language": language_predictions,
    "licenses": license_findings,
    "toxicity": toxicity_scores,
    "likelihood": likelihood_scores,
    "near-duplicates": near_duplicate_groups,
    "repeats": repeated_string_removal,
    "contamination": contamination_report,
    "tokens": token_store_round_trip,
    "packing": packed_pieces,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser("smeltlake.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "corpus",
        help="a folder with documents.parquet and, for some jobs, labels or benchmark",
    )
    parser.add_argument("output", help="a folder that doesn't exist yet")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()

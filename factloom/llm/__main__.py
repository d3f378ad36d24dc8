"""The corpus jobs on the command line: ``python -m factloom.llm --help``."""

from factloom.cli import main
from factloom.llm import jobs

COMMANDS = (
    jobs.token_counts,
    jobs.archived_pages,
    jobs.balanced_shards,
    jobs.source_mix,
    jobs.document_fingerprints,
    jobs.quality_scores,
    jobs.benchmark_leaks,
    jobs.language_predictions,
    jobs.near_duplicates,
    jobs.toxicity_scores,
)

if __name__ == "__main__":
    main(commands={job.__name__: job for job in COMMANDS})

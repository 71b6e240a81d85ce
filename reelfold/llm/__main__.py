"""Command-line entry point for the corpus jobs."""

from reelfold.cli import main
from reelfold.llm import jobs

JOBS = (
    jobs.source_mix,
    jobs.embedding_near_duplicates,
    jobs.url_verdicts,
    jobs.text_near_duplicates,
    jobs.byte_balanced_shards,
    jobs.language_model_scores,
    jobs.nearest_by_inner_product,
    jobs.repeated_passages,
    jobs.predicted_languages,
    jobs.token_round_trip,
)

if __name__ == "__main__":
    main(commands={job.__name__: job for job in JOBS})

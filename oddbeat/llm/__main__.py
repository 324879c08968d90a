"""CLI entry point that exposes the corpus jobs instead of the telemetry jobs."""

from oddbeat.cli import main
from oddbeat.llm import queries

_QUERIES = (
    queries.archived_pages,
    queries.benchmark_overlap,
    queries.document_languages,
    queries.document_licenses,
    queries.document_token_counts,
    queries.near_duplicate_groups,
    queries.nearest_embeddings,
    queries.packed_pieces,
    queries.personal_data_spans,
    queries.toxicity_scores,
)
JOBS = {job.__name__: job for job in _QUERIES}

if __name__ == "__main__":
    main(jobs=JOBS)

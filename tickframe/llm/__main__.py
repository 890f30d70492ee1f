"""Command-line entry point for the corpus operators: ``python -m tickframe.llm COMMAND DATA_DIR``."""

from tickframe.cli import main
from tickframe.llm import queries

COMMANDS = (
    queries.benchmark_leaks,
    queries.embedding_neighbors,
    queries.license_findings,
    queries.near_duplicate_groups,
    queries.page_texts,
    queries.source_mix,
    queries.texts_without_repeated_lines,
    queries.token_digests,
    queries.toxicity_scores,
    queries.url_verdicts,
)

if __name__ == "__main__":
    main(commands={query.__name__: query for query in COMMANDS})

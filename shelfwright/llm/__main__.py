"""CLI entry point for the corpus queries: `python -m shelfwright.llm --help`."""

from shelfwright.cli import main
from shelfwright.llm import queries

COMMANDS = (
    queries.quality_scores,
    queries.document_licenses,
    queries.boilerplate_free_texts,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.embedding_duplicates,
    queries.nearest_neighbours,
    queries.sentence_piece_ids,
    queries.packed_pieces,
    queries.stored_token_ids,
)

if __name__ == "__main__":
    main(jobs={command.__name__: command for command in COMMANDS})

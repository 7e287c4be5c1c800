"""CLI for the corpus operators: `python -m sluiceway.llm [--save PATH] COMMAND --option value ...`."""

from __future__ import annotations

import sys

from sluiceway.cli import main
from sluiceway.llm import (
    embedding_dedup,
    pieces,
    queries,
    simhash,
    token_counts,
    token_files,
)

COMMANDS = {
    # Commands for any table
    "drop-near-duplicates": simhash.drop_near_duplicates,
    "group-vectors": embedding_dedup.group_near_duplicate_vectors,
    "encode-pieces": pieces.encode,
    "count-prefixes": token_counts.with_prefix_counts,
    "write-token-files": token_files.write_token_files,
    "read-token-files": token_files.read_token_files,
    # Commands for a directory of the standard tables
    "pii-report": queries.pii_report,
    "simhash-groups": queries.simhash_groups,
    "mixture-rates": queries.mixture_rates,
    "toxicity-scores": queries.toxicity_scores,
    "quality-scores": queries.quality_scores,
    "token-lengths": queries.token_lengths,
    "top-inner-products": queries.top_inner_products,
}

if __name__ == "__main__":
    sys.exit(main(jobs=COMMANDS))

"""Run a corpus query on a tables directory: ``python -m panewright.llm minhash_dedup TABLES OUTPUT``."""

import argparse

from panewright.llm import queries
from panewright.session import get_session

QUERY_NAMES = (
    "substring_dedup",
    "document_shards",
    "embedding_dedup",
    "bpe_round_trip",
    "line_dedup",
    "toxicity_scores",
    "length_buckets",
    "token_counts",
    "minhash_dedup",
)

parser = argparse.ArgumentParser(
    prog="python -m panewright.llm", description="Run one corpus query on Spark."
)
parser.add_argument("query", choices=QUERY_NAMES)
parser.add_argument(
    "tables", help="the folder that holds documents.parquet and the other tables"
)
parser.add_argument("output", help="a new folder for the result")
options = parser.parse_args()
getattr(queries, options.query)(
    get_session(options.query), options.tables
).write.parquet(options.output)

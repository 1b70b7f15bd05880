"""CLI entry point for the corpus reports: `python -m tidevault.llm JOB --data-dir FOLDER`."""

from tidevault.cli import main
from tidevault.llm.co_training import document_quality
from tidevault.llm.language_model import document_perplexities
from tidevault.llm.line_rules import line_rule_verdicts
from tidevault.llm.mixing import mixed_word_counts
from tidevault.llm.near_duplicates import document_components
from tidevault.llm.packing import packed_pieces
from tidevault.llm.repeated_passages import passage_removals
from tidevault.llm.sharding import document_shards
from tidevault.llm.url_rules import page_url_verdicts
from tidevault.llm.winnowing import document_fingerprints

JOBS = (
    page_url_verdicts,
    line_rule_verdicts,
    document_quality,
    document_perplexities,
    document_fingerprints,
    document_components,
    passage_removals,
    mixed_word_counts,
    packed_pieces,
    document_shards,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})

"""Command-line interface for the corpus jobs: ``python -m foreglass.llm JOB --input DIR [--output DIR]``."""

from foreglass.cli import main
from foreglass.llm import queries

JOBS = {
    job.__name__: job
    for job in (
        queries.page_texts,
        queries.url_verdicts,
        queries.document_languages,
        queries.quality_rule_verdicts,
        queries.quality_scores,
        queries.deduplicated_texts,
        queries.document_classes,
        queries.token_digests,
        queries.packed_sequences,
        queries.nearest_embeddings,
    )
}

if __name__ == "__main__":
    main(jobs=JOBS)

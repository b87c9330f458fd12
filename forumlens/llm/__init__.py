"""Preparation of training data for language models, as Spark jobs.

Each module holds one operator and the job that applies it to the stored tables:
language identification, main-text extraction, secret scanning, coded token files,
shard packing, document fingerprints, source mixing, near-duplicate joins of
documents and of embeddings, sequence packing, removal of repeated passages, periodic runs
and spelling variants.
"""

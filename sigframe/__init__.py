"""Spark-native toolkit for gene-expression perturbation signatures.

Reads sample, signature, gene, perturbation and drug tables and an
expression matrix (one profile array per sample), assembles them into
signature rows, and offers DataFrame operators to filter, rank, summarise,
annotate and export them. Subpackages:

- ``sources``: fixed-schema readers of the tables and source files; sinks.
- ``functions``: column expressions (membership, dose text, tokens, profiles).
- ``operators``: DataFrame-to-DataFrame operators.
- ``plans``: ready-made jobs over a folder of tables.
- ``streaming``: Structured Streaming versions of the row-wise jobs.
"""

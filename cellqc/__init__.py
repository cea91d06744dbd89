"""Spark-native quality control and integration of single-cell RNA-seq counts.

Sparse cell-by-gene matrices are held as long DataFrames keyed by
``(sample_id, barcode, gene_id)``. Every operator takes and returns DataFrames
and handles all samples in one plan: the sample, the mito cap, the clustering
resolution and the model are key columns, never driver-side loops.

Sub-packages:

- ``sources``: reading the sample sheet, rules, gene sets and stored stages.
- ``functions``: column expressions (barcode clean-up, shares, ids).
- ``operators``: the relational and statistical building blocks.
- ``plans``: composite jobs (gather, QC, doublets, pool, finalize, integrate).
- ``streaming``: incremental per-droplet totals over arriving entries.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

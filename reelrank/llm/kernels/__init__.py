"""Kernels that the corpus operators run on a single text or a bounded batch of texts."""

"""Column rules shared by the jobs: normalisation, finiteness, time arithmetic."""

from trackfold.functions import columns

__all__ = ["columns"]

"""Whole jobs: the acquisition report, publishing the model, batch merges and refreshes."""

"""Shapley attributions of model scores, and the reports built on them."""

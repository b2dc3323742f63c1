"""Column expressions: naming, parsing, binning, text and probability distributions."""

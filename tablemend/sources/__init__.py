"""Readers and writers for table files, delivery folders, published versions and score histories."""

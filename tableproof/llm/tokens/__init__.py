"""Tokenize texts, count tokens by section, and store token ids for training."""

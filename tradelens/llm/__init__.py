"""Operators that prepare text for language-model training: filtering, near-copies, scans, tokens, packing."""

"""Preparing training data for language models: filters, tokens, packing, search and chat rendering."""

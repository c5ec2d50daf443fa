"""Preparing text for language-model training: archives, chat data, tokens, quality and duplicates.

Every operator is a function from DataFrame to DataFrame in a module of its own; ``queries`` applies
them to whole tables.
"""

"""The analyses, each composed from sources, functions and operators."""

"""Preparing text corpora for language-model training: quality rules, duplicate
removal, benchmark decontamination, personal data, mixing, sharding, token counts,
web archives and chat formatting."""

"""Preparing text for language-model training: filtering, de-duplication, privacy, mixing and packing."""

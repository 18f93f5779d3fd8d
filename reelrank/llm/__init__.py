"""Text preprocessing for language-model training: filtering, deduplication, decontamination, counting and archiving.

The rest of the library does not depend on this package.
"""

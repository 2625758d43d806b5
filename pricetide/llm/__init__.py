"""Text corpus preprocessing for language-model training: extraction, filtering, deduplication, mixing and encoding.

Nothing else in the library imports this package. In addition to the library's core dependencies, it requires
``xxhash`` and ``tokenizers``.
"""

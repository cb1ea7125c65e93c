"""Column expressions: tokenizers, normalization, schemas and byte codecs."""

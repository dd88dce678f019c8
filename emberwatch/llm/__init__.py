"""Text corpus preprocessing for LLM training. The rest of the library does not depend on it.

Operators read only the columns they reference, so extra columns never interfere, regardless of
their names. Null text is treated as an empty string, and empty input produces an empty result.
"""

"""PII detection and redaction using only SQL expressions, so no Python runs on the executors.

``candidates`` generates overlapping spans, ``features`` encodes their format and context, ``boosting`` fits trees
to the labelled spans from ``examples`` and compiles them to an expression, and ``detection`` selects the final spans.
"""

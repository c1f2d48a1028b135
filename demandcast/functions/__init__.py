"""Column expressions: calendar parts, holidays, weather flags and scores.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

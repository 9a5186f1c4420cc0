"""Column expressions: built-in Spark functions only, so they stay inside
whole-stage code generation and work the same on batch and streaming frames."""

"""Column expressions shared by the operators: payload decoding, strict text
casts and text rendering. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

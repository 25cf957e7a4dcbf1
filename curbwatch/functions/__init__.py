"""Column -> Column building blocks.  All of them are built-in Spark
expressions, so they stay inside whole-stage code generation."""

"""Column expressions shared by the jobs: pricing, day arithmetic, safe division,
status classes and log text parsing. All are built-in Spark expressions, so
they stay inside whole-stage code generation."""

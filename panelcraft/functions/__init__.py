"""Reusable column expressions (all JVM-side, inside whole-stage code generation)."""
